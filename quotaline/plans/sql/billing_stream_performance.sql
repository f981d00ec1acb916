-- After all lines have streamed in: the rows of the performance mart.
SELECT * FROM {q:rep_performance}
