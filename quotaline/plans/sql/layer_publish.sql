-- The published mart read back: the rows of the performance mart.
SELECT * FROM {q:rep_performance}
