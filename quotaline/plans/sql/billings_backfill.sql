-- The lines that no change names, and the last change of every other line unless it withdraws the line.
SELECT b.* FROM main.stn_billings b WHERE b.billing_line_id NOT IN (SELECT billing_line_id FROM main.stn_billings_changes)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, change_type) FROM main.stn_billings_changes c
WHERE change_type IS DISTINCT FROM 'DELETE'
  AND change_id = (SELECT max(change_id) FROM main.stn_billings_changes d WHERE d.billing_line_id = c.billing_line_id)
