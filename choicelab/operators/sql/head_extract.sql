-- The first 9,999 rows in arrival order, as a 10,000-line extract holds.
SELECT * FROM responses ORDER BY submitted_at, ResponseID, LeftHand LIMIT 9999
