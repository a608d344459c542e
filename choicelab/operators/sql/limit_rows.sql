-- The first 10,000 rows in arrival order.
SELECT ResponseID, LeftHand, UserID, UserCountry3, Saved, submitted_at FROM responses ORDER BY submitted_at, ResponseID, LeftHand LIMIT 10000
