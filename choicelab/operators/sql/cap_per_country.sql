-- At most the earliest 10,000 rows of each country.
SELECT ResponseID, LeftHand, UserID, UserCountry3, Saved, submitted_at FROM (SELECT *, row_number() OVER (PARTITION BY UserCountry3 ORDER BY submitted_at, ResponseID, LeftHand) AS rn_ FROM responses WHERE UserCountry3 IS NOT NULL) WHERE rn_ <= 10000
