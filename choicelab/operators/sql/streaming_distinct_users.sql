-- Distinct respondents per non-NULL country.
SELECT UserCountry3, count(DISTINCT UserID) AS users FROM responses WHERE UserCountry3 IS NOT NULL GROUP BY UserCountry3
