-- Exact distinct respondents per country.
SELECT UserCountry3, count(DISTINCT UserID) AS users FROM responses GROUP BY UserCountry3
