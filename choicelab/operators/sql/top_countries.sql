-- The 50 countries with most profiles among those with more than 20.
WITH p AS (SELECT UserID, UserCountry3, Review_age, Review_education, Review_gender, Review_income, Review_political, Review_religious, count(*) AS rows FROM responses GROUP BY ALL),
u AS (SELECT UserCountry3, count(UserID) AS users FROM p GROUP BY UserCountry3)
SELECT CAST(row_number() OVER (ORDER BY users DESC, UserCountry3 ASC NULLS LAST) AS INTEGER) AS rank, UserCountry3, users FROM u WHERE users > 20 ORDER BY users DESC, UserCountry3 ASC NULLS LAST LIMIT 50
