-- Per country, profiles stating each usable age.
WITH p AS (SELECT UserID, UserCountry3, Review_age, Review_education, Review_gender, Review_income, Review_political, Review_religious, count(*) AS rows FROM responses GROUP BY ALL),
a AS (SELECT UserCountry3, CASE WHEN regexp_full_match(trim(Review_age), '[0-9]+') AND TRY_CAST(trim(Review_age) AS INTEGER) BETWEEN 1 AND 120 THEN TRY_CAST(trim(Review_age) AS INTEGER) END AS age FROM p)
SELECT UserCountry3, age, count(*) AS profiles FROM a WHERE age IS NOT NULL GROUP BY ALL
