-- Per country, profiles stating each raw gender and age value.
WITH p AS (SELECT UserID, UserCountry3, Review_age, Review_education, Review_gender, Review_income, Review_political, Review_religious, count(*) AS rows FROM responses GROUP BY ALL)
SELECT UserCountry3, 'gender' AS attribute, Review_gender AS value, count(Review_gender) AS profiles FROM p GROUP BY ALL
UNION ALL
SELECT UserCountry3, 'age' AS attribute, Review_age AS value, count(Review_age) AS profiles FROM p GROUP BY ALL
