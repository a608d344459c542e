-- Profiles with a respondent id per country.
WITH p AS (SELECT UserID, UserCountry3, Review_age, Review_education, Review_gender, Review_income, Review_political, Review_religious, count(*) AS rows FROM responses GROUP BY ALL)
SELECT UserCountry3, count(UserID) AS users FROM p GROUP BY UserCountry3
