-- Distinct respondent profiles with their row counts.
SELECT UserID, UserCountry3, Review_age, Review_education, Review_gender, Review_income, Review_political, Review_religious, count(*) AS rows FROM responses GROUP BY ALL
