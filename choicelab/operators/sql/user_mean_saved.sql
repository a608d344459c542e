-- Mean of the readable Saved codes per respondent.
SELECT UserID, avg(TRY_CAST(trim(Saved) AS DOUBLE)) AS mean_saved, count(TRY_CAST(trim(Saved) AS DOUBLE)) AS answered FROM responses GROUP BY UserID
