-- Per country, how often the left panel is the spared one among decided two-panel scenarios.
WITH d AS (
  SELECT DISTINCT ON (ResponseID, TRY_CAST(trim(LeftHand) AS DOUBLE)) *, TRY_CAST(trim(LeftHand) AS DOUBLE) AS lh, CAST(TRY_CAST(trim(Saved) AS DOUBLE) AS INTEGER) AS sv FROM responses
), g AS (
  SELECT ResponseID, max(UserCountry3) AS UserCountry3, count(*) AS panels,
         max(CASE WHEN lh = 1 THEN sv END) AS left_saved, max(CASE WHEN lh = 0 THEN sv END) AS right_saved
  FROM d GROUP BY ResponseID
)
SELECT UserCountry3, count(*) AS scenarios, count(*) FILTER (WHERE left_saved = 1) AS left_spared,
       CAST(count(*) FILTER (WHERE left_saved = 1) AS DOUBLE) / count(*) AS left_share
FROM g WHERE panels = 2 AND left_saved + right_saved = 1 GROUP BY UserCountry3
