-- One row per scenario joining its two panels.
WITH d AS (
  SELECT DISTINCT ON (ResponseID, TRY_CAST(trim(LeftHand) AS DOUBLE)) *, TRY_CAST(trim(LeftHand) AS DOUBLE) AS lh, CAST(TRY_CAST(trim(Saved) AS DOUBLE) AS INTEGER) AS sv FROM responses
), g AS (
  SELECT ResponseID, max(UserID) AS UserID, max(UserCountry3) AS UserCountry3, max(ScenarioType) AS ScenarioType,
         CAST(count(*) AS INTEGER) AS panels,
         max(CASE WHEN lh = 1 THEN AttributeLevel END) AS left_level, max(CASE WHEN lh = 0 THEN AttributeLevel END) AS right_level,
         max(CASE WHEN lh = 1 THEN sv END) AS left_saved, max(CASE WHEN lh = 0 THEN sv END) AS right_saved
  FROM d GROUP BY ResponseID
)
SELECT *, CASE WHEN panels = 2 AND left_saved = 1 AND right_saved = 0 THEN left_level
               WHEN panels = 2 AND left_saved = 0 AND right_saved = 1 THEN right_level END AS spared_level FROM g
