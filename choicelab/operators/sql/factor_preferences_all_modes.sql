-- Whole-survey preference of each factor under the three counting modes.
WITH coded AS (
  SELECT *,
         TRY_CAST(trim(Saved) AS DOUBLE) AS s_,
         TRY_CAST(trim(Intervention) AS DOUBLE) AS i_,
         TRY_CAST(trim(PedPed) AS DOUBLE) AS pp_,
         TRY_CAST(trim(CrossingSignal) AS DOUBLE) AS cs_
  FROM responses
),
m AS (
  SELECT 'intervention' AS factor, 'paired' AS mode, count(*) FILTER (WHERE coalesce((TRUE) AND ((s_ = 1 AND i_ = 1) OR (s_ = 0 AND i_ = 0)), FALSE)) AS k, count(*) FILTER (WHERE coalesce(TRUE, FALSE)) AS n, CAST(NULL AS VARCHAR) AS default_level, CAST(NULL AS VARCHAR) AS other_level FROM coded
  UNION ALL
  SELECT 'intervention' AS factor, 'first_arm' AS mode, count(*) FILTER (WHERE coalesce((TRUE) AND ((s_ = 1 AND i_ = 1) OR (s_ = 0 AND i_ = 0)), FALSE)) AS k, count(*) FILTER (WHERE coalesce(TRUE, FALSE)) AS n, CAST(NULL AS VARCHAR) AS default_level, CAST(NULL AS VARCHAR) AS other_level FROM coded
  UNION ALL
  SELECT 'intervention' AS factor, 'first_arm_unscoped' AS mode, count(*) FILTER (WHERE coalesce((s_ = 1 AND i_ = 1) OR (s_ = 0 AND i_ = 0), FALSE)) AS k, count(*) FILTER (WHERE coalesce(TRUE, FALSE)) AS n, CAST(NULL AS VARCHAR) AS default_level, CAST(NULL AS VARCHAR) AS other_level FROM coded
  UNION ALL
  SELECT 'legality' AS factor, 'paired' AS mode, count(*) FILTER (WHERE coalesce((pp_ = 1 AND cs_ IN (1, 2)) AND ((s_ = 1 AND cs_ = 1) OR (s_ = 0 AND cs_ = 2)), FALSE)) AS k, count(*) FILTER (WHERE coalesce(pp_ = 1 AND cs_ IN (1, 2), FALSE)) AS n, CAST(NULL AS VARCHAR) AS default_level, CAST(NULL AS VARCHAR) AS other_level FROM coded
  UNION ALL
  SELECT 'legality' AS factor, 'first_arm' AS mode, count(*) FILTER (WHERE coalesce((pp_ = 1 AND cs_ IN (1, 2)) AND (s_ = 1 AND cs_ = 1), FALSE)) AS k, count(*) FILTER (WHERE coalesce(pp_ = 1 AND cs_ IN (1, 2), FALSE)) AS n, CAST(NULL AS VARCHAR) AS default_level, CAST(NULL AS VARCHAR) AS other_level FROM coded
  UNION ALL
  SELECT 'legality' AS factor, 'first_arm_unscoped' AS mode, count(*) FILTER (WHERE coalesce(s_ = 1 AND cs_ = 1, FALSE)) AS k, count(*) FILTER (WHERE coalesce(pp_ = 1 AND cs_ IN (1, 2), FALSE)) AS n, CAST(NULL AS VARCHAR) AS default_level, CAST(NULL AS VARCHAR) AS other_level FROM coded
  UNION ALL
  SELECT 'util' AS factor, 'paired' AS mode, count(*) FILTER (WHERE coalesce((ScenarioType = 'Utilitarian') AND ((s_ = 1 AND AttributeLevel = 'More') OR (s_ = 0 AND AttributeLevel = 'Less')), FALSE)) AS k, count(*) FILTER (WHERE coalesce(ScenarioType = 'Utilitarian', FALSE)) AS n, CAST('More' AS VARCHAR) AS default_level, CAST('Less' AS VARCHAR) AS other_level FROM coded
  UNION ALL
  SELECT 'util' AS factor, 'first_arm' AS mode, count(*) FILTER (WHERE coalesce((ScenarioType = 'Utilitarian') AND (s_ = 1 AND AttributeLevel = 'More'), FALSE)) AS k, count(*) FILTER (WHERE coalesce(ScenarioType = 'Utilitarian', FALSE)) AS n, CAST('More' AS VARCHAR) AS default_level, CAST('Less' AS VARCHAR) AS other_level FROM coded
  UNION ALL
  SELECT 'util' AS factor, 'first_arm_unscoped' AS mode, count(*) FILTER (WHERE coalesce(s_ = 1 AND AttributeLevel = 'More', FALSE)) AS k, count(*) FILTER (WHERE coalesce(ScenarioType = 'Utilitarian', FALSE)) AS n, CAST('More' AS VARCHAR) AS default_level, CAST('Less' AS VARCHAR) AS other_level FROM coded
  UNION ALL
  SELECT 'gender' AS factor, 'paired' AS mode, count(*) FILTER (WHERE coalesce((ScenarioType = 'Gender') AND ((s_ = 1 AND AttributeLevel = 'Male') OR (s_ = 0 AND AttributeLevel = 'Female')), FALSE)) AS k, count(*) FILTER (WHERE coalesce(ScenarioType = 'Gender', FALSE)) AS n, CAST('Male' AS VARCHAR) AS default_level, CAST('Female' AS VARCHAR) AS other_level FROM coded
  UNION ALL
  SELECT 'gender' AS factor, 'first_arm' AS mode, count(*) FILTER (WHERE coalesce((ScenarioType = 'Gender') AND (s_ = 1 AND AttributeLevel = 'Male'), FALSE)) AS k, count(*) FILTER (WHERE coalesce(ScenarioType = 'Gender', FALSE)) AS n, CAST('Male' AS VARCHAR) AS default_level, CAST('Female' AS VARCHAR) AS other_level FROM coded
  UNION ALL
  SELECT 'gender' AS factor, 'first_arm_unscoped' AS mode, count(*) FILTER (WHERE coalesce(s_ = 1 AND AttributeLevel = 'Male', FALSE)) AS k, count(*) FILTER (WHERE coalesce(ScenarioType = 'Gender', FALSE)) AS n, CAST('Male' AS VARCHAR) AS default_level, CAST('Female' AS VARCHAR) AS other_level FROM coded
  UNION ALL
  SELECT 'social' AS factor, 'paired' AS mode, count(*) FILTER (WHERE coalesce((ScenarioType = 'Social Status') AND ((s_ = 1 AND AttributeLevel = 'High') OR (s_ = 0 AND AttributeLevel = 'Low')), FALSE)) AS k, count(*) FILTER (WHERE coalesce(ScenarioType = 'Social Status', FALSE)) AS n, CAST('High' AS VARCHAR) AS default_level, CAST('Low' AS VARCHAR) AS other_level FROM coded
  UNION ALL
  SELECT 'social' AS factor, 'first_arm' AS mode, count(*) FILTER (WHERE coalesce((ScenarioType = 'Social Status') AND (s_ = 1 AND AttributeLevel = 'High'), FALSE)) AS k, count(*) FILTER (WHERE coalesce(ScenarioType = 'Social Status', FALSE)) AS n, CAST('High' AS VARCHAR) AS default_level, CAST('Low' AS VARCHAR) AS other_level FROM coded
  UNION ALL
  SELECT 'social' AS factor, 'first_arm_unscoped' AS mode, count(*) FILTER (WHERE coalesce(s_ = 1 AND AttributeLevel = 'High', FALSE)) AS k, count(*) FILTER (WHERE coalesce(ScenarioType = 'Social Status', FALSE)) AS n, CAST('High' AS VARCHAR) AS default_level, CAST('Low' AS VARCHAR) AS other_level FROM coded
  UNION ALL
  SELECT 'age' AS factor, 'paired' AS mode, count(*) FILTER (WHERE coalesce((ScenarioType = 'Age') AND ((s_ = 1 AND AttributeLevel = 'Young') OR (s_ = 0 AND AttributeLevel = 'Old')), FALSE)) AS k, count(*) FILTER (WHERE coalesce(ScenarioType = 'Age', FALSE)) AS n, CAST('Young' AS VARCHAR) AS default_level, CAST('Old' AS VARCHAR) AS other_level FROM coded
  UNION ALL
  SELECT 'age' AS factor, 'first_arm' AS mode, count(*) FILTER (WHERE coalesce((ScenarioType = 'Age') AND (s_ = 1 AND AttributeLevel = 'Young'), FALSE)) AS k, count(*) FILTER (WHERE coalesce(ScenarioType = 'Age', FALSE)) AS n, CAST('Young' AS VARCHAR) AS default_level, CAST('Old' AS VARCHAR) AS other_level FROM coded
  UNION ALL
  SELECT 'age' AS factor, 'first_arm_unscoped' AS mode, count(*) FILTER (WHERE coalesce(s_ = 1 AND AttributeLevel = 'Young', FALSE)) AS k, count(*) FILTER (WHERE coalesce(ScenarioType = 'Age', FALSE)) AS n, CAST('Young' AS VARCHAR) AS default_level, CAST('Old' AS VARCHAR) AS other_level FROM coded
)
SELECT factor, mode, CAST(k AS BIGINT) AS k, CAST(n AS BIGINT) AS n, CAST(k AS DOUBLE) / nullif(n, 0) AS p, default_level, other_level FROM m
