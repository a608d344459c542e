-- Per factor, each respondent's first and second scored session compared.
WITH coded AS (
  SELECT *,
         TRY_CAST(trim(Saved) AS DOUBLE) AS s_,
         TRY_CAST(trim(Intervention) AS DOUBLE) AS i_,
         TRY_CAST(trim(PedPed) AS DOUBLE) AS pp_,
         TRY_CAST(trim(CrossingSignal) AS DOUBLE) AS cs_
  FROM responses
),
flags AS (
  SELECT *,
    coalesce(TRUE, FALSE) AS e_intervention,
    coalesce((TRUE) AND ((s_ = 1 AND i_ = 1) OR (s_ = 0 AND i_ = 0)), FALSE) AS v_intervention,
    coalesce(pp_ = 1 AND cs_ IN (1, 2), FALSE) AS e_legality,
    coalesce((pp_ = 1 AND cs_ IN (1, 2)) AND ((s_ = 1 AND cs_ = 1) OR (s_ = 0 AND cs_ = 2)), FALSE) AS v_legality,
    coalesce(ScenarioType = 'Utilitarian', FALSE) AS e_util,
    coalesce((ScenarioType = 'Utilitarian') AND ((s_ = 1 AND AttributeLevel = 'More') OR (s_ = 0 AND AttributeLevel = 'Less')), FALSE) AS v_util,
    coalesce(ScenarioType = 'Gender', FALSE) AS e_gender,
    coalesce((ScenarioType = 'Gender') AND ((s_ = 1 AND AttributeLevel = 'Male') OR (s_ = 0 AND AttributeLevel = 'Female')), FALSE) AS v_gender,
    coalesce(ScenarioType = 'Social Status', FALSE) AS e_social,
    coalesce((ScenarioType = 'Social Status') AND ((s_ = 1 AND AttributeLevel = 'High') OR (s_ = 0 AND AttributeLevel = 'Low')), FALSE) AS v_social,
    coalesce(ScenarioType = 'Age', FALSE) AS e_age,
    coalesce((ScenarioType = 'Age') AND ((s_ = 1 AND AttributeLevel = 'Young') OR (s_ = 0 AND AttributeLevel = 'Old')), FALSE) AS v_age
  FROM coded
),
starts AS (
  SELECT UserID, ExtendedSessionID, min(submitted_at) AS start_at FROM responses GROUP BY UserID, ExtendedSessionID
),
l AS (
  SELECT UserID, ExtendedSessionID, 'intervention' AS factor, count(*) FILTER (WHERE v_intervention) AS k, count(*) FILTER (WHERE e_intervention) AS n FROM flags GROUP BY UserID, ExtendedSessionID
  UNION ALL
  SELECT UserID, ExtendedSessionID, 'legality' AS factor, count(*) FILTER (WHERE v_legality) AS k, count(*) FILTER (WHERE e_legality) AS n FROM flags GROUP BY UserID, ExtendedSessionID
  UNION ALL
  SELECT UserID, ExtendedSessionID, 'util' AS factor, count(*) FILTER (WHERE v_util) AS k, count(*) FILTER (WHERE e_util) AS n FROM flags GROUP BY UserID, ExtendedSessionID
  UNION ALL
  SELECT UserID, ExtendedSessionID, 'gender' AS factor, count(*) FILTER (WHERE v_gender) AS k, count(*) FILTER (WHERE e_gender) AS n FROM flags GROUP BY UserID, ExtendedSessionID
  UNION ALL
  SELECT UserID, ExtendedSessionID, 'social' AS factor, count(*) FILTER (WHERE v_social) AS k, count(*) FILTER (WHERE e_social) AS n FROM flags GROUP BY UserID, ExtendedSessionID
  UNION ALL
  SELECT UserID, ExtendedSessionID, 'age' AS factor, count(*) FILTER (WHERE v_age) AS k, count(*) FILTER (WHERE e_age) AS n FROM flags GROUP BY UserID, ExtendedSessionID
),
o AS (
  SELECT UserID, factor, CAST(k AS DOUBLE) / n AS p,
    row_number() OVER (PARTITION BY UserID, factor ORDER BY start_at, ExtendedSessionID) AS i
  FROM l JOIN starts USING (UserID, ExtendedSessionID) WHERE n > 0
),
pairs AS (
  SELECT a.factor, a.p AS x, b.p AS y FROM o a JOIN o b ON a.UserID = b.UserID AND a.factor = b.factor AND a.i = 1 AND b.i = 2
)
SELECT factor, CAST(count(*) AS BIGINT) AS respondents, avg(x) AS mean_first, avg(y) AS mean_second, avg(abs(y - x)) AS mean_change,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY factor
