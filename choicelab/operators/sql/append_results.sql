-- Country reports before and after 2018-06-01 UTC, stacked.
SELECT 'before' AS period, * FROM (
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
agg AS (
  SELECT UserCountry3 AS c,
    count(*) FILTER (WHERE v_intervention) AS k_intervention,
    count(*) FILTER (WHERE e_intervention) AS n_intervention,
    count(*) FILTER (WHERE v_legality) AS k_legality,
    count(*) FILTER (WHERE e_legality) AS n_legality,
    count(*) FILTER (WHERE v_util) AS k_util,
    count(*) FILTER (WHERE e_util) AS n_util,
    count(*) FILTER (WHERE v_gender) AS k_gender,
    count(*) FILTER (WHERE e_gender) AS n_gender,
    count(*) FILTER (WHERE v_social) AS k_social,
    count(*) FILTER (WHERE e_social) AS n_social,
    count(*) FILTER (WHERE v_age) AS k_age,
    count(*) FILTER (WHERE e_age) AS n_age
  FROM flags
  WHERE UserCountry3 IS NOT NULL AND submitted_at < TIMESTAMPTZ '2018-06-01 00:00:00+00'
  GROUP BY UserCountry3
)
SELECT cc.ISO3,
  CAST(k_intervention AS DOUBLE) / nullif(n_intervention, 0) AS p_intervention, CAST(coalesce(n_intervention, 0) AS BIGINT) AS n_intervention,
  CAST(k_legality AS DOUBLE) / nullif(n_legality, 0) AS p_legality, CAST(coalesce(n_legality, 0) AS BIGINT) AS n_legality,
  CAST(k_util AS DOUBLE) / nullif(n_util, 0) AS p_util, CAST(coalesce(n_util, 0) AS BIGINT) AS n_util,
  CAST(k_gender AS DOUBLE) / nullif(n_gender, 0) AS p_gender, CAST(coalesce(n_gender, 0) AS BIGINT) AS n_gender,
  CAST(k_social AS DOUBLE) / nullif(n_social, 0) AS p_social, CAST(coalesce(n_social, 0) AS BIGINT) AS n_social,
  CAST(k_age AS DOUBLE) / nullif(n_age, 0) AS p_age, CAST(coalesce(n_age, 0) AS BIGINT) AS n_age
FROM country_clusters cc LEFT JOIN agg ON cc.ISO3 = agg.c
) b
UNION ALL
SELECT 'after' AS period, * FROM (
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
agg AS (
  SELECT UserCountry3 AS c,
    count(*) FILTER (WHERE v_intervention) AS k_intervention,
    count(*) FILTER (WHERE e_intervention) AS n_intervention,
    count(*) FILTER (WHERE v_legality) AS k_legality,
    count(*) FILTER (WHERE e_legality) AS n_legality,
    count(*) FILTER (WHERE v_util) AS k_util,
    count(*) FILTER (WHERE e_util) AS n_util,
    count(*) FILTER (WHERE v_gender) AS k_gender,
    count(*) FILTER (WHERE e_gender) AS n_gender,
    count(*) FILTER (WHERE v_social) AS k_social,
    count(*) FILTER (WHERE e_social) AS n_social,
    count(*) FILTER (WHERE v_age) AS k_age,
    count(*) FILTER (WHERE e_age) AS n_age
  FROM flags
  WHERE UserCountry3 IS NOT NULL AND submitted_at >= TIMESTAMPTZ '2018-06-01 00:00:00+00'
  GROUP BY UserCountry3
)
SELECT cc.ISO3,
  CAST(k_intervention AS DOUBLE) / nullif(n_intervention, 0) AS p_intervention, CAST(coalesce(n_intervention, 0) AS BIGINT) AS n_intervention,
  CAST(k_legality AS DOUBLE) / nullif(n_legality, 0) AS p_legality, CAST(coalesce(n_legality, 0) AS BIGINT) AS n_legality,
  CAST(k_util AS DOUBLE) / nullif(n_util, 0) AS p_util, CAST(coalesce(n_util, 0) AS BIGINT) AS n_util,
  CAST(k_gender AS DOUBLE) / nullif(n_gender, 0) AS p_gender, CAST(coalesce(n_gender, 0) AS BIGINT) AS n_gender,
  CAST(k_social AS DOUBLE) / nullif(n_social, 0) AS p_social, CAST(coalesce(n_social, 0) AS BIGINT) AS n_social,
  CAST(k_age AS DOUBLE) / nullif(n_age, 0) AS p_age, CAST(coalesce(n_age, 0) AS BIGINT) AS n_age
FROM country_clusters cc LEFT JOIN agg ON cc.ISO3 = agg.c
) a
