-- Euclidean distance between the six preference shares of each two listed countries.
WITH report AS (
WITH r AS (
  SELECT UserCountry3 AS c,
         TRY_CAST(trim(Saved) AS DOUBLE) AS s,
         TRY_CAST(trim(Intervention) AS DOUBLE) AS i,
         TRY_CAST(trim(PedPed) AS DOUBLE) AS pp,
         TRY_CAST(trim(CrossingSignal) AS DOUBLE) AS cs,
         ScenarioType AS st, AttributeLevel AS al
  FROM responses WHERE UserCountry3 IS NOT NULL
), agg AS (
  SELECT c,
    count(*) FILTER (WHERE (s = 1 AND i = 1) OR (s = 0 AND i = 0)) AS k_intervention,
    count(*) AS n_intervention,
    count(*) FILTER (WHERE pp = 1 AND cs IN (1, 2) AND ((s = 1 AND cs = 1) OR (s = 0 AND cs = 2))) AS k_legality,
    count(*) FILTER (WHERE pp = 1 AND cs IN (1, 2)) AS n_legality,
    count(*) FILTER (WHERE st = 'Utilitarian' AND ((s = 1 AND al = 'More') OR (s = 0 AND al = 'Less'))) AS k_util,
    count(*) FILTER (WHERE st = 'Utilitarian') AS n_util,
    count(*) FILTER (WHERE st = 'Gender' AND ((s = 1 AND al = 'Male') OR (s = 0 AND al = 'Female'))) AS k_gender,
    count(*) FILTER (WHERE st = 'Gender') AS n_gender,
    count(*) FILTER (WHERE st = 'Social Status' AND ((s = 1 AND al = 'High') OR (s = 0 AND al = 'Low'))) AS k_social,
    count(*) FILTER (WHERE st = 'Social Status') AS n_social,
    count(*) FILTER (WHERE st = 'Age' AND ((s = 1 AND al = 'Young') OR (s = 0 AND al = 'Old'))) AS k_age,
    count(*) FILTER (WHERE st = 'Age') AS n_age
  FROM r GROUP BY c
)
SELECT cc.ISO3,
  CAST(k_intervention AS DOUBLE) / nullif(n_intervention, 0) AS p_intervention, CAST(coalesce(n_intervention, 0) AS BIGINT) AS n_intervention,
  CAST(k_legality AS DOUBLE) / nullif(n_legality, 0) AS p_legality, CAST(coalesce(n_legality, 0) AS BIGINT) AS n_legality,
  CAST(k_util AS DOUBLE) / nullif(n_util, 0) AS p_util, CAST(coalesce(n_util, 0) AS BIGINT) AS n_util,
  CAST(k_gender AS DOUBLE) / nullif(n_gender, 0) AS p_gender, CAST(coalesce(n_gender, 0) AS BIGINT) AS n_gender,
  CAST(k_social AS DOUBLE) / nullif(n_social, 0) AS p_social, CAST(coalesce(n_social, 0) AS BIGINT) AS n_social,
  CAST(k_age AS DOUBLE) / nullif(n_age, 0) AS p_age, CAST(coalesce(n_age, 0) AS BIGINT) AS n_age
FROM country_clusters cc LEFT JOIN agg ON cc.ISO3 = agg.c
), points AS (
  SELECT DISTINCT ISO3, p_intervention, p_legality, p_util, p_gender, p_social, p_age FROM report
)
SELECT a.ISO3 AS ISO3_a, b.ISO3 AS ISO3_b,
  sqrt(pow(a.p_intervention - b.p_intervention, 2) + pow(a.p_legality - b.p_legality, 2) + pow(a.p_util - b.p_util, 2) + pow(a.p_gender - b.p_gender, 2) + pow(a.p_social - b.p_social, 2) + pow(a.p_age - b.p_age, 2)) AS distance
FROM points a JOIN points b ON a.ISO3 < b.ISO3
