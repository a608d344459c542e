-- Ten-bin density histogram of country shares per cluster and factor over the group's own range.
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
l AS (
  SELECT UserCountry3, 'intervention' AS factor, count(*) FILTER (WHERE v_intervention) AS k, count(*) FILTER (WHERE e_intervention) AS n FROM flags WHERE UserCountry3 IS NOT NULL GROUP BY UserCountry3
  UNION ALL
  SELECT UserCountry3, 'legality' AS factor, count(*) FILTER (WHERE v_legality) AS k, count(*) FILTER (WHERE e_legality) AS n FROM flags WHERE UserCountry3 IS NOT NULL GROUP BY UserCountry3
  UNION ALL
  SELECT UserCountry3, 'util' AS factor, count(*) FILTER (WHERE v_util) AS k, count(*) FILTER (WHERE e_util) AS n FROM flags WHERE UserCountry3 IS NOT NULL GROUP BY UserCountry3
  UNION ALL
  SELECT UserCountry3, 'gender' AS factor, count(*) FILTER (WHERE v_gender) AS k, count(*) FILTER (WHERE e_gender) AS n FROM flags WHERE UserCountry3 IS NOT NULL GROUP BY UserCountry3
  UNION ALL
  SELECT UserCountry3, 'social' AS factor, count(*) FILTER (WHERE v_social) AS k, count(*) FILTER (WHERE e_social) AS n FROM flags WHERE UserCountry3 IS NOT NULL GROUP BY UserCountry3
  UNION ALL
  SELECT UserCountry3, 'age' AS factor, count(*) FILTER (WHERE v_age) AS k, count(*) FILTER (WHERE e_age) AS n FROM flags WHERE UserCountry3 IS NOT NULL GROUP BY UserCountry3
),
cm AS (
  SELECT DISTINCT ISO3, CAST(Cluster AS INTEGER) AS cluster FROM country_clusters WHERE Cluster IS NOT NULL
),
units AS (
  SELECT cm.ISO3, cm.cluster, l.factor, CAST(l.k AS DOUBLE) / l.n AS p, CAST(l.n AS BIGINT) AS n
  FROM l JOIN cm ON l.UserCountry3 = cm.ISO3 WHERE l.n > 0
),
b0 AS (SELECT cluster, factor, min(p) AS lo0, max(p) AS hi0, count(*) AS total FROM units WHERE p IS NOT NULL GROUP BY cluster, factor),
b AS (SELECT cluster, factor, total, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
v AS (
  SELECT u.cluster, u.factor,
         len(list_filter(range(1, 10), lambda i: u.p >= b.lo + i * ((b.hi - b.lo) / 10))) AS bin
  FROM units u JOIN b ON u.cluster = b.cluster AND u.factor = b.factor WHERE u.p IS NOT NULL
),
c AS (SELECT cluster, factor, bin, count(*) AS cnt FROM v GROUP BY ALL),
g AS (SELECT cluster, factor, lo, hi, total, unnest(range(0, 10)) AS bin FROM b)
SELECT g.cluster, g.factor, CAST(g.bin AS INTEGER) AS bin, g.lo, g.hi, CAST(coalesce(c.cnt, 0) AS BIGINT) AS count,
       coalesce(c.cnt, 0) / (g.total * ((g.hi - g.lo) / 10)) AS density
FROM g LEFT JOIN c ON g.cluster = c.cluster AND g.factor = c.factor AND g.bin = c.bin
