-- Gender-factor matrix of Welch p-values between clusters.
SELECT cluster_name, West, East, South FROM (
SELECT f.factor, CASE r.c WHEN 0 THEN 'West' WHEN 1 THEN 'East' WHEN 2 THEN 'South' END AS cluster_name,
  CASE WHEN r.c = 0 THEN 0.0 ELSE max(CASE WHEN least(w.cluster_a, w.cluster_b) = least(r.c, 0) AND greatest(w.cluster_a, w.cluster_b) = greatest(r.c, 0) THEN w.p_value END) END AS West,
  CASE WHEN r.c = 1 THEN 0.0 ELSE max(CASE WHEN least(w.cluster_a, w.cluster_b) = least(r.c, 1) AND greatest(w.cluster_a, w.cluster_b) = greatest(r.c, 1) THEN w.p_value END) END AS East,
  CASE WHEN r.c = 2 THEN 0.0 ELSE max(CASE WHEN least(w.cluster_a, w.cluster_b) = least(r.c, 2) AND greatest(w.cluster_a, w.cluster_b) = greatest(r.c, 2) THEN w.p_value END) END AS South
FROM (VALUES ('gender')) f(factor) CROSS JOIN (VALUES (0), (1), (2)) r(c)
LEFT JOIN (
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
s AS (
  SELECT factor, cluster AS g, count(p) AS c, avg(p) AS m, var_samp(p) AS s2 FROM units GROUP BY factor, cluster
),
pr AS (
  SELECT x.factor, x.g AS cluster_a, y.g AS cluster_b, x.c AS units_a, y.c AS units_b,
         x.m AS m_a, y.m AS m_b, x.s2 / x.c AS e_a, y.s2 / y.c AS e_b
  FROM s x JOIN s y ON x.factor = y.factor AND x.g < y.g
),
st AS (
  SELECT *,
    CASE WHEN units_a >= 2 AND units_b >= 2 AND e_a + e_b > 0 THEN (m_a - m_b) / sqrt(e_a + e_b) END AS t,
    CASE WHEN units_a >= 2 AND units_b >= 2 AND e_a + e_b > 0
         THEN (e_a + e_b) * (e_a + e_b) / (e_a * e_a / (units_a - 1) + e_b * e_b / (units_b - 1)) END AS df
  FROM pr
)
SELECT factor, cluster_a, cluster_b, CAST(units_a AS BIGINT) AS units_a, CAST(units_b AS BIGINT) AS units_b, t, df,
  CASE WHEN t IS NOT NULL AND df IS NOT NULL THEN greatest(0,
    1 - 2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi())
          * atan(abs(t) / sqrt(df)) / 6000
          * list_sum([(CASE WHEN i IN (0, 2000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END)
                      * pow(cos(atan(abs(t) / sqrt(df)) * i / 2000), df - 1)
                      FOR i IN range(2001)])) END AS p_value
FROM st
) w ON w.factor = f.factor AND (w.cluster_a = r.c OR w.cluster_b = r.c)
GROUP BY f.factor, r.c
) m
