-- Country preferences for the species and fitness factors.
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
    coalesce(ScenarioType = 'Species', FALSE) AS e_species,
    coalesce(ScenarioType = 'Species' AND ((s_ = 1 AND AttributeLevel = 'Hoomans') OR (s_ = 0 AND AttributeLevel = 'Pets')), FALSE) AS v_species,
    coalesce(ScenarioType = 'Fitness', FALSE) AS e_fitness,
    coalesce(ScenarioType = 'Fitness' AND ((s_ = 1 AND AttributeLevel = 'Fit') OR (s_ = 0 AND AttributeLevel = 'Unfit')), FALSE) AS v_fitness
  FROM coded
),
l AS (
  SELECT UserCountry3, 'species' AS factor, count(*) FILTER (WHERE v_species) AS k, count(*) FILTER (WHERE e_species) AS n FROM flags WHERE UserCountry3 IS NOT NULL GROUP BY UserCountry3
  UNION ALL
  SELECT UserCountry3, 'fitness' AS factor, count(*) FILTER (WHERE v_fitness) AS k, count(*) FILTER (WHERE e_fitness) AS n FROM flags WHERE UserCountry3 IS NOT NULL GROUP BY UserCountry3
)
SELECT cc.ISO3, f.factor, CAST(coalesce(l.k, 0) AS BIGINT) AS k, CAST(coalesce(l.n, 0) AS BIGINT) AS n, CAST(l.k AS DOUBLE) / nullif(l.n, 0) AS p
FROM country_clusters cc CROSS JOIN (VALUES ('species'), ('fitness')) f(factor)
LEFT JOIN l ON l.UserCountry3 = cc.ISO3 AND l.factor = f.factor
