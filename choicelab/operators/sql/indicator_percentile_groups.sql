-- Countries split into four equal-sized groups per indicator.
WITH rows AS (SELECT * FROM country_indices),
sheet AS (
  SELECT country_code AS ISO3, gii_2015, gini_2015, cpi_2015 FROM rows WHERE country_code IS NOT NULL
  UNION ALL
  SELECT n.ISO3, r.gii_2015, r.gini_2015, r.cpi_2015 FROM rows r
  JOIN (SELECT DISTINCT ISO3, lower(trim(Country)) AS nm FROM country_clusters) n ON lower(trim(r.country)) = n.nm
  WHERE r.country_code IS NULL
),
scores AS (
  SELECT * FROM (
    SELECT ISO3, 'gii' AS indicator, TRY_CAST(trim(gii_2015) AS DOUBLE) AS score FROM sheet
    UNION ALL SELECT ISO3, 'gini', TRY_CAST(trim(gini_2015) AS DOUBLE) FROM sheet
    UNION ALL SELECT ISO3, 'cpi', TRY_CAST(trim(cpi_2015) AS DOUBLE) FROM sheet
  ) WHERE score IS NOT NULL AND NOT isnan(score)
),
per AS (SELECT indicator, ISO3, min(score) AS score FROM scores GROUP BY ALL),
grp AS (SELECT indicator, ISO3, score, CAST(ntile(4) OVER (PARTITION BY indicator ORDER BY score, ISO3) AS INTEGER) AS "group" FROM per)
SELECT indicator, ISO3, score, "group" FROM grp
