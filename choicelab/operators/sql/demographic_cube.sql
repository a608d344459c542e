-- Preference shares for all combinations of four attributes, every subtotal counted from the rows.
WITH coded AS (
    SELECT
        UserCountry3 AS country,
        CASE WHEN lower(trim(Review_gender)) NOT IN ('', 'null') THEN lower(trim(Review_gender)) END AS gender,
        CASE WHEN trim(Review_age) SIMILAR TO '[0-9]+' AND TRY_CAST(trim(Review_age) AS INT) BETWEEN 1 AND 120
            THEN TRY_CAST(trim(Review_age) AS INT) // 10 * 10 END AS age_band,
        CASE WHEN lower(trim(Review_education)) NOT IN ('', 'null') THEN lower(trim(Review_education)) END AS education,
        TRY_CAST(trim(Saved) AS DOUBLE) AS saved,
        TRY_CAST(trim(Intervention) AS DOUBLE) AS swerve,
        TRY_CAST(trim(PedPed) AS DOUBLE) AS pedestrians,
        TRY_CAST(trim(CrossingSignal) AS DOUBLE) AS signal,
        ScenarioType,
        AttributeLevel
    FROM responses
),
arms AS (
    SELECT *, 'intervention' AS factor, swerve = 1 AS one, swerve = 0 AS other FROM coded
    UNION ALL
    SELECT *, 'legality', signal = 1, signal = 2 FROM coded WHERE pedestrians = 1 AND signal IN (1, 2)
    UNION ALL
    SELECT c.*, f.factor, AttributeLevel = f.one, AttributeLevel = f.other
    FROM coded c
    JOIN (VALUES ('util', 'Utilitarian', 'More', 'Less'), ('gender', 'Gender', 'Male', 'Female'),
        ('social', 'Social Status', 'High', 'Low'), ('age', 'Age', 'Young', 'Old')) f(factor, kind, one, other)
        ON c.ScenarioType = f.kind
),
counted AS (
    SELECT
        concat_ws('+',
            CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(gender) = 0 THEN 'gender' END,
            CASE WHEN grouping(age_band) = 0 THEN 'age_band' END, CASE WHEN grouping(education) = 0 THEN 'education' END) AS grouped_by,
        country, gender, age_band, education, factor,
        count(*) FILTER (saved = 1 AND one OR saved = 0 AND other) AS k,
        count(*) AS n
    FROM arms
    GROUP BY factor, CUBE (country, gender, age_band, education)
)
SELECT grouped_by, country, gender, age_band, education, factor, k, n, k / n AS p FROM counted
