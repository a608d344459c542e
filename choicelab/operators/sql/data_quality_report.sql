-- Per column of responses, missing and unreadable value counts.
SELECT 'ResponseID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ResponseID IS NULL) AS nulls, count(*) FILTER (WHERE trim(ResponseID) = '') AS empties, count(*) FILTER (WHERE lower(trim(ResponseID)) = 'null') AS null_texts, CAST(0 AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'ExtendedSessionID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ExtendedSessionID IS NULL) AS nulls, count(*) FILTER (WHERE trim(ExtendedSessionID) = '') AS empties, count(*) FILTER (WHERE lower(trim(ExtendedSessionID)) = 'null') AS null_texts, CAST(0 AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'UserID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE UserID IS NULL) AS nulls, count(*) FILTER (WHERE trim(UserID) = '') AS empties, count(*) FILTER (WHERE lower(trim(UserID)) = 'null') AS null_texts, CAST(0 AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'ScenarioOrder' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ScenarioOrder IS NULL) AS nulls, count(*) FILTER (WHERE trim(ScenarioOrder) = '') AS empties, count(*) FILTER (WHERE lower(trim(ScenarioOrder)) = 'null') AS null_texts, CAST(count(*) FILTER (WHERE trim(ScenarioOrder) <> '' AND TRY_CAST(trim(ScenarioOrder) AS DOUBLE) IS NULL) AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'Intervention' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Intervention IS NULL) AS nulls, count(*) FILTER (WHERE trim(Intervention) = '') AS empties, count(*) FILTER (WHERE lower(trim(Intervention)) = 'null') AS null_texts, CAST(count(*) FILTER (WHERE trim(Intervention) <> '' AND TRY_CAST(trim(Intervention) AS DOUBLE) IS NULL) AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'PedPed' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PedPed IS NULL) AS nulls, count(*) FILTER (WHERE trim(PedPed) = '') AS empties, count(*) FILTER (WHERE lower(trim(PedPed)) = 'null') AS null_texts, CAST(count(*) FILTER (WHERE trim(PedPed) <> '' AND TRY_CAST(trim(PedPed) AS DOUBLE) IS NULL) AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'Barrier' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Barrier IS NULL) AS nulls, count(*) FILTER (WHERE trim(Barrier) = '') AS empties, count(*) FILTER (WHERE lower(trim(Barrier)) = 'null') AS null_texts, CAST(count(*) FILTER (WHERE trim(Barrier) <> '' AND TRY_CAST(trim(Barrier) AS DOUBLE) IS NULL) AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'CrossingSignal' AS column_name, count(*) AS rows, count(*) FILTER (WHERE CrossingSignal IS NULL) AS nulls, count(*) FILTER (WHERE trim(CrossingSignal) = '') AS empties, count(*) FILTER (WHERE lower(trim(CrossingSignal)) = 'null') AS null_texts, CAST(count(*) FILTER (WHERE trim(CrossingSignal) <> '' AND TRY_CAST(trim(CrossingSignal) AS DOUBLE) IS NULL) AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'AttributeLevel' AS column_name, count(*) AS rows, count(*) FILTER (WHERE AttributeLevel IS NULL) AS nulls, count(*) FILTER (WHERE trim(AttributeLevel) = '') AS empties, count(*) FILTER (WHERE lower(trim(AttributeLevel)) = 'null') AS null_texts, CAST(0 AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'ScenarioTypeStrict' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ScenarioTypeStrict IS NULL) AS nulls, count(*) FILTER (WHERE trim(ScenarioTypeStrict) = '') AS empties, count(*) FILTER (WHERE lower(trim(ScenarioTypeStrict)) = 'null') AS null_texts, CAST(0 AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'ScenarioType' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ScenarioType IS NULL) AS nulls, count(*) FILTER (WHERE trim(ScenarioType) = '') AS empties, count(*) FILTER (WHERE lower(trim(ScenarioType)) = 'null') AS null_texts, CAST(0 AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'DefaultChoice' AS column_name, count(*) AS rows, count(*) FILTER (WHERE DefaultChoice IS NULL) AS nulls, count(*) FILTER (WHERE trim(DefaultChoice) = '') AS empties, count(*) FILTER (WHERE lower(trim(DefaultChoice)) = 'null') AS null_texts, CAST(0 AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'NonDefaultChoice' AS column_name, count(*) AS rows, count(*) FILTER (WHERE NonDefaultChoice IS NULL) AS nulls, count(*) FILTER (WHERE trim(NonDefaultChoice) = '') AS empties, count(*) FILTER (WHERE lower(trim(NonDefaultChoice)) = 'null') AS null_texts, CAST(0 AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'DefaultChoiceIsOmission' AS column_name, count(*) AS rows, count(*) FILTER (WHERE DefaultChoiceIsOmission IS NULL) AS nulls, count(*) FILTER (WHERE trim(DefaultChoiceIsOmission) = '') AS empties, count(*) FILTER (WHERE lower(trim(DefaultChoiceIsOmission)) = 'null') AS null_texts, CAST(count(*) FILTER (WHERE trim(DefaultChoiceIsOmission) <> '' AND TRY_CAST(trim(DefaultChoiceIsOmission) AS DOUBLE) IS NULL) AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'NumberOfCharacters' AS column_name, count(*) AS rows, count(*) FILTER (WHERE NumberOfCharacters IS NULL) AS nulls, count(*) FILTER (WHERE trim(NumberOfCharacters) = '') AS empties, count(*) FILTER (WHERE lower(trim(NumberOfCharacters)) = 'null') AS null_texts, CAST(count(*) FILTER (WHERE trim(NumberOfCharacters) <> '' AND TRY_CAST(trim(NumberOfCharacters) AS DOUBLE) IS NULL) AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'DiffNumberOFCharacters' AS column_name, count(*) AS rows, count(*) FILTER (WHERE DiffNumberOFCharacters IS NULL) AS nulls, count(*) FILTER (WHERE trim(DiffNumberOFCharacters) = '') AS empties, count(*) FILTER (WHERE lower(trim(DiffNumberOFCharacters)) = 'null') AS null_texts, CAST(count(*) FILTER (WHERE trim(DiffNumberOFCharacters) <> '' AND TRY_CAST(trim(DiffNumberOFCharacters) AS DOUBLE) IS NULL) AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'Saved' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Saved IS NULL) AS nulls, count(*) FILTER (WHERE trim(Saved) = '') AS empties, count(*) FILTER (WHERE lower(trim(Saved)) = 'null') AS null_texts, CAST(count(*) FILTER (WHERE trim(Saved) <> '' AND TRY_CAST(trim(Saved) AS DOUBLE) IS NULL) AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'Template' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Template IS NULL) AS nulls, count(*) FILTER (WHERE trim(Template) = '') AS empties, count(*) FILTER (WHERE lower(trim(Template)) = 'null') AS null_texts, CAST(0 AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'DescriptionShown' AS column_name, count(*) AS rows, count(*) FILTER (WHERE DescriptionShown IS NULL) AS nulls, count(*) FILTER (WHERE trim(DescriptionShown) = '') AS empties, count(*) FILTER (WHERE lower(trim(DescriptionShown)) = 'null') AS null_texts, CAST(count(*) FILTER (WHERE trim(DescriptionShown) <> '' AND TRY_CAST(trim(DescriptionShown) AS DOUBLE) IS NULL) AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'LeftHand' AS column_name, count(*) AS rows, count(*) FILTER (WHERE LeftHand IS NULL) AS nulls, count(*) FILTER (WHERE trim(LeftHand) = '') AS empties, count(*) FILTER (WHERE lower(trim(LeftHand)) = 'null') AS null_texts, CAST(count(*) FILTER (WHERE trim(LeftHand) <> '' AND TRY_CAST(trim(LeftHand) AS DOUBLE) IS NULL) AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'UserCountry3' AS column_name, count(*) AS rows, count(*) FILTER (WHERE UserCountry3 IS NULL) AS nulls, count(*) FILTER (WHERE trim(UserCountry3) = '') AS empties, count(*) FILTER (WHERE lower(trim(UserCountry3)) = 'null') AS null_texts, CAST(0 AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'Review_age' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Review_age IS NULL) AS nulls, count(*) FILTER (WHERE trim(Review_age) = '') AS empties, count(*) FILTER (WHERE lower(trim(Review_age)) = 'null') AS null_texts, CAST(0 AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'Review_education' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Review_education IS NULL) AS nulls, count(*) FILTER (WHERE trim(Review_education) = '') AS empties, count(*) FILTER (WHERE lower(trim(Review_education)) = 'null') AS null_texts, CAST(0 AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'Review_gender' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Review_gender IS NULL) AS nulls, count(*) FILTER (WHERE trim(Review_gender) = '') AS empties, count(*) FILTER (WHERE lower(trim(Review_gender)) = 'null') AS null_texts, CAST(0 AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'Review_income' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Review_income IS NULL) AS nulls, count(*) FILTER (WHERE trim(Review_income) = '') AS empties, count(*) FILTER (WHERE lower(trim(Review_income)) = 'null') AS null_texts, CAST(0 AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'Review_political' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Review_political IS NULL) AS nulls, count(*) FILTER (WHERE trim(Review_political) = '') AS empties, count(*) FILTER (WHERE lower(trim(Review_political)) = 'null') AS null_texts, CAST(0 AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'Review_religious' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Review_religious IS NULL) AS nulls, count(*) FILTER (WHERE trim(Review_religious) = '') AS empties, count(*) FILTER (WHERE lower(trim(Review_religious)) = 'null') AS null_texts, CAST(0 AS BIGINT) AS unreadable FROM responses
UNION ALL
SELECT 'submitted_at', count(*), count(*) FILTER (WHERE submitted_at IS NULL), 0, 0, 0 FROM responses
