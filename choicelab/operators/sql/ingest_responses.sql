-- Typed rows that pass validation.
SELECT ResponseID, ExtendedSessionID, UserID, CASE WHEN TRY_CAST(trim(ScenarioOrder) AS DOUBLE) = floor(TRY_CAST(trim(ScenarioOrder) AS DOUBLE)) THEN CAST(TRY_CAST(trim(ScenarioOrder) AS DOUBLE) AS INTEGER) END AS ScenarioOrder, CASE WHEN TRY_CAST(trim(Saved) AS DOUBLE) = floor(TRY_CAST(trim(Saved) AS DOUBLE)) THEN CAST(TRY_CAST(trim(Saved) AS DOUBLE) AS INTEGER) END AS Saved, CASE WHEN TRY_CAST(trim(Intervention) AS DOUBLE) = floor(TRY_CAST(trim(Intervention) AS DOUBLE)) THEN CAST(TRY_CAST(trim(Intervention) AS DOUBLE) AS INTEGER) END AS Intervention, CASE WHEN TRY_CAST(trim(PedPed) AS DOUBLE) = floor(TRY_CAST(trim(PedPed) AS DOUBLE)) THEN CAST(TRY_CAST(trim(PedPed) AS DOUBLE) AS INTEGER) END AS PedPed, CASE WHEN TRY_CAST(trim(Barrier) AS DOUBLE) = floor(TRY_CAST(trim(Barrier) AS DOUBLE)) THEN CAST(TRY_CAST(trim(Barrier) AS DOUBLE) AS INTEGER) END AS Barrier, CASE WHEN TRY_CAST(trim(CrossingSignal) AS DOUBLE) = floor(TRY_CAST(trim(CrossingSignal) AS DOUBLE)) THEN CAST(TRY_CAST(trim(CrossingSignal) AS DOUBLE) AS INTEGER) END AS CrossingSignal, CASE WHEN TRY_CAST(trim(LeftHand) AS DOUBLE) = floor(TRY_CAST(trim(LeftHand) AS DOUBLE)) THEN CAST(TRY_CAST(trim(LeftHand) AS DOUBLE) AS INTEGER) END AS LeftHand, ScenarioType, AttributeLevel, Template, CASE WHEN trim(UserCountry3) = '' OR UserCountry3 = 'null' THEN NULL ELSE UserCountry3 END AS UserCountry3, CASE WHEN trim(Review_gender) = '' OR Review_gender = 'null' THEN NULL ELSE Review_gender END AS Review_gender, CASE WHEN trim(Review_age) = '' OR Review_age = 'null' THEN NULL ELSE Review_age END AS Review_age, submitted_at FROM responses WHERE (CASE WHEN (ScenarioOrder IS NOT NULL AND trim(ScenarioOrder) <> '' AND trim(ScenarioOrder) <> 'NA' AND coalesce(TRY_CAST(trim(ScenarioOrder) AS DOUBLE) NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13), TRUE)) THEN 'ScenarioOrder' WHEN (Saved IS NOT NULL AND trim(Saved) <> '' AND trim(Saved) <> 'NA' AND coalesce(TRY_CAST(trim(Saved) AS DOUBLE) NOT IN (0, 1), TRUE)) THEN 'Saved' WHEN (Intervention IS NOT NULL AND trim(Intervention) <> '' AND trim(Intervention) <> 'NA' AND coalesce(TRY_CAST(trim(Intervention) AS DOUBLE) NOT IN (0, 1), TRUE)) THEN 'Intervention' WHEN (PedPed IS NOT NULL AND trim(PedPed) <> '' AND trim(PedPed) <> 'NA' AND coalesce(TRY_CAST(trim(PedPed) AS DOUBLE) NOT IN (0, 1), TRUE)) THEN 'PedPed' WHEN (Barrier IS NOT NULL AND trim(Barrier) <> '' AND trim(Barrier) <> 'NA' AND coalesce(TRY_CAST(trim(Barrier) AS DOUBLE) NOT IN (0, 1), TRUE)) THEN 'Barrier' WHEN (CrossingSignal IS NOT NULL AND trim(CrossingSignal) <> '' AND trim(CrossingSignal) <> 'NA' AND coalesce(TRY_CAST(trim(CrossingSignal) AS DOUBLE) NOT IN (0, 1, 2), TRUE)) THEN 'CrossingSignal' WHEN (LeftHand IS NOT NULL AND trim(LeftHand) <> '' AND trim(LeftHand) <> 'NA' AND coalesce(TRY_CAST(trim(LeftHand) AS DOUBLE) NOT IN (0, 1), TRUE)) THEN 'LeftHand' END) IS NULL
