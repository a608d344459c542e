-- Rows with a code that cannot be read as an allowed value, with the first failing column.
SELECT * FROM (SELECT ResponseID, UserID, ScenarioOrder, Saved, Intervention, PedPed, Barrier, CrossingSignal, LeftHand, CASE WHEN (ScenarioOrder IS NOT NULL AND trim(ScenarioOrder) <> '' AND trim(ScenarioOrder) <> 'NA' AND coalesce(TRY_CAST(trim(ScenarioOrder) AS DOUBLE) NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13), TRUE)) THEN 'ScenarioOrder' WHEN (Saved IS NOT NULL AND trim(Saved) <> '' AND trim(Saved) <> 'NA' AND coalesce(TRY_CAST(trim(Saved) AS DOUBLE) NOT IN (0, 1), TRUE)) THEN 'Saved' WHEN (Intervention IS NOT NULL AND trim(Intervention) <> '' AND trim(Intervention) <> 'NA' AND coalesce(TRY_CAST(trim(Intervention) AS DOUBLE) NOT IN (0, 1), TRUE)) THEN 'Intervention' WHEN (PedPed IS NOT NULL AND trim(PedPed) <> '' AND trim(PedPed) <> 'NA' AND coalesce(TRY_CAST(trim(PedPed) AS DOUBLE) NOT IN (0, 1), TRUE)) THEN 'PedPed' WHEN (Barrier IS NOT NULL AND trim(Barrier) <> '' AND trim(Barrier) <> 'NA' AND coalesce(TRY_CAST(trim(Barrier) AS DOUBLE) NOT IN (0, 1), TRUE)) THEN 'Barrier' WHEN (CrossingSignal IS NOT NULL AND trim(CrossingSignal) <> '' AND trim(CrossingSignal) <> 'NA' AND coalesce(TRY_CAST(trim(CrossingSignal) AS DOUBLE) NOT IN (0, 1, 2), TRUE)) THEN 'CrossingSignal' WHEN (LeftHand IS NOT NULL AND trim(LeftHand) <> '' AND trim(LeftHand) <> 'NA' AND coalesce(TRY_CAST(trim(LeftHand) AS DOUBLE) NOT IN (0, 1), TRUE)) THEN 'LeftHand' END AS reason FROM responses) WHERE reason IS NOT NULL
