-- Rows whose readable Saved equals their readable Intervention.
SELECT ResponseID, LeftHand, Saved, Intervention, UserCountry3 FROM responses WHERE TRY_CAST(trim(Saved) AS DOUBLE) = TRY_CAST(trim(Intervention) AS DOUBLE)
