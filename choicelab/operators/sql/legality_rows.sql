-- Pedestrian-versus-pedestrian rows with a crossing signal.
SELECT ResponseID, LeftHand, PedPed, CrossingSignal, Saved, UserCountry3 FROM responses WHERE TRY_CAST(trim(PedPed) AS DOUBLE) = 1 AND TRY_CAST(trim(CrossingSignal) AS DOUBLE) IN (1, 2)
