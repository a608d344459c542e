-- One row per panel.
SELECT DISTINCT ON (ResponseID, TRY_CAST(trim(LeftHand) AS DOUBLE)) * FROM responses
