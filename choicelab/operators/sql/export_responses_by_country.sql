-- The responses as written and read back.
SELECT ResponseID, LeftHand, UserID, UserCountry3, Saved, Review_age, submitted_at FROM responses
