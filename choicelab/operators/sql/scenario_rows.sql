-- Rows testing the example scenario type.
SELECT ResponseID, LeftHand, ScenarioType, AttributeLevel, Saved, UserCountry3 FROM responses WHERE ScenarioType = 'Gender'
