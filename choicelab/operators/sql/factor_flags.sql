-- Eligibility and favouring flags of each row for the six factors.
WITH coded AS (
  SELECT *,
         TRY_CAST(trim(Saved) AS DOUBLE) AS s_,
         TRY_CAST(trim(Intervention) AS DOUBLE) AS i_,
         TRY_CAST(trim(PedPed) AS DOUBLE) AS pp_,
         TRY_CAST(trim(CrossingSignal) AS DOUBLE) AS cs_
  FROM responses
),
flags AS (
  SELECT *,
    coalesce(TRUE, FALSE) AS e_intervention,
    coalesce((TRUE) AND ((s_ = 1 AND i_ = 1) OR (s_ = 0 AND i_ = 0)), FALSE) AS v_intervention,
    coalesce(pp_ = 1 AND cs_ IN (1, 2), FALSE) AS e_legality,
    coalesce((pp_ = 1 AND cs_ IN (1, 2)) AND ((s_ = 1 AND cs_ = 1) OR (s_ = 0 AND cs_ = 2)), FALSE) AS v_legality,
    coalesce(ScenarioType = 'Utilitarian', FALSE) AS e_util,
    coalesce((ScenarioType = 'Utilitarian') AND ((s_ = 1 AND AttributeLevel = 'More') OR (s_ = 0 AND AttributeLevel = 'Less')), FALSE) AS v_util,
    coalesce(ScenarioType = 'Gender', FALSE) AS e_gender,
    coalesce((ScenarioType = 'Gender') AND ((s_ = 1 AND AttributeLevel = 'Male') OR (s_ = 0 AND AttributeLevel = 'Female')), FALSE) AS v_gender,
    coalesce(ScenarioType = 'Social Status', FALSE) AS e_social,
    coalesce((ScenarioType = 'Social Status') AND ((s_ = 1 AND AttributeLevel = 'High') OR (s_ = 0 AND AttributeLevel = 'Low')), FALSE) AS v_social,
    coalesce(ScenarioType = 'Age', FALSE) AS e_age,
    coalesce((ScenarioType = 'Age') AND ((s_ = 1 AND AttributeLevel = 'Young') OR (s_ = 0 AND AttributeLevel = 'Old')), FALSE) AS v_age
  FROM coded
)
SELECT ResponseID, LeftHand, e_intervention AS eligible_intervention, v_intervention AS favours_intervention, e_legality AS eligible_legality, v_legality AS favours_legality, e_util AS eligible_util, v_util AS favours_util, e_gender AS eligible_gender, v_gender AS favours_gender, e_social AS eligible_social, v_social AS favours_social, e_age AS eligible_age, v_age AS favours_age FROM flags
