-- Every current score with its class at the model's own cheapest threshold.
-- uses: threshold_study
SELECT subscriber_id, model, p, (p >= threshold)::INT AS class
FROM current_scores JOIN threshold_study USING (model)
WHERE fn_cost = 5
