-- uses: model_classes
SELECT subscriber_id, max(class) FILTER (model = 'logistic') AS logistic_class,
    max(class) FILTER (model = 'gbt_shallow') AS gbt_shallow_class,
    max(class) FILTER (model = 'gbt_deep') AS gbt_deep_class, max(class) FILTER (model = 'forest') AS forest_class,
    sum(class)::INT AS votes_churn, votes_churn IN (0, 4) AS all_agree,
    greatest(votes_churn, 4 - votes_churn) AS majority_size
FROM model_classes
WHERE model IN ('logistic', 'gbt_shallow', 'gbt_deep', 'forest')
GROUP BY subscriber_id
HAVING count(*) = 4
