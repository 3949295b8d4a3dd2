-- uses: model_votes
SELECT agreement, count(subscriber_id) AS n_subscribers,
    100 * n_subscribers / greatest(sum(n_subscribers) OVER (), 1) AS pct
FROM (VALUES ('all_4_agree', 4), ('3_1_split', 3), ('2_2_split', 2)) splits(agreement, majority_size)
LEFT JOIN model_votes USING (majority_size)
GROUP BY agreement
