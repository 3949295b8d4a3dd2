-- uses: score_steps
SELECT model, sum(pos + neg)::BIGINT AS n_rows, sum(pos)::BIGINT AS n_positive,
    coalesce(sum(pos / positives) FILTER (p > 0.5), 0) AS recall,
    coalesce(sum(pos) FILTER (p > 0.5) / sum(pos + neg) FILTER (p > 0.5), 0) AS "precision",
    if(recall > 0, 2 * recall * "precision" / (recall + "precision"), 0) AS f1,
    sum(pos * (negatives - fp + neg / 2) / (positives * negatives)) AS roc_auc,
    sum(pos / positives * tp / (tp + fp)) AS pr_auc
FROM score_steps
GROUP BY model
