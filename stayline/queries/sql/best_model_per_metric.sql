-- uses: classification_metrics
SELECT *, count(*) OVER (PARTITION BY metric)::INT AS n_best
FROM (
    SELECT metric, model, value
    FROM (UNPIVOT classification_metrics ON recall, "precision", f1, roc_auc, pr_auc INTO NAME metric VALUE value)
    QUALIFY max(value) OVER (PARTITION BY metric) - value < 1e-9
)
