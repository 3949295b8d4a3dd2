-- uses: grouped_attributions
WITH ranked AS (
    SELECT *, count(value_num) OVER (PARTITION BY model, feature) AS n,
        rank() OVER (PARTITION BY model, feature ORDER BY value_num NULLS LAST) - 1 AS smaller,
        count(*) OVER (PARTITION BY model, feature, value_num) AS equal
    FROM grouped_attributions
)
SELECT model, feature, if(value_num IS NULL, NULL, 5 * (2 * smaller + equal) // n)::INT AS band_no,
    if(value_num IS NULL, value_str, NULL) AS level, count(*) AS n_rows,
    min(value_num) AS min_value, max(value_num) AS max_value, avg(shap_value) AS shap_mean,
    min(shap_value) AS shap_min, median(shap_value) AS shap_median, max(shap_value) AS shap_max,
    avg((shap_value > 0)::INT) AS share_raising
FROM ranked
GROUP BY ALL
