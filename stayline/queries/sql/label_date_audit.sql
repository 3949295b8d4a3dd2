-- uses: parsed_lifecycle, date_column_profile
SELECT column_name, count(*) FILTER (is_churn) AS n_churn, count(*) FILTER (NOT is_churn) AS n_no_churn,
    avg(parses::INT) FILTER (is_churn) AS share_churn, avg(parses::INT) FILTER (NOT is_churn) AS share_no_churn
FROM (
    UNPIVOT (SELECT is_churn, COLUMNS('^dat.*|.*_date$') IS NOT NULL AS '\0' FROM parsed_lifecycle)
    ON COLUMNS(* EXCLUDE (is_churn)) INTO NAME column_name VALUE parses
)
WHERE column_name IN (SELECT column_name FROM date_column_profile WHERE source = 'churn_status')
GROUP BY ALL
