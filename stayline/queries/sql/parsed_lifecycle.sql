-- All raw lifecycle rows with the outcome flag and parsed dates. A stayer's churn date is still there.
SELECT
    subscriber_id,
    nullif(churn, '') AS churn,
    CASE WHEN regexp_full_match(COLUMNS('^dat.*|.*_date$'), '\d\d?[A-Za-z]{3}\d{4}(:\d\d?){3}\.\d{1,6}')
        THEN try_strptime(COLUMNS('^dat.*|.*_date$'), '%d%b%Y:%H:%M:%S.%f') END AS '\0',
    nullif(classe_anciennete, '') AS classe_anciennete,
    nullif(sales_channel_description, '') AS sales_channel_description,
    coalesce(regexp_full_match(lower(churn), '[\s\pZ]*yes[\s\pZ]*'), false) AS is_churn
FROM churn_status
