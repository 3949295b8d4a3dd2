-- Every value of the four raw tables as text, with NaN and empty text as null.
SELECT source, column_name, text_of.data_type, CASE
    WHEN text_of.text = '' OR (text_of.data_type = 'DOUBLE' AND text_of.text LIKE '%nan') THEN NULL ELSE text_of.text
END AS text
FROM (
    SELECT 'churn_status' AS source, * FROM (
        UNPIVOT (SELECT {data_type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS '\0' FROM churn_status)
        ON COLUMNS(*) INTO NAME column_name VALUE text_of)
    UNION ALL SELECT 'sociodemo', * FROM (
        UNPIVOT (SELECT {data_type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS '\0' FROM sociodemo)
        ON COLUMNS(*))
    UNION ALL SELECT 'monthly_agg', * FROM (
        UNPIVOT (SELECT {data_type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS '\0' FROM monthly_agg)
        ON COLUMNS(*))
    UNION ALL SELECT 'data_bundle', * FROM (
        UNPIVOT (SELECT {data_type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS '\0' FROM data_bundle)
        ON COLUMNS(*))
)
