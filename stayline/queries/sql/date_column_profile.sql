-- uses: raw_cells, parsed_periods
SELECT source, column_name, kind, count(parsed) AS n_parsed, count(parsed) / count(*) AS share_parsed,
    min(parsed) AS earliest, max(parsed) AS latest
FROM (
    SELECT source, column_name, text, if(lower(column_name) IN ('period_id', 'periode'), 'period', 'timestamp') AS kind,
        CASE WHEN kind = 'period' THEN period_date::TIMESTAMP
            WHEN regexp_full_match(text, '\d\d?[A-Za-z]{3}\d{4}(:\d\d?){3}\.\d{1,6}')
            THEN try_strptime(text, '%d%b%Y:%H:%M:%S.%f') END AS parsed
    FROM raw_cells LEFT JOIN parsed_periods USING (text)
)
GROUP BY ALL
HAVING kind = 'period' OR 5 * count(parsed) > 4 * count(text)
