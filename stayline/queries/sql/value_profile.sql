-- uses: raw_cells
SELECT source, column_name, count(*) AS n_rows, count(*) - count(text) AS n_null,
    count(DISTINCT if(text = '-0.0' AND data_type = 'DOUBLE', '0.0', text)) AS n_distinct,
    sum(coalesce(length(text), 0)) FILTER (data_type = 'VARCHAR')::BIGINT AS n_chars,
    sum(try_cast(text AS DOUBLE)) FILTER (data_type = 'DOUBLE') AS total
FROM raw_cells
GROUP BY ALL
