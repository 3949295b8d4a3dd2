-- uses: raw_cells
SELECT source, column_name, replace(lower(data_type), 'varchar', 'string') AS data_type, count(*) AS n_rows,
    count(*) OVER (PARTITION BY source)::INT AS n_columns, count(*) - count(text) AS n_null
FROM raw_cells
GROUP BY source, column_name, raw_cells.data_type
