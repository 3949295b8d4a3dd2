-- Every spelling of a month in the two monthly sources that is valid, with its first day.
SELECT text, try(make_date(digits[1:4]::INT, digits[5:]::INT, 1)) AS period_date
FROM (
    SELECT text, replace(text, '/', '') AS digits
    FROM (SELECT period_id AS text FROM monthly_agg UNION SELECT periode FROM data_bundle)
)
WHERE regexp_full_match(digits, '[0-9]{5,6}') AND period_date IS NOT NULL
