-- uses: split_scores
-- The value at a score is the greatest, over all earlier starts, of the least label rate up to any later end.
WITH steps AS (
    SELECT model, p, count(*) AS n_rows, sum(label) AS n_positive,
        sum(count(*)) OVER rising AS rows_so_far, sum(sum(label)) OVER rising AS positive_so_far
    FROM split_scores WHERE split = 'train' GROUP BY model, p
    WINDOW rising AS (PARTITION BY model ORDER BY p)
), ranges AS (
    SELECT last.model, last.p, last.n_rows, last.n_positive,
        min((last.positive_so_far - first.positive_so_far + first.n_positive)
            / (last.rows_so_far - first.rows_so_far + first.n_rows)
        ) OVER (PARTITION BY first.model, first.p ORDER BY last.p DESC) AS least_rate
    FROM steps AS first JOIN steps AS last ON first.model = last.model AND first.p <= last.p
)
SELECT model, p, n_rows, n_positive, max(least_rate) AS calibrated_p FROM ranges GROUP BY ALL
