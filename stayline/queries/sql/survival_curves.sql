-- Kaplan-Meier curves for everyone, for the four attributes and for the age bands.
-- uses: survival_table, tenure_classes
WITH members AS (
    UNPIVOT (
        SELECT duration, event, 'all' AS everyone, gender, marital_status, listed.classe_anciennete,
            CASE WHEN age <= 18 THEN 'Under 18' WHEN age <= 50 THEN '18-50' WHEN age > 50 THEN 'Over 50' END
                AS age_group,
            (floor(age / 20)::INT * 20) || '-' || (floor(age / 20)::INT * 20 + 20) AS age_band
        FROM survival_table JOIN subscriber_static USING (subscriber_id)
        LEFT JOIN tenure_classes listed USING (classe_anciennete)
    ) ON COLUMNS(* EXCLUDE (duration, event)) INTO NAME segment VALUE level
), days AS (
    SELECT segment, level, duration,
        sum(count(event)) OVER (PARTITION BY segment, level ORDER BY duration DESC)::BIGINT AS n_at_risk,
        count(*) FILTER (event = 1) AS n_events, count(*) FILTER (event = 0) AS n_censored
    FROM (SELECT * FROM members UNION ALL SELECT DISTINCT 0, NULL, segment, level FROM members)
    GROUP BY segment, level, duration
), curves AS (
    SELECT *, product(1 - n_events / n_at_risk) OVER so_far AS survival,
        sum(n_events / (n_at_risk * (n_at_risk - n_events))) OVER so_far AS greenwood
    FROM days
    WINDOW so_far AS (PARTITION BY segment, level ORDER BY duration)
)
SELECT * EXCLUDE (greenwood, width), survival ** exp(width) AS survival_lower, survival ** exp(-width) AS survival_upper
FROM (SELECT *, if(survival IN (0, 1), 0, 1.959964 * sqrt(greenwood) / abs(ln(survival))) AS width FROM curves)
