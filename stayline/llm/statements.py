"""DuckDB reference SQL for some of the corpus queries. These statements are not designed to scale."""

# Reference query for the metrics and flags of `queries.document_quality`. Evaluates every rule on every text.
DOCUMENT_QUALITY_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS spelled
    FROM numbered WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows QUALIFY count(spelled) OVER (PARTITION BY doc_id, spelled) > 1), range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND word_chars BETWEEN 3 * n_words AND 10 * n_words AND 10 * n_symbols <= n_words
        AND 10 * len(list_filter(words, lambda word: regexp_matches(word, '\pL'))) >= 8 * n_words
        AND 10 * n_dup_lines <= 3 * len(lines)
        AND 10 * len(list_filter(lines, lambda line: regexp_matches(line, '^[\s\v]*[•‣⁃◦*-]'))) <= 9 * len(lines)
        AND 10 * len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[\s\v]*$'))) <= 3 * len(lines)
    AS kept
FROM texts LEFT JOIN repeats USING (doc_id)
"""

# Reference query for the triplets of `queries.hard_negatives`. Scores every anchor against every row.
HARD_NEGATIVES_SQL = """
WITH points AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id AS id, anchor.label = other.label AS is_alike,
        coalesce(list_sum(list_transform(list_zip(anchor.vector, other.vector), lambda x: x[1] * x[2])), 0)::BIGINT
        AS score
    FROM points AS anchor JOIN points AS other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 100 = 0
), positives AS (
    FROM scores WHERE is_alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5
)
SELECT anchor_id, positives.id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, positives.id ORDER BY scores.score DESC, scores.id)::INT AS rank,
    scores.id AS negative_id, positives.score AS positive_score, scores.score AS negative_score
FROM positives JOIN scores USING (anchor_id)
WHERE NOT scores.is_alike AND 100 * scores.score BETWEEN 30 * positives.score AND 90 * positives.score
QUALIFY rank <= 10
"""
