-- Counts word by word, and tests every cutoff against a binomial tail that is summed term by term.
WITH texts AS (
    SELECT doc_id, lang, coalesce(text, '') AS text FROM documents
), words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS found FROM texts)
), triples AS (
    SELECT *, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS triple
    FROM words
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), covered AS (
    SELECT *, bool_or(has_twin) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS is_repeated
    FROM (SELECT *, count(triple) OVER (PARTITION BY doc_id, triple) > 1 AS has_twin FROM triples)
), word_counts AS (
    SELECT
        doc_id,
        count(word) AS n_words,
        coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        count(*) FILTER (is_repeated) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
), counts AS (
    SELECT
        *,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts JOIN word_counts USING (doc_id)
), measured AS (
    SELECT
        * EXCLUDE (text, lines),
        CASE WHEN n_words > 0 THEN list_max([
            {'severity': n_symbols / n_words / 0.1, 'name': 'symbols'},
            {'severity': n_dup_lines / len(lines) / 0.3, 'name': 'duplicate_lines'},
            {'severity': n_repeat_words / n_words / 0.3, 'name': 'repeated_words'},
            {'severity': n_capitals / word_chars / 0.2, 'name': 'capitals'},
            {'severity': word_chars / n_words / 10, 'name': 'long_words'},
            {'severity': n_words / word_chars * 3, 'name': 'short_words'}
        ]) END AS worst
    FROM (SELECT *, len(lines) - len(list_distinct(lines)) AS n_dup_lines FROM counts)
), passing AS (
    SELECT lang, worst.severity AS severity, quality
    FROM measured
    LEFT JOIN (SELECT doc_id, max(quality) AS quality FROM labels WHERE quality IN (0, 1) GROUP BY doc_id) USING (doc_id)
    WHERE NOT base_failed
), pools AS (
    SELECT lang, CASE WHEN count(*) FILTER (quality = 1) >= 150 THEN row_number() OVER (ORDER BY lang) ELSE 0 END AS pool
    FROM passing
    GROUP BY lang
), tests AS (
    SELECT
        pool,
        pow(2, step / 4) AS cutoff,
        count(*) FILTER (quality = 1) AS n,
        count(*) FILTER (quality = 1 AND severity > pow(2, step / 4)) AS n_good_rejected,
        count(*) FILTER (quality = 0 AND severity <= pow(2, step / 4)) AS n_bad_kept
    FROM (
        SELECT pool, severity, quality, unnest(generate_series(-4, 12)) AS step
        FROM passing JOIN pools ON passing.lang IS NOT DISTINCT FROM pools.lang
    )
    GROUP BY pool, step
), safe AS (
    SELECT pool, cutoff, min(n_good_rejected + n_bad_kept) AS n_errors
    FROM (SELECT *, unnest(generate_series(0, n_good_rejected)) AS k FROM tests)
    GROUP BY pool, cutoff
    HAVING sum(exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * ln(0.05) + (n - k) * ln(0.95)))
        <= 0.05 / (SELECT count(DISTINCT pool) FROM pools)
), chosen AS (
    SELECT pool, list(cutoff ORDER BY cutoff)[count(*) // 2 + 1] AS cutoff
    FROM safe
    GROUP BY pool, n_errors
    QUALIFY n_errors = min(n_errors) OVER (PARTITION BY pool)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND coalesce(worst.severity <= cutoff, true) AS kept,
    worst.severity AS severity,
    cutoff,
    worst.name AS worst_rule
FROM measured
LEFT JOIN pools ON measured.lang IS NOT DISTINCT FROM pools.lang
LEFT JOIN chosen USING (pool)
