"""DuckDB reference queries that define the expected results of corpus jobs."""

QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeated_windows AS (
    SELECT doc_id, place FROM texts, unnest(range(1, len(words) - 1)) AS starts(place)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[place], words[place + 1], words[place + 2]) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM repeated_windows, range(3) AS steps(step) GROUP BY doc_id
), measured AS (
    SELECT doc_id, source, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
        base_failed OR 10 * n_symbols > n_words AS rule_failed
    FROM texts LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT source, count(*)::DOUBLE AS n, count_if(rule_failed)::DOUBLE AS failed
    FROM measured WHERE source IS NOT NULL GROUP BY source
), prior AS (
    SELECT sum(failed) / sum(n) AS mean,
        (sum(failed * failed / n) - sum(failed) * mean) / (mean * (1 - mean)) - count(*) + 1 AS excess,
        (sum(n) - sum(n * n) / sum(n) - count(*) + 1) / excess - 1 AS estimate,
        if(excess > 0 AND count(*) > 1 AND sum(n) > count(*), least(greatest(estimate, 2), 1e6), 1e6) AS strength
    FROM hosts
), verdicts AS (
    SELECT source, (failed + mean * strength) / (n + strength) AS host_failure_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT rule_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept,
    rule_failed, source, host_failure_rate, coalesce(host_failure_rate > 0.5, false) AS host_rejected
FROM measured LEFT JOIN verdicts USING (source)
"""
