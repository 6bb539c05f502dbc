"""DuckDB reference SQL for the expected results of corpus queries that can be expressed in SQL."""

_LOWERED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP = f"""
    WITH docs AS (SELECT doc_id, {_LOWERED_WORDS} AS words FROM documents),
    items AS (
        SELECT item_id::VARCHAR AS item, {_LOWERED_WORDS} AS words, least(len(words), 13) AS size
        FROM benchmark
    ),
    windows AS (
        SELECT item, size,
               unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM items WHERE size > 0
    ),
    places AS (
        SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
               unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM docs, (SELECT DISTINCT size FROM windows)
    ),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS items
        FROM (
            SELECT doc_id, item, unnest(range(start, start + size)) AS word
            FROM places JOIN windows USING (phrase)
        )
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
           coalesce(len(items), 0) AS n_items,
           sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)
"""

QUALITY_VERDICTS = r"""
    WITH parsed AS (
        SELECT doc_id, lower(source) AS host, coalesce(text, '') AS body,
               regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(body, chr(10))
                   IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ),
    triples AS (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
               unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS triple
        FROM parsed
    ),
    repeats AS (
        SELECT doc_id, count(DISTINCT start + shift) AS repeated
        FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
             range(3) shifts(shift)
        GROUP BY doc_id
    ),
    measured AS (
        SELECT doc_id, host, len(words) AS n_words,
               length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
               len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
               len(lines) - len(list_distinct(lines)) AS n_dup_lines,
               coalesce(repeated, 0) AS n_repeat_words,
               n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
               base_failed OR 10 * n_symbols > n_words OR 2 * n_dup_lines > len(lines) AS failed
        FROM parsed LEFT JOIN repeats USING (doc_id)
    ),
    hosts AS (
        SELECT host, count(*) AS n, count_if(failed) AS failures
        FROM measured WHERE host IS NOT NULL GROUP BY host
    ),
    prior AS (
        SELECT mean, (variance / (mean * (1 - mean)) - noise) / (1 - noise) AS correlation,
               if(variance = 0 OR noise = 1, 1000,
                  greatest(2, 1 / greatest(correlation, 1 / 1001) - 1)) AS strength
        FROM (
            SELECT avg(failures / n) AS mean, var_pop(failures / n) AS variance, avg(1 / n) AS noise
            FROM hosts
        )
    ),
    rates AS (SELECT host, (failures + mean * strength) / (n + strength) AS rate FROM hosts, prior)
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
           NOT failed AND coalesce(rate, 0) <= 0.5 AS kept, rate AS host_failure_rate
    FROM measured LEFT JOIN rates USING (host)
"""
