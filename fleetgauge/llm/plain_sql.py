"""Independent DuckDB reference queries for two reports, run against a ``documents`` view."""

EXACT_DUPLICATES_SQL = """
WITH digests AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""

QUALITY_RULES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS phrase
    FROM placed
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS covered_words
    FROM (
        SELECT doc_id, unnest(range(place, place + 8)) AS covered
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    )
    GROUP BY 1
),
measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered_words, 0) AS n_repeat_words,
           len(list_distinct(words)) AS kinds,
           len(list_filter(words, lambda word: NOT regexp_matches(word, '\p{L}'))) AS letterless,
           len(regexp_extract_all(whole, '\p{Lu}')) AS capitals,
           len(regexp_extract_all(whole, '[\x00-\x08\x{FFFD}]')) AS broken,
           len(lines) AS n_lines,
           len(list_filter(lines, lambda line:
               regexp_matches(line, '[.!?…。！？]["''”’)]?[\x20\x09-\x0D]*$'))) AS finished
    FROM texts
    LEFT JOIN repeats USING (doc_id)
),
judged AS (
    SELECT *,
           if(n_words < 20, 1, 0)
           + if(100 * n_repeat_words > 30 * n_words, 2, 0)
           + if(word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 4, 0)
           + if(4 * n_symbols > n_words, 8, 0)
           + if(5 * capitals > 2 * word_chars, 16, 0)
           + if(5 * letterless > 2 * n_words, 32, 0)
           + if(kinds * kinds < 2 * n_words, 64, 0)
           + if(100 * broken > word_chars, 128, 0)
           + if(10 * n_dup_lines > 3 * n_lines, 256, 0)
           + if(10 * finished < n_lines, 512, 0) AS bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       bits % 4 > 0 AS base_failed, bits % 256 = 0 AS kept, bits::BIGINT AS failure_bits,
       2 AS policy_version
FROM judged
"""
