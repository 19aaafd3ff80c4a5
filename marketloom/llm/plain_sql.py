"""DuckDB reference implementations of the corpus queries expressible in plain SQL, used to test the Spark jobs."""

DOCUMENT_QUALITY = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_id, place, word || ' ' || lead(word, 1) OVER reading || ' ' || lead(word, 2) OVER reading AS phrase
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW reading AS (PARTITION BY row_id ORDER BY place)
), repeats AS (
    SELECT row_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1),
         range(3) AS steps(step)
    GROUP BY row_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
           len(lines) AS n_lines, length(regexp_replace(body, '\PL', '', 'g')) AS n_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals
    FROM texts LEFT JOIN repeats USING (row_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 3 * n_dup_lines <= 2 * n_lines AND 10 * n_symbols <= n_words
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words AND 2 * n_letters >= word_chars
           AND 5 * n_capitals <= 3 * n_letters AS kept
FROM measured
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * digit + 1, 5))::INT + 1]
                        FOR digit IN range(32)], '') AS payload_digest,
       CASE WHEN page_id IS NOT DISTINCT FROM original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""
