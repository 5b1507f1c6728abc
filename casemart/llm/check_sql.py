"""DuckDB reference queries over the corpus tables, for results that can be expressed in SQL."""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_PLAIN_WORDS = rf"""regexp_extract_all(
    {_ASCII_LOWER.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _word_windows_sql(count: int) -> str:
    """Build SQL for a sliding window of up to `count` words at each position in `docs.words`."""
    return f"""SELECT row_no, start, list(word) OVER (
        PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND {count - 1} FOLLOWING
    ) AS ahead
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS start FROM docs)"""


BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_PLAIN_WORDS} AS words FROM documents
), windows AS (
    SELECT item_id, least(len(words), 13) AS size,
           unnest([array_to_string(words[i:i + 12], ' ')
                   FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS passage
    FROM (SELECT item_id, {_PLAIN_WORDS} AS words FROM benchmark) WHERE len(words) > 0
), passages AS (
    SELECT row_no, start, array_to_string(ahead[:size], ' ') AS passage
    FROM ({_word_windows_sql(13)}), (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT row_no, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM passages JOIN windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id, n_words
"""

BASE_QUALITY_COUNTS = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    FROM ({_word_windows_sql(5)}) WHERE len(ahead) = 5
), repeats AS (
    SELECT row_no, count(DISTINCT place) AS n FROM (
        SELECT row_no, unnest(range(start, start + 5)) AS place
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, ahead) > 1)
    ) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (row_no)
"""

URL_RULE_MATCHES = f"""
WITH rules(domain, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
), parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['h', 'p']) AS parts,
           {_ASCII_LOWER.format("parts['h']")} AS host, parts['p'] AS path
    FROM pages
)
SELECT page_id, host, path, (
    SELECT max_by(domain || prefix, length(domain || prefix)) FROM rules
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
) AS rule
FROM parsed
"""
