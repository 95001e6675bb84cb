"""DuckDB SQL reference implementations of the exact corpus queries, used as test oracles."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

TEXTS_WITHOUT_REPEATED_LINES_SQL = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, line_no, text, len({_WORDS_SQL}) AS n_words
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS text FROM lines)
    WHERE text != ''
), runs AS (
    SELECT doc_id, line_no AS first_no, max(line_no) OVER down AS last_no,
           list(text) OVER down AS contents
    FROM filled, (VALUES (1), (2), (3)) widths(width)
    WINDOW down AS (
        PARTITION BY doc_id, width ORDER BY line_no ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    )
    QUALIFY len(contents) = width AND (width = 3 OR sum(n_words) OVER down >= 8)
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_no, last_no)) AS line_no, true AS is_gone
    FROM (
        FROM runs
        QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_no) > 1
    )
), edited AS (
    SELECT doc_id, count(is_gone) AS n,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_gone IS NULL), '') AS rest
    FROM lines LEFT JOIN removed USING (doc_id, line_no) GROUP BY doc_id
)
SELECT doc_id, rest AS text, coalesce(n, 0)::INTEGER AS n_lines_removed
FROM documents LEFT JOIN edited USING (doc_id)
"""

URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, {_WORDS_SQL} AS words
    FROM (SELECT doc_id, translate(text, {_LOWERCASE_TRANSLATE_ARGS}) AS text FROM documents)
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)),
        lambda start: array_to_string(words[start:start + 4], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(member) AS component_id,
       doc_id = min(member) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id) GROUP BY doc_id, n
"""

REPEATED_PASSAGE_DIGESTS_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS word_no
    FROM (SELECT doc_id, {_WORDS_SQL} AS parts FROM documents)
), windows AS (
    SELECT doc_id, word_no, string_agg(word, ' ') OVER ahead AS phrase FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS word_no, true AS is_gone
    FROM (
        SELECT doc_id, word_no AS start FROM windows
        QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, word_no) > 1
    )
)
SELECT doc_id, count(word) AS n_words, count(is_gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (is_gone IS NULL), ''))
           AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, word_no)
GROUP BY doc_id
"""
