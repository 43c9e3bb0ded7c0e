"""DuckDB SQL equivalents of the jobs in ``queries`` that can be expressed in SQL."""

_WORD = r"[^\x20\x09-\x0D]+"
_WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

WITHOUT_BOILERPLATE = f"""
WITH pages AS (
    SELECT *, row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS n_pages,
           string_split(text, chr(10)) AS lines
    FROM documents
), frequent AS (
    SELECT source, list(line) AS boilerplate
    FROM (
        SELECT source, line
        FROM (SELECT source, page, n_pages, trim(unnest(lines), {_WHITESPACE}) AS line FROM pages)
        WHERE line <> ''
        GROUP BY source, line, n_pages
        HAVING count(DISTINCT page) >= 3 AND count(DISTINCT page) / n_pages > 0.02
    )
    GROUP BY source
)
SELECT doc_id, source,
       CASE WHEN text IS NOT NULL THEN coalesce(array_to_string(content, chr(10)), '') END AS text,
       coalesce(len(lines) - len(content), 0) AS n_removed_lines
FROM (
    SELECT p.*,
           list_filter(lines, lambda l: NOT list_contains(coalesce(boilerplate, []), trim(l, {_WHITESPACE}))) AS content
    FROM pages p LEFT JOIN frequent f ON p.source IS NOT DISTINCT FROM f.source
)
"""

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}'), '{_WORD}') AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest(if(len(w) < 2, w, list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]))) AS s
    FROM worded
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (s)
    GROUP BY one, other, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, coalesce(max(n), 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id)
GROUP BY doc_id
"""
