-- All words split on whitespace, positioned by ascending count
-- DuckDB over views named after the tables.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM corpus_lines),
w AS (SELECT unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS token FROM lines WHERE text IS NOT NULL),
c AS (SELECT token, count(*) AS count FROM w WHERE regexp_full_match(token, '[a-zA-Z]+') GROUP BY token)
SELECT token, count, row_number() OVER (ORDER BY count, token DESC) AS position FROM c
