"""Brute-force DuckDB reference queries for some corpus jobs, run against views named after the input tables."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_TOKENS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, {_WHITESPACE_TOKENS} AS words FROM documents),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
               AS shingle
    FROM words QUALIFY place <= greatest(n - 3, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id != y.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM pairs JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_OVERLAP = f"""
WITH
texts AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents),
items AS (
    SELECT row_number() OVER () AS item, coalesce(item_id::varchar, '') AS item_id, {_ALPHANUMERIC_TOKENS} AS words
    FROM benchmark),
windows AS (
    SELECT item, item_id, place, least(len(words), 10) AS size, words[place:place + 9] AS words
    FROM items, range(1, greatest(len(words) - 8, 2)) starts(place) WHERE len(words) > 0),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)),
found AS MATERIALIZED (
    SELECT doc_id, item, item_id, ahead.place, ahead.place - windows.place AS shift, sizes.size
    FROM ahead, (SELECT DISTINCT size FROM windows) sizes, windows
    WHERE windows.size = sizes.size AND windows.words = ahead.words[1:sizes.size]),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY doc_id, item, shift ORDER BY place) AS run FROM found),
matches AS (
    SELECT doc_id, item_id, count(*) + size - 1 AS length FROM runs GROUP BY doc_id, item, item_id, shift, run, size),
named AS (SELECT doc_id, list_sort(list(DISTINCT item_id)) AS ids, max(length) AS longest FROM matches GROUP BY doc_id),
hits AS (SELECT doc_id, count(DISTINCT hit) AS n FROM found, range(place, place + size) covered(hit) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n IS NOT NULL AS contaminated,
       coalesce(longest, 0) AS longest_match
FROM texts LEFT JOIN hits USING (doc_id) LEFT JOIN named USING (doc_id)
"""

NEAREST_VECTORS = """
WITH
vectors AS (
    SELECT vec_id, [floor(256 * x::double) FOR x IN embedding] AS weights FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.weights, other.weights)::bigint AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id WHERE query.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::int AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""
