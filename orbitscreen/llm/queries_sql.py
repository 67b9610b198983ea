"""Brute-force reference implementations of selected corpus queries in DuckDB SQL."""

from __future__ import annotations

import string

_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_REACH = """
reach(id, other) AS (
    SELECT id, id FROM nodes UNION SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.one),
components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT DISTINCT item_id, text, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, text, start, least(len(words), 10) AS size, words[start:start + 9] AS run
    FROM items, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS starts(start) WHERE len(words) > 0),
runs AS (
    SELECT doc_id, start, words[start:start + size - 1] AS run
    FROM docs, (SELECT DISTINCT size FROM windows), unnest(range(1, len(words) - size + 2)) AS starts(start)),
found AS (
    SELECT doc_id, item_id, text, size, runs.start, runs.start - windows.start AS shift,
        runs.start - row_number() OVER (
            PARTITION BY doc_id, item_id, text, runs.start - windows.start ORDER BY runs.start) AS stretch
    FROM runs JOIN windows USING (run)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS ids
    FROM found, unnest(range(start, start + size)) AS covered(word) GROUP BY doc_id),
matches AS (SELECT doc_id, count(*) + max(size) - 1 AS words FROM found GROUP BY doc_id, item_id, text, shift, stretch)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated,
    (SELECT coalesce(max(words), 0) FROM matches WHERE matches.doc_id = docs.doc_id) AS longest_match
FROM docs LEFT JOIN hits USING (doc_id)"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END),{_REACH}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE one = id) AS n_links, component_id, id = component_id AS kept
FROM components"""

DOCUMENT_DUPLICATES = rf"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM docs, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS starts(start) WHERE len(words) > 0),
nodes AS (SELECT doc_id AS id, count(shingle) AS size FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN nodes a ON a.id = one JOIN nodes b ON b.id = other
    WHERE 100 * shared.size >= 75 * (a.size + b.size - shared.size)),{_REACH}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept
FROM components JOIN nodes USING (id)"""
