"""Brute-force DuckDB SQL reference implementations of some `queries`. Input tables are read from same-named views."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES = rf"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 85 * (x.size + y.size - n)),
reached AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

WARC_ROUND_TRIP = """
WITH measured AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages)
SELECT * EXCLUDE (refers_to), if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to FROM measured
"""

_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH worded AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE size > 0),
passages AS (
    SELECT doc_id, size, unnest(range(len(words))) AS start,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) + 1)]) AS passage
    FROM worded, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS place FROM passages JOIN windows USING (size, passage))
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) GROUP BY doc_id, len(words)
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE
orders AS (
    SELECT '' AS filter_order
    UNION ALL SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)),
texts AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body FROM documents),
judged AS (
    SELECT part, quality, toxic, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)),
steps AS (
    SELECT part, quality, toxic, failed, filter_order, step::INT AS step, filter_order[step] AS letter,
        contains(failed, letter) AS fails,
        len([i FOR i IN range(1, step) IF contains(failed, filter_order[i])]) > 0 AS gone
    FROM judged, orders, range(1, 6) AS numbers(step) WHERE length(filter_order) = 5),
counts AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (NOT fails AND NOT gone) AS kept,
        count(*) FILTER (fails AND NOT gone) AS removed,
        count(*) FILTER (fails AND gone) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
        count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost
    FROM steps GROUP BY ALL)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS "filter"
FROM counts
"""


def _assignment_cte(iteration: int) -> str:
    return f"""
assigned_{iteration} AS (
    SELECT vec_id, vector, cluster,
        list_sum([(vector[i] - centroid[i]) * (vector[i] - centroid[i]) FOR i IN range(1, 65)])::BIGINT AS distance
    FROM vectors, centroids_{iteration}
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)"""


def _centroid_update_cte(iteration: int) -> str:
    return f"""
centroids_{iteration + 1} AS (
    SELECT cluster, coalesce(moved, centroid) AS centroid FROM centroids_{iteration} LEFT JOIN (
        SELECT cluster, list(mean ORDER BY i) AS moved FROM (
            SELECT cluster, i, floor(sum(vector[i]) / count(*))::BIGINT AS mean
            FROM assigned_{iteration}, range(1, 65) AS places(i) GROUP BY ALL)
        GROUP BY cluster) USING (cluster))"""


CENTROID_CLUSTERS = f"""
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
centroids_0 AS (
    SELECT (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INT AS cluster, vector AS centroid
    FROM vectors QUALIFY cluster < 40),
{"".join(f"{_assignment_cte(iteration)},{_centroid_update_cte(iteration)}," for iteration in range(5))}{_assignment_cte(5)}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_5 JOIN centroids_5 USING (cluster)
"""
