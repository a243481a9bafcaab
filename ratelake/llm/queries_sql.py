"""DuckDB SQL equivalents of selected corpus jobs. The queries assume that input rows have unique ids."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORD_PATTERN_SQL = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

CONTAMINATION_REPORT = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words FROM benchmark),
passages AS (
    SELECT item_id, unnest([words[i : i + 9] FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS passage
    FROM items WHERE len(words) > 0),
widths AS (SELECT DISTINCT len(passage) AS width FROM passages),
runs AS (
    SELECT doc_id, width, unnest(range(len(words))) AS place,
        unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words))]) AS run
    FROM texts, widths),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM runs JOIN (SELECT item_id, array_to_string(passage, ' ') AS run, len(passage) AS width FROM passages)
        USING (run, width)),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""

BACKOFF_SCORES = f"""
WITH words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM (SELECT doc_id, regexp_extract_all(lower(text), {_WORD_PATTERN_SQL}) AS words FROM documents)),
grams AS (
    SELECT *, lag(word) OVER in_text AS before, lag(word, 2) OVER in_text AS earlier
    FROM words WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)),
elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n0,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS n1,
        count(before) OVER (PARTITION BY before, word) - count(before) OVER (PARTITION BY before, word, doc_id) AS n2,
        count(earlier) OVER (PARTITION BY earlier, before, word)
            - count(earlier) OVER (PARTITION BY earlier, before, word, doc_id) AS n3
    FROM grams),
scored AS (
    SELECT doc_id, n1 = 0 AS is_unknown, least(place, 3) - sign(n1) - sign(n2) - sign(n3) AS given_up,
        CASE WHEN n3 > 0 THEN n3 / lag(n2) OVER in_text
            WHEN n2 > 0 THEN n2 / lag(n1) OVER in_text
            ELSE greatest(n1, 1) / greatest(n0, 1) END AS frequency
    FROM elsewhere WINDOW in_text AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(frequency) AS n_words, count(*) FILTER (given_up > 0) AS n_backed_off,
    count(*) FILTER (is_unknown) AS n_unknown,
    coalesce(sum(log10(frequency) + given_up * log10(0.4)), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i : i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS s
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents)
    WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (s)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reachable.doc_id, links.other FROM reachable JOIN links ON reachable.other = links.doc_id)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reachable.doc_id) AS n_shingles,
    min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable GROUP BY doc_id
"""


def _assign_centroids_cte(step: int) -> str:
    return f"""
nearest_{step} AS (
    SELECT vec_id, part, entry, sum((x - center) * (x - center)) AS distance
    FROM components JOIN codebooks_{step} USING (part, place) GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1)"""


def _update_centroids_cte(step: int) -> str:
    return f"""
codebooks_{step + 1} AS (
    SELECT part, entry, place, coalesce(floor(avg(x))::BIGINT, center) AS center
    FROM codebooks_{step} LEFT JOIN (nearest_{step} JOIN components USING (vec_id, part)) USING (part, entry, place)
    GROUP BY part, entry, place, center)"""


COMPRESSED_EMBEDDINGS = f"""
WITH kept AS (SELECT * FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
components AS (
    SELECT vec_id, place // (length // 16) AS part, place, floor(256 * x::DOUBLE)::BIGINT AS x
    FROM (SELECT vec_id, len(embedding) AS length, unnest(range(length)) AS place, unnest(embedding) AS x FROM kept)),
codebooks_0 AS (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x AS center
    FROM components QUALIFY entry < 64),
{_assign_centroids_cte(0)}, {_update_centroids_cte(0)}, {_assign_centroids_cte(1)}, {_update_centroids_cte(1)}, {_assign_centroids_cte(2)}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(center, ',' ORDER BY part, entry, place)) FROM codebooks_2) AS codebooks_sha256
FROM nearest_2 JOIN kept USING (vec_id) GROUP BY vec_id, label
"""
