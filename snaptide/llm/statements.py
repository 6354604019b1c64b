"""Brute-force DuckDB SQL implementations of selected corpus queries, run against views named after the tables."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, v.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_CONTAMINATION = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 10) AS width
    FROM benchmark
), item_windows AS (
    SELECT item_id,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS w
    FROM items WHERE width > 0
), doc_words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs
), ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM doc_words
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
    FROM ahead JOIN (SELECT DISTINCT width FROM items WHERE width > 0) ON len(words) >= width
    JOIN item_windows ON w = array_to_string(words[1:width], ' ')
), found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents
), doc_words AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs
), shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS w
    FROM doc_words QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(w) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.w = b.w AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT source, target FROM common JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

REPEATED_LINES = """
WITH docs AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents
), doc_lines AS (
    SELECT doc_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM docs
), windows AS (
    SELECT doc_id, place, max(place) OVER ahead AS last_place, list(bare) OVER ahead AS w
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM doc_lines) WHERE bare <> ''
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    FROM windows WHERE len(w) = 3 QUALIFY row_number() OVER (PARTITION BY w ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, last_place + 1)) AS place, true AS is_gone FROM later
), marked AS (
    SELECT *, is_gone AND lag(is_gone) OVER (PARTITION BY doc_id ORDER BY place) IS NULL AS starts_run
    FROM doc_lines LEFT JOIN removed USING (doc_id, place)
)
SELECT doc_id, count(is_gone) AS n_removed_lines, count(*) FILTER (starts_run) AS n_spans,
    if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_gone IS NULL), ''), NULL) AS text
FROM docs LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
