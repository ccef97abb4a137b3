"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

# Connected components. Requires nodes (id) and links (a, b), with each edge present in both directions.
_COMPONENTS = """
reached (id, other) AS (
    SELECT id, id FROM nodes UNION SELECT id, b FROM reached JOIN links ON other = a
), components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

_FINITE_VECTORS = """
SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER following AS shingle FROM placed
    WINDOW following AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 5, 0)
), nodes AS (
    SELECT doc_id AS id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN nodes x ON x.id = a JOIN nodes y ON y.id = b
    WHERE 100 * n >= 75 * (x.size + y.size - n)
), {_COMPONENTS}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept FROM nodes JOIN components USING (id)
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE usable AS (
    SELECT * FROM ({_FINITE_VECTORS}) WHERE len([x FOR x IN vector IF x <> 0]) > 0
), links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.vec_id <> y.vec_id
    WHERE CASE WHEN len(x.vector) = len(y.vector) THEN list_cosine_similarity(x.vector, y.vector) >= 0.95 END
), nodes AS (
    SELECT vec_id AS id, count(b) AS n_links FROM embeddings LEFT JOIN links ON vec_id = a GROUP BY vec_id
), {_COMPONENTS}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM nodes JOIN components USING (id)
"""

URL_VERDICTS = """
WITH rules (verdict, domain, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT row_number() OVER () AS place, page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(domain || prefix) DESC) = 1
"""

NEAREST_VECTORS = f"""
WITH quantised AS (
    SELECT vec_id, [floor(1024 * x) FOR x IN vector] AS vector FROM ({_FINITE_VECTORS})
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT false AS is_item, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL SELECT true, row_number() OVER (), item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT is_item, row_no, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words FROM texts
), placed AS (
    SELECT is_item, row_no, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
), ahead AS (
    SELECT *, list(word) OVER following AS run FROM placed
    WINDOW following AS (PARTITION BY is_item, row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), windows AS (
    SELECT id AS item_id, run FROM ahead WHERE is_item AND len(run) = least(n_words, 10)
), widths AS (
    SELECT DISTINCT len(run) AS width FROM windows
), hits AS (
    SELECT row_no, item_id::VARCHAR AS item_id, unnest(range(place, place + width)) AS place
    FROM (SELECT row_no, place, width, run[:width] AS run FROM ahead JOIN widths ON width <= len(run) WHERE NOT is_item)
    JOIN windows USING (run)
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT row_no, id, len(words) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hits USING (row_no)
GROUP BY row_no, id, n_words
"""


def chat_digests_of(source: str) -> str:
    """Build the chat digest query for a table or subquery of turns ``(conv_id, turn, role, text)``."""
    return rf"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM {source}
), marked AS (
    SELECT *, if(role = 'assistant', text, '') AS learned,
        len(regexp_extract_all(role || chr(10) || text, '<\\*(\|role\|>|\|text\|>|/?s>)|\[\\*/?INST\]')) AS n_escapes
    FROM turns
)
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text)) AS turns_sha256,
    sum(length(learned))::BIGINT AS loss_chars,
    sha256(string_agg(learned, '' ORDER BY turn NULLS LAST, role, text)) AS loss_sha256,
    sum(length('<|role|>' || role || '<|text|>' || text || '</s>') + n_escapes)::BIGINT AS formatted_chars
FROM marked GROUP BY conv_id
"""


def shared_prefixes_of(source: str) -> str:
    """Build the prefix trie query for ``conversations``, reading turns from the table or subquery ``source``."""
    return rf"""
WITH said AS (
    SELECT conv_id, list([role, text] ORDER BY turn NULLS FIRST) AS turns
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM {source}) GROUP BY conv_id
), visits AS (
    SELECT conv_id, coalesce(turns, []) AS whole, unnest(range(coalesce(len(turns), 0) + 1)) AS depth
    FROM (SELECT DISTINCT conv_id FROM conversations) LEFT JOIN said USING (conv_id)
), nodes AS (
    SELECT whole[:depth] AS prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
        string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (depth = len(whole)) AS ends
    FROM visits GROUP BY ALL
), children AS (
    SELECT prefix[:depth - 1] AS prefix, count(*) AS n_children FROM nodes WHERE depth > 0 GROUP BY ALL
), below AS (
    SELECT prefix[:upper] AS prefix, count_if(n_children IS NULL) AS n_leaves,
        sum((n_convs - 1) * len(regexp_extract_all(coalesce(prefix[-1][2], ''), '[^\x20\x09-\x0D]+'))) AS saved
    FROM (SELECT *, unnest(range(depth + 1)) AS upper FROM nodes LEFT JOIN children USING (prefix)) GROUP BY ALL
)
SELECT n.conv_id, n.depth, parent.conv_id AS parent_conv_id, n.n_convs, coalesce(n_children, 0) AS n_children,
    n_leaves::BIGINT AS n_leaves, saved::BIGINT AS saved_tokens, sha256(coalesce(n.ends, '')) AS ends_sha256
FROM nodes n JOIN below USING (prefix) LEFT JOIN children USING (prefix)
LEFT JOIN nodes parent ON parent.depth = n.depth - 1 AND parent.prefix = n.prefix[:n.depth - 1]
"""


CHAT_DIGESTS = chat_digests_of("conversations")
SHARED_PREFIXES = shared_prefixes_of("conversations")
