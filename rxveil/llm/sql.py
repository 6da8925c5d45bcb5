"""Reference implementations of selected corpus queries in plain DuckDB SQL."""

EXACT_COPIES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""

FREQUENT_LINES = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered
),
judged AS (
    SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""

EMBEDDING_CLUSTERS = r"""
WITH RECURSIVE kept AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
cells AS (SELECT vec_id, generate_subscripts(vector, 1) AS place, unnest(vector) AS x FROM kept),
drawn AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INT AS cluster
    FROM kept QUALIFY cluster < 8
),
centroids AS (
    SELECT 0 AS pass, cluster, place, x AS c FROM drawn JOIN cells USING (vec_id)
    UNION ALL (
        WITH distances AS (
            SELECT vec_id, cluster, sum((x - c) * (x - c)) AS distance
            FROM cells JOIN centroids USING (place) GROUP BY ALL
        ),
        nearest AS (
            SELECT vec_id, arg_min(cluster, (distance, cluster)) AS cluster
            FROM distances GROUP BY ALL
        ),
        sums AS (
            SELECT cluster, place, sum(x) AS total, count(*) AS n
            FROM nearest JOIN cells USING (vec_id) GROUP BY ALL
        )
        SELECT pass + 1, cluster, place, coalesce((total - (total % n + n) % n) // n, c)::BIGINT
        FROM centroids LEFT JOIN sums USING (cluster, place)
        WHERE pass < 10
    )
),
final AS (SELECT * FROM centroids WHERE pass = 10),
assigned AS (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM cells JOIN final USING (place) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
),
digests AS (
    SELECT cluster, sha256(string_agg(c, ',' ORDER BY place)) AS centroid_sha256
    FROM final GROUP BY cluster
)
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       centroid_sha256
FROM assigned JOIN digests USING (cluster)
"""

NUMBERED_TURNS = """
SELECT conv_id, coalesce(role, '') AS who, coalesce(text, '') AS said,
       row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, who, said) AS depth
FROM conversations
"""

# Continues a WITH clause that defines a ``turns`` CTE with the columns of ``NUMBERED_TURNS``.
TRIE_OF_TURNS = """
members AS (
    SELECT conv_id, depth, strlen(said) AS size,
           string_agg(md5(to_json([who, said])), '') OVER (PARTITION BY conv_id ORDER BY depth)
               AS path
    FROM turns
    UNION ALL
    SELECT DISTINCT conv_id, 0, 0, '' FROM conversations
),
marked AS (SELECT *, depth = max(depth) OVER (PARTITION BY conv_id) AS ends FROM members),
nodes AS (
    SELECT path, depth, size, min(conv_id) AS conv_id, count(*) AS n_convs,
           CASE WHEN depth > 0 THEN left(path, -32) END AS parent,
           sha256(coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (ends), ''))
               AS ends_sha256
    FROM marked GROUP BY path, depth, size
),
families AS (SELECT parent AS path, count(*) AS n_children FROM nodes GROUP BY parent),
subtrees AS (
    SELECT top AS path, count(*) FILTER (n_children IS NULL) AS n_leaves,
           sum((n_convs - 1) * size)::BIGINT AS saved_tokens
    FROM (SELECT *, left(path, 32 * unnest(range(depth + 1))) AS top
          FROM nodes LEFT JOIN families USING (path))
    GROUP BY top
)
SELECT node.conv_id, node.depth, above.conv_id AS parent_conv_id, node.n_convs,
       coalesce(n_children, 0) AS n_children, n_leaves, saved_tokens, node.ends_sha256
FROM nodes AS node
JOIN subtrees USING (path)
LEFT JOIN families USING (path)
LEFT JOIN nodes AS above ON above.path = node.parent
"""

CONVERSATION_PREFIXES = f"WITH turns AS ({NUMBERED_TURNS}), {TRIE_OF_TURNS}"
