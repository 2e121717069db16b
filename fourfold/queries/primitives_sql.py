"""DuckDB reference SQL for the results of the basic operators on the stored tables."""

from fourfold.queries import graph_sql, learning_sql, matrix_sql, text_sql
from fourfold.queries.graph_sql import STORED_GRAPH, concat_words_sql
from fourfold.queries.learning_sql import EXAMPLES, UPDATES, sync_steps
from fourfold.queries.matrix_sql import DENSE, SPARSE

# A trailing CR and the LF that follows it count as a single CRLF line break.
READ_LINES = r"""
SELECT unnest(string_split(regexp_replace(line, '\r$', ''), chr(13))) AS line FROM corpus_lines
"""

READ_EDGE_LIST = (
    f"SELECT src, dst FROM ({graph_sql.LOAD_LINK_LINES}) WHERE status = 'good'"
)

READ_EDGES = f"SELECT src, dst FROM ({graph_sql.LOAD_EDGE_LINES}) WHERE status = 'good'"

READ_VERTICES = f"""
SELECT vertex_id, words, n_words FROM ({graph_sql.LOAD_VERTEX_LINES}) WHERE status = 'good'
"""

WRITE_GROUPS = f"SELECT line FROM ({text_sql.ANAGRAM_SORT_JOB})"

OUT_DEGREES = f"SELECT vertex_id, out_degree FROM ({graph_sql.VERTEX_DEGREES}) WHERE out_degree > 0"

WRITE_REPORT = (
    f"SELECT '(' || vertex_id || ',' || out_degree || ')' AS line FROM ({OUT_DEGREES})"
)

APPEND_ERROR_LOG = (
    f"SELECT kind, iteration, error_pct FROM ({learning_sql.replay_curve_sql(100)})"
)

TOKENIZE = text_sql.tokenize_sql("corpus_lines", "line")

WITH_ANAGRAM_KEY = (
    f"WITH {STORED_GRAPH} SELECT *, {text_sql.KEY_OF_WORD} AS anagram_key FROM holds"
)

ANAGRAM_GROUPS = f"""
SELECT anagram_key, (sum(count(*)) OVER (PARTITION BY anagram_key))::BIGINT AS group_size, word, count(*) AS n
FROM ({text_sql.CORPUS_TOKENS}) GROUP BY anagram_key, word
"""

SORTED_ANAGRAM_GROUPS = f"""
SELECT anagram_key, dense_rank() OVER (ORDER BY group_size DESC, anagram_key) AS group_no, group_size, word, n
FROM ({ANAGRAM_GROUPS})
"""

GRAPH_FROM_EDGES = f"WITH {STORED_GRAPH} SELECT vertex_id FROM linked"

PROPERTY_GRAPH = f"""
WITH {STORED_GRAPH}
SELECT vertex_id, (v.vertex_id IS NOT NULL)::BIGINT AS n_rows, {concat_words_sql("v.words")} AS words,
       len(v.words) AS n_words
FROM vertices v FULL JOIN linked USING (vertex_id)
"""

OUTER_JOIN_VERTICES = f"""
WITH {STORED_GRAPH}
SELECT vertex_id, len(words) AS n_words, count(src) AS out_degree
FROM vertices LEFT JOIN edges ON src = vertex_id GROUP BY ALL
"""

TRIPLETS = f"""
WITH {STORED_GRAPH}
SELECT src, dst, len(s.words) AS src_n_words, len(d.words) AS dst_n_words FROM {graph_sql.TRIPLETS}
"""

COUNT_LARGER_SOURCE_EDGES = graph_sql.larger_source_edges(STORED_GRAPH)
TOP_OUT_DEGREE_VERTEX = graph_sql.top_out_degree(STORED_GRAPH)
NEIGHBOR_AVERAGE = graph_sql.neighbor_averages_sql(STORED_GRAPH)

AGGREGATE_MESSAGES = f"""
WITH {STORED_GRAPH}
SELECT dst AS vertex_id, sum(share) AS inflow
FROM (SELECT dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM edges) GROUP BY dst
"""

PAGERANK = f"""
WITH {STORED_GRAPH}, {graph_sql.pagerank_sql("edges", 10)}
SELECT vertex_id, pagerank, out_degree FROM r10
"""

SPARSE_MARGINS = f"WITH {EXAMPLES} SELECT example_id, z AS margin FROM margins"

SUM_UPDATES = f"""
WITH {UPDATES} SELECT feature, sum(delta) AS delta, count(*) AS n_updates FROM updates GROUP BY feature
"""

APPLY_UPDATES = f"SELECT feature, weight FROM ({learning_sql.APPLY_WEIGHT_UPDATES})"

TRAIN_SYNC_SGD = f"""
WITH {EXAMPLES}, w0 AS (SELECT 1 AS trial, feature, 1::DOUBLE AS weight FROM training_features),
{sync_steps(5, "least(0.01, 0.2 / b)")}
SELECT feature, weight FROM w5
"""

PREDICT = f"""
WITH {EXAMPLES}
SELECT example_id, label, z AS margin, sign(z)::BIGINT AS prediction, sign(z) <> label AS is_error
FROM margins WHERE shard = 22
"""

ERROR_RATE = f"""
SELECT count(*) AS n, count(*) FILTER (is_error) AS n_errors, 100 * n_errors / n AS error_pct
FROM ({PREDICT}) HAVING n > 0
"""

LEARNING_CURVE = f"""
WITH {EXAMPLES},
w0 AS (
    SELECT 1 AS trial, feature, coalesce(stored.weight, 1) AS weight
    FROM training_features LEFT JOIN stored USING (feature)
), {sync_steps(5, "least(0.01, 0.2 / b)")},
points AS (SELECT k + 1 AS iteration, if(k = 4, 'full', 'small') AS kind, k FROM range(5) steps(k)),
changes AS (
    SELECT iteration, feature, later.weight - w0.weight AS delta
    FROM ({" UNION ALL ".join(f"SELECT {k} AS iteration, * FROM w{k}" for k in range(1, 6))}) later
    JOIN w0 USING (feature)
), {learning_sql.CURVE_OF_POINTS}
"""

PLACES = "places AS (SELECT r::INT AS r, c::INT AS c FROM range(16) rows(r), range(16) columns(c))"

TO_BLOCKS = f"""
WITH {SPARSE}, {PLACES}
SELECT b.bi, b.bj, r, c, coalesce(v, 0) AS v
FROM (SELECT DISTINCT bi, bj, n_rows, n_cols FROM tiled) b JOIN places ON r < n_rows AND c < n_cols
LEFT JOIN sparse ON i = 16 * b.bi + r AND j = 16 * b.bj + c
"""

MIRROR_BLOCK_PAIRS = f"""
WITH {DENSE}
SELECT a.bi, a.bj, (a.i % 20)::INT AS r, (a.j % 20)::INT AS c, a.v, b.v AS mirror_v
FROM dense a LEFT JOIN dense b ON b.i = 20 * a.bj + a.i % 20 AND b.j = 20 * a.bi + a.j % 20
"""

BLOCK_PRODUCTS = f"""
WITH {SPARSE}, {PLACES},
paired AS (SELECT DISTINCT bi, bj, n_rows FROM tiled a SEMI JOIN tiled b ON a.bi = b.bj AND a.bj = b.bi),
sums AS (
    SELECT a.bi, a.bj, (a.i % 16)::INT AS r, (b.j % 16)::INT AS c, sum(a.v * b.v) AS v
    FROM tiled a JOIN tiled b ON a.j = b.i AND a.bi = b.bj GROUP BY ALL
)
SELECT bi, bj, r, c, coalesce(v, 0) AS v
FROM paired JOIN places ON r < n_rows AND c < n_rows LEFT JOIN sums USING (bi, bj, r, c)
"""

BLOCK_TRACES = f"SELECT bi, bj, sum(v) AS trace FROM ({BLOCK_PRODUCTS}) WHERE r = c GROUP BY bi, bj"

TRACE_OF_SQUARE = f"WITH {SPARSE} {matrix_sql.BLOCK_SUMS}"
