"""DuckDB reference SQL for the graph queries. Loops with a fixed iteration count are unrolled."""


def parse_integer_sql(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS BIGINT) END"


def concat_words_sql(words: str) -> str:
    non_null_words = f"list_transform({words}, lambda word: coalesce(word, ''))"
    return f"CASE WHEN {words} IS NOT NULL THEN coalesce(array_to_string({non_null_words}, ','), '') END"


def parse_edges_sql(table: str, split_expr: str, skip_condition: str) -> str:
    return f"""
    SELECT line_id,
           CASE WHEN {skip_condition} THEN 'skipped' WHEN good THEN 'good' ELSE 'malformed' END AS status,
           CASE WHEN good THEN a END AS src, CASE WHEN good THEN b END AS dst
    FROM (
        SELECT *, {parse_integer_sql("f[1]")} AS a, {parse_integer_sql("f[2]")} AS b,
               a IS NOT NULL AND b IS NOT NULL AS good
        FROM (SELECT *, {split_expr} AS f FROM {table})
    )"""


def degrees_sql(edges: str) -> str:
    return f"""
    SELECT vertex_id, count(target) AS out_degree, count(source) AS in_degree,
           count(DISTINCT target) AS n_targets, count(DISTINCT source) AS n_sources
    FROM (
        SELECT src AS vertex_id, dst AS target, NULL AS source FROM {edges}
        UNION ALL SELECT dst, NULL, src FROM {edges}
    ) GROUP BY vertex_id"""


def pagerank_iterations_sql(name: str, edges: str, count: int) -> str:
    """Build one CTE per PageRank iteration, named `{name}1` through `{name}{count}`.

    The initial CTE `{name}0` must have columns (topic, vertex_id, b, out_degree, pagerank).
    """
    return ",".join(f"""
        {name}{k + 1} AS MATERIALIZED (
            SELECT topic, vertex_id, b, out_degree, 0.15 * b + 0.85 * coalesce(inflow, 0) AS pagerank
            FROM {name}{k} LEFT JOIN (
                SELECT topic, dst AS vertex_id, sum(pagerank / out_degree) AS inflow
                FROM {edges} JOIN {name}{k} ON vertex_id = src GROUP BY topic, dst
            ) USING (topic, vertex_id)
        )""" for k in range(count))


def pagerank_sql(edges: str, count: int) -> str:
    return f"""
    r0 AS (SELECT *, '' AS topic, 1::DOUBLE AS b, 1::DOUBLE AS pagerank FROM ({degrees_sql(edges)})),
    {pagerank_iterations_sql("r", edges, count)}"""


def larger_source_edges(graph_ctes: str) -> str:
    return f"""
    WITH {graph_ctes}
    SELECT count(*) AS n_edges, count(*) FILTER (s.words IS NULL OR d.words IS NULL) AS n_unknown,
           count(*) FILTER (len(s.words) > len(d.words)) AS n_larger
    FROM {TRIPLETS}"""


def top_out_degree(graph_ctes: str) -> str:
    return f"""
    WITH {graph_ctes}
    SELECT vertex_id, coalesce(d.out_degree, 0) AS out_degree, len(words) AS n_words
    FROM ({degrees_sql("edges")}) d FULL JOIN vertices USING (vertex_id)
    ORDER BY 2 DESC, 3 DESC NULLS LAST, 1 DESC LIMIT 1"""


def neighbor_averages_sql(graph_ctes: str) -> str:
    return f"""
    WITH {graph_ctes}
    SELECT dst AS vertex_id, count(*) AS n_in, avg(len(words)) AS avg_words
    FROM edges JOIN vertices ON vertex_id = src WHERE words IS NOT NULL GROUP BY dst"""


LOAD_LINK_LINES = parse_edges_sql(
    "link_lines",
    r"regexp_split_to_array(line, '[ \t\n\v\f\r]+')",
    "line = '' OR line LIKE '#%'",
)
LOAD_EDGE_LINES = parse_edges_sql("edge_lines", "string_split(line, ' ')", "false")

GOOD_VERTEX_LINES = f"""
SELECT line_id, {parse_integer_sql("f[1]")} AS vertex_id,
       CASE WHEN rtrim(f[2], ',') = '' THEN [] ELSE string_split(rtrim(f[2], ','), ',') END AS words
FROM (SELECT line_id, string_split(line, ' ') AS f FROM vertex_lines)
WHERE vertex_id IS NOT NULL AND f[2] <> ''
"""

LINK_EDGES = f"edges AS MATERIALIZED (SELECT src, dst FROM ({LOAD_LINK_LINES}) WHERE status = 'good')"

FILE_GRAPH = f"""
edges AS (SELECT src, dst FROM ({LOAD_EDGE_LINES}) WHERE status = 'good'),
vertices AS (
    SELECT vertex_id, count(*) AS n_lines, max(words) AS words
    FROM ({GOOD_VERTEX_LINES}) GROUP BY vertex_id
)"""

STORED_GRAPH = """
edges AS MATERIALIZED (SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
vertices AS (SELECT * FROM graph_vertices),
linked AS (SELECT src AS vertex_id FROM edges UNION SELECT dst FROM edges),
links AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
neighbors AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
holds AS (
    SELECT DISTINCT * FROM (SELECT vertex_id, unnest(words) AS word FROM vertices) WHERE word <> ''
)"""

TRIPLETS = "edges LEFT JOIN vertices s ON s.vertex_id = src LEFT JOIN vertices d ON d.vertex_id = dst"

LOAD_VERTEX_LINES = f"""
SELECT line_id, if(vertex_id IS NULL, 'malformed', 'good') AS status, vertex_id,
       len(good.words) AS n_words, {concat_words_sql("good.words")} AS words
FROM vertex_lines LEFT JOIN ({GOOD_VERTEX_LINES}) good USING (line_id)
"""

BUILD_PROPERTY_GRAPH = f"""
WITH {FILE_GRAPH}
SELECT vertex_id, coalesce(v.n_lines, 0) AS n_lines, {concat_words_sql("v.words")} AS words,
       len(v.words) AS n_words, coalesce(d.out_degree, 0) AS out_degree
FROM vertices v FULL JOIN ({degrees_sql("edges")}) d USING (vertex_id)
"""

MERGE_VERTEX_LINES = f"""
WITH changes AS (
    SELECT vertex_id, arg_max(words, line_id) AS words FROM ({GOOD_VERTEX_LINES}) GROUP BY vertex_id
)
SELECT vertex_id,
       CASE WHEN v.vertex_id IS NULL THEN 'inserted' WHEN c.vertex_id IS NULL THEN 'kept'
            WHEN v.words IS NOT DISTINCT FROM c.words THEN 'unchanged' ELSE 'updated' END AS action,
       len(coalesce(c.words, v.words)) AS n_words, {concat_words_sql("coalesce(c.words, v.words)")} AS words
FROM graph_vertices v FULL JOIN changes c USING (vertex_id)
"""

LARGER_SOURCE_EDGES_JOB = larger_source_edges(FILE_GRAPH)
TOP_OUT_DEGREE_JOB = top_out_degree(FILE_GRAPH)
NEIGHBOR_AVERAGE_JOB = neighbor_averages_sql(FILE_GRAPH)

PAGERANK_JOB = f"""
WITH {LINK_EDGES}, {pagerank_sql("edges", 10)} SELECT vertex_id, pagerank, out_degree FROM r10
"""

PAGERANK_REFRESH = f"""
WITH {STORED_GRAPH}, {pagerank_sql("edges", 10)},
grown AS MATERIALIZED (
    SELECT * FROM edges UNION ALL SELECT src, dst FROM ({LOAD_EDGE_LINES}) WHERE status = 'good'
),
n0 AS (
    SELECT '' AS topic, vertex_id, 1::DOUBLE AS b, d.out_degree, coalesce(r10.pagerank, 1) AS pagerank
    FROM ({degrees_sql("grown")}) d LEFT JOIN r10 USING (vertex_id)
), {pagerank_iterations_sql("n", "grown", 5)}
SELECT vertex_id, r10.pagerank AS old_rank, n5.pagerank AS new_rank
FROM n5 LEFT JOIN r10 USING (vertex_id)
"""

PAGERANK_PROGRESS = f"""
WITH {STORED_GRAPH}, {pagerank_sql("edges", 20)},
history AS ({" UNION ALL BY NAME ".join(f"SELECT {k}::BIGINT AS iteration, * FROM r{k}" for k in range(21))})
SELECT a.iteration, sum(a.pagerank) AS total_rank, max(a.pagerank) AS max_rank,
       sum(if(a.out_degree = 0, a.pagerank, 0)) AS dead_end_rank,
       sum(abs(a.pagerank - z.pagerank)) AS total_change
FROM history a JOIN history z ON a.vertex_id = z.vertex_id AND a.iteration = z.iteration + 1
GROUP BY a.iteration
"""

TOPIC_PAGERANK = f"""
WITH {STORED_GRAPH},
topics AS (
    SELECT word AS topic FROM holds JOIN linked USING (vertex_id)
    GROUP BY word ORDER BY count(*) DESC, word LIMIT 3
),
r0 AS (
    SELECT topic, d.vertex_id, out_degree, (word IS NOT NULL)::DOUBLE AS b, b AS pagerank
    FROM (SELECT *, unnest((SELECT list(topic) FROM topics)) AS topic FROM ({degrees_sql("edges")})) d
    LEFT JOIN holds ON holds.vertex_id = d.vertex_id AND word = topic
), {pagerank_iterations_sql("r", "edges", 10)}
SELECT topic AS word, vertex_id, pagerank FROM r10
"""

TOP_RANKED_VERTICES_PER_WORD = f"""
WITH {STORED_GRAPH}, {pagerank_sql("edges", 10)}
SELECT word,
       row_number() OVER (PARTITION BY word ORDER BY round(pagerank, 9) DESC, vertex_id)::INT AS place,
       vertex_id, pagerank
FROM holds JOIN r10 USING (vertex_id) QUALIFY place <= 3
"""

VERTEX_DEGREES = f"WITH {STORED_GRAPH} {degrees_sql('edges')}"

DEGREE_DISTRIBUTION = f"""
WITH degrees AS ({VERTEX_DEGREES})
SELECT direction, degree, count(*) AS n_vertices,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
           / (SELECT count(*) FROM degrees) AS share_at_least
FROM (SELECT 'out' AS direction, out_degree AS degree FROM degrees
      UNION ALL SELECT 'in', in_degree FROM degrees)
GROUP BY direction, degree
"""

GRAPH_HEALTH_REPORT = f"""
WITH {STORED_GRAPH}
SELECT (SELECT count(*) FROM graph_edges WHERE src IS NULL OR dst IS NULL) AS n_broken_rows,
       (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(*) - count(DISTINCT (src, dst)) FROM edges) AS n_repeats,
       (SELECT count(*) FROM edges WHERE src = dst) AS n_self_loops,
       (SELECT count(*) FROM linked) AS n_linked,
       (SELECT count(*) FROM linked ANTI JOIN vertices USING (vertex_id)) AS n_unlisted,
       (SELECT count(*) FROM linked ANTI JOIN edges ON vertex_id = src) AS n_no_out,
       (SELECT count(*) FROM linked ANTI JOIN edges ON vertex_id = dst) AS n_no_in,
       (SELECT count(*) FROM vertices ANTI JOIN linked USING (vertex_id)) AS n_isolated
"""

MUTUAL_LINKS = f"""
WITH {STORED_GRAPH}, cells AS (SELECT src, dst, count(*) AS n FROM edges GROUP BY ALL),
trips AS (
    SELECT a.src, a.dst, a.n * b.n AS n FROM cells a JOIN cells b ON a.src = b.dst AND a.dst = b.src
)
SELECT vertex_id, coalesce(sum(n), 0)::BIGINT AS n_round_trips,
       count(*) FILTER (src <> dst) AS n_mutual
FROM linked LEFT JOIN trips ON vertex_id = src GROUP BY vertex_id
"""

TRIANGLE_COUNTS = f"""
WITH {STORED_GRAPH}, rising AS (SELECT * FROM neighbors WHERE src < dst),
corners AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS corner
    FROM rising a JOIN rising b ON a.dst = b.src JOIN rising c ON c.src = a.src AND c.dst = b.dst
), counted AS (
    SELECT vertex_id, (SELECT count(*) FROM neighbors WHERE src = vertex_id) AS n_neighbors,
           (SELECT count(*) FROM corners WHERE corner = vertex_id) AS n_triangles
    FROM linked
)
SELECT *, if(n_neighbors < 2, 0, 2 * n_triangles / (n_neighbors * (n_neighbors - 1))) AS clustering
FROM counted
"""

EDGE_TRIPLETS = f"""
WITH {STORED_GRAPH}
SELECT src, dst, {concat_words_sql("s.words")} AS src_words, {concat_words_sql("d.words")} AS dst_words,
       len(s.words) AS n_src_words, len(d.words) AS n_dst_words
FROM {TRIPLETS}
"""

INCOMING_MESSAGE_STATS = f"""
WITH {STORED_GRAPH}
SELECT dst AS vertex_id, count(*) AS n_in, min(len(s.words)) AS min_words,
       max(len(s.words)) AS max_words, sum(len(s.words))::BIGINT AS sum_words,
       count(*) FILTER (len(s.words) > len(d.words)) AS n_larger
FROM {TRIPLETS} GROUP BY dst
"""

EDGE_WORD_OVERLAP = f"""
WITH {STORED_GRAPH},
met AS (
    SELECT src, dst, word, count(*) AS n_ends
    FROM (SELECT *, unnest([src, dst]) AS vertex_id FROM links) JOIN holds USING (vertex_id)
    GROUP BY ALL
)
SELECT src, dst, count(*) FILTER (n_ends = 2) AS n_shared, count(word) AS n_either,
       n_shared / nullif(n_either, 0) AS similarity
FROM links LEFT JOIN met USING (src, dst) GROUP BY src, dst
"""

NEIGHBORHOOD_TOP_WORD = f"""
WITH {STORED_GRAPH},
winners AS (
    SELECT dst, word, count(*) AS n_sources FROM links JOIN holds ON vertex_id = src
    GROUP BY dst, word QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, word) = 1
)
SELECT dst AS vertex_id, w.word, n_sources, h.word IS NOT NULL AS is_own
FROM winners w LEFT JOIN holds h ON h.vertex_id = dst AND h.word = w.word
"""

WORD_POPULARITY = f"""
WITH {STORED_GRAPH}
SELECT d.word, count(DISTINCT d.vertex_id) AS n_vertices, count(src) AS n_in_edges,
       count(s.word) AS n_inner_edges
FROM holds d LEFT JOIN edges ON d.vertex_id = dst
LEFT JOIN holds s ON s.vertex_id = src AND s.word = d.word
GROUP BY d.word
"""

LABEL_PASSES = ",".join(f"""
    l{k + 1} AS MATERIALIZED (
        SELECT vertex_id, coalesce(vote, community) AS community
        FROM l{k} LEFT JOIN (
            SELECT dst, community AS vote FROM neighbors JOIN l{k} ON vertex_id = src
            GROUP BY dst, community
            QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, community DESC) = 1
        ) ON vertex_id = dst
    )""" for k in range(5))

LABEL_COMMUNITIES = f"""
WITH {STORED_GRAPH}, l0 AS (SELECT vertex_id, vertex_id AS community FROM linked), {LABEL_PASSES}
SELECT *, count(*) OVER (PARTITION BY community) AS community_size FROM l5
"""
