"""DuckDB reference SQL for the final results of the streaming queries, written as batch queries."""

from fourfold.queries import graph_sql, learning_sql, matrix_sql, text_sql

STREAM_ANAGRAM_GROUPS = f"""
SELECT anagram_key, count(*) AS group_size, count(DISTINCT word) AS n_words,
       min(line_id) AS first_line_id
FROM ({text_sql.CORPUS_TOKENS}) GROUP BY anagram_key
"""

STREAM_LINK_DEGREES = f"""
WITH {graph_sql.LINK_EDGES}
SELECT vertex_id, out_degree, in_degree FROM ({graph_sql.degrees_sql("edges")})
"""

STREAM_DAILY_EDGES = """
SELECT seen_on, count(*) AS n_edges,
       count(DISTINCT (src, dst)) FILTER (seen_on = first_on) AS n_new_links
FROM (
    SELECT src, dst, seen_at::DATE AS seen_on,
           min(seen_at::DATE) OVER (PARTITION BY src, dst) AS first_on
    FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND seen_at IS NOT NULL
) GROUP BY seen_on
"""

STREAM_NEIGHBOR_AVERAGE = graph_sql.neighbor_averages_sql(graph_sql.STORED_GRAPH)

STREAM_VERTEX_UPSERT = f"""
SELECT vertex_id, line_id, {graph_sql.concat_words_sql("good.words")} AS words, len(good.words) AS n_words,
       count(*) OVER (PARTITION BY vertex_id) AS n_lines
FROM ({graph_sql.GOOD_VERTEX_LINES}) good QUALIFY line_id = max(line_id) OVER (PARTITION BY vertex_id)
"""

STREAM_WEIGHT_UPDATES = f"""
WITH {learning_sql.STORED}, {learning_sql.UPDATES}
SELECT feature, coalesce(any_value(stored.weight), 1) + sum(delta) AS weight, count(*) AS n_updates,
       max(iteration) AS last_iteration
FROM updates LEFT JOIN stored USING (feature) GROUP BY feature
"""

STREAM_ERROR_MONITOR = f"""
WITH {learning_sql.EXAMPLES}
SELECT logged_at::DATE AS logged_on, hour(logged_at)::INT AS logged_hour, count(*) AS n,
       count(*) FILTER (sign(z) <> label) AS n_errors, 100 * n_errors / n AS error_pct
FROM margins WHERE logged_at IS NOT NULL GROUP BY logged_on, logged_hour
"""

STREAM_MIRROR_TRACES = f"""
SELECT bi, bj, if(bi = bj, 1, 2) * trace AS contribution
FROM ({matrix_sql.MIRROR_BLOCK_TRACES}) WHERE bi <= bj
"""
