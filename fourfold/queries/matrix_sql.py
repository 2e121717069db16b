"""DuckDB reference SQL for the matrix queries."""

DENSE = """
blocks AS (
    SELECT DISTINCT bi, bj, cells FROM matrix_blocks
    WHERE bi >= 0 AND bj >= 0 AND len(cells) = 400
      AND len(list_filter(cells, lambda cell: isfinite(cell))) = 400
),
dense AS MATERIALIZED (
    SELECT bi, bj, 20 * bi + k // 20 AS i, 20 * bj + k % 20 AS j, v
    FROM (SELECT bi, bj, unnest(range(400)) AS k, unnest(cells)::DOUBLE AS v FROM blocks)
),
mirrored AS (
    SELECT a.*, b.v AS opposite FROM dense a LEFT JOIN dense b ON a.i = b.j AND a.j = b.i
)"""

SPARSE = """
usable AS (SELECT * FROM matrix_entries WHERE i >= 0 AND j >= 0 AND isfinite(v)),
sparse AS (
    SELECT * FROM (SELECT i, j, sum(v::DOUBLE) AS v FROM usable GROUP BY i, j) WHERE v <> 0
),
tiled AS (
    SELECT *, i // 16 AS bi, j // 16 AS bj, least(16, n - 16 * bi)::INT AS n_rows,
           least(16, n - 16 * bj)::INT AS n_cols
    FROM (SELECT *, (SELECT 1 + max(greatest(i, j)) FROM usable) AS n FROM sparse)
),
mirrored AS (
    SELECT a.*, b.v AS opposite FROM tiled a LEFT JOIN sparse b ON a.i = b.j AND a.j = b.i
)"""

TRACES = """
coalesce(sum(v) FILTER (i = j), 0) AS trace, coalesce(sum(v * opposite), 0) AS trace_of_square"""

BLOCK_SUMS = f"""
SELECT count(DISTINCT (bi, bj)) AS n_blocks, {TRACES}, coalesce(sum(v * v), 0) AS sum_of_squares
FROM mirrored"""

TILE_MATRIX_ENTRIES = f"""
WITH {SPARSE}
SELECT bi, bj, (i % 16 * n_cols + j % 16)::INT AS cell_no, n_rows, n_cols, v FROM tiled
"""

BLOCKS_TO_ENTRIES = f"WITH {DENSE} SELECT i, j, v FROM dense"

MIRROR_BLOCK_ASYMMETRY = f"""
WITH {DENSE}
SELECT bi, bj, count(opposite) > 0 AS has_mirror, max(abs(v - coalesce(opposite, 0))) AS max_gap,
       sum((v - coalesce(opposite, 0)) ** 2) AS squared_gap
FROM mirrored GROUP BY bi, bj
"""

MIRROR_BLOCK_PRODUCTS = f"""
WITH {DENSE}
SELECT a.bi, a.bj, (a.i % 20)::INT AS r, (b.j % 20)::INT AS c, sum(a.v * b.v) AS v
FROM dense a JOIN dense b ON a.j = b.i AND a.bi = b.bj GROUP BY ALL
"""

MIRROR_BLOCK_TRACES = f"""
WITH {DENSE}
SELECT bi, bj, sum(v * opposite) AS trace FROM mirrored WHERE opposite IS NOT NULL GROUP BY bi, bj
"""

STORED_MATRIX_TRACE = f"WITH {DENSE} {BLOCK_SUMS}"

SPARSE_MATRIX_TRACE = (
    f"WITH {SPARSE} SELECT count(*) AS n_cells, {TRACES} FROM mirrored"
)

DENSE_MATRIX_SQUARE = f"""
WITH {DENSE} SELECT a.i, b.j, sum(a.v * b.v) AS v FROM dense a JOIN dense b ON a.j = b.i GROUP BY ALL
"""

SPARSE_MATRIX_SQUARE = f"""
WITH {SPARSE}
SELECT a.i, b.j, count(*) AS n_terms, sum(a.v * b.v) AS v
FROM sparse a JOIN sparse b ON a.j = b.i GROUP BY ALL
"""

EMBEDDING_GRAM_MATRIX = """
WITH cells AS (
    SELECT vec_id, unnest(range(64))::INT AS k, unnest(embedding)::DOUBLE AS v FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda cell: isfinite(cell))) = 64
)
SELECT a.k AS i, b.k AS j, sum(a.v * b.v) AS v FROM cells a JOIN cells b USING (vec_id) GROUP BY ALL
"""

POWER_STEPS = ",".join(f"""
    x{k + 1} AS MATERIALIZED (
        SELECT i, sqrt(sum(y * y) OVER ()) AS eigenvalue, coalesce(y / nullif(eigenvalue, 0), 0) AS x
        FROM (
            SELECT dense.i, sum(v * coalesce(x, 0)) AS y FROM dense LEFT JOIN x{k} ON x{k}.i = j
            GROUP BY dense.i
        )
    )""" for k in range(10))

DOMINANT_EIGENVECTOR = f"""
WITH {DENSE}, x0 AS (SELECT DISTINCT j AS i, 1::DOUBLE AS x FROM dense), {POWER_STEPS}
SELECT i, x, eigenvalue FROM x10
"""
