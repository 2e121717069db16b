"""Large matrices stored as DataFrames.

Entries use the coordinate (COO) schema (i, j, v). Blocks use (bi, bj, n_rows, n_cols, cells), with
the cells in row-major order. Missing entries and blocks are implicitly zero.
"""
