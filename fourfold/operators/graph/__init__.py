"""Directed multigraphs represented as a vertex table and an edge table."""
