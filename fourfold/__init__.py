"""Spark jobs for four workloads: anagrams, word graphs, sparse models and block matrices."""

__version__ = "0.2.0"
