"""Utilities for scalable query plans: lineage truncation, skew-safe joins and global ordering."""
