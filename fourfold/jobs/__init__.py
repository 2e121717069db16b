"""Idempotent batch jobs that read inputs, run operators and publish results."""
