"""Find and redact personal data and secrets by candidate gradient boosting.

Generous patterns propose overlapping spans (`candidates`). Boosted trees score each from its format
and context, and calibrated thresholds select the ones to redact (`model`, `redaction`). Documents
are processed by built-in expressions alone, row by row and without a shuffle.
"""
