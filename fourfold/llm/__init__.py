"""Operators that turn a raw corpus into training data for language models.

All take a DataFrame with an integer `doc_id` and a string `text`, and follow these conventions:

- Null text is treated as empty. Text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Operators that preserve input columns overwrite any with the same name as an added column.

Each operator documents how it handles null and duplicate ids.
"""
