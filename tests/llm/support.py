"""Small test corpora and shared pure-Python reference helpers. All text is synthetic."""

import random
import re

from fourfold.llm.queries import DOCUMENTS_SCHEMA
from fourfold.plans.actions import summary_frame


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words):
    """Generate sentences of synthetic words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    words = [
        "".join(
            rng.choices(["ba", "ne", "ti", "ko", "ru", "mé", "sa", "lo", "vi"], k=4)
        )
        for _ in range(n_words)
    ]
    return " ".join(
        word + "." * (index % 9 == 8 or index == n_words - 1)
        for index, word in enumerate(words)
    )


def make_documents_df(spark, rows, n_partitions=3):
    """Build a `documents` DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (doc_id, text, "en", *(source or ["web"]), text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return summary_frame(spark, full_rows, DOCUMENTS_SCHEMA).coalesce(n_partitions)


def with_clashing_columns(docs, *output_columns):
    """Add columns whose names collide with the operators' output and intermediate columns."""
    intermediate_columns = "row key group lot amount slice ahead node document position text_hash a.b".split()
    return docs.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in (*output_columns, *intermediate_columns)),
    )


# Covers null and duplicate IDs, duplicate rows, null/empty/blank text, unusual whitespace and a very long text.
EDGE_CASE_ROWS = [
    (1, generate_text(1, 80), "web"),
    (1, generate_text(1, 80), "web"),
    (2, generate_text(2, 70), None),
    (2, generate_text(3, 90), "books"),
    (None, generate_text(4, 60), "books"),
    (None, None, None),
    (3, None, "web"),
    (4, "", "Web"),
    (5, " \t\n\x0b\x0c\r ", "web"),
    (6, "one word", "web"),
    (7, "\U0001f600 Ünï\x00code  twice\r\n\nÜnï\x00code \U0001f600\n", "é"),
    (-(2**63), generate_text(5, 55), "web"),
    (2**63 - 1, generate_text(6, 30_000), "books"),
]
