"""Pack documents into as few fixed-size training sequences as possible, splitting only oversized ones.

Packing is global. Spark counts the pieces by length, `packing_layouts` converts that histogram
into layouts, and each piece is assigned a slot based on its rank among pieces of the same length.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    element_at,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from fourfold.llm.expressions import make_struct
from fourfold.llm.frames import (
    select_id_and_text,
    other_columns,
    compute_group_prefix_sums,
    limit_arrow_batch_bytes,
)
from fourfold.llm.kernels.tokens import encode_and_split_batches
from fourfold.llm.packing_layouts import Layout, choose_layouts
from fourfold.llm.vocabulary import broadcast_tokenizer
from fourfold.plans.actions import summary_frame
from fourfold.plans.lineage import materialize

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOTS_SCHEMA = "group bigint, slots array<struct<rank: bigint, sequence_id: bigint, offset: bigint, each: bigint>>"


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, eos_token_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split it into pieces of at most `capacity` tokens.

    Returns `doc_id`, the zero-based `piece` index, its `start` offset in the document, its `length`, and
    its token `ids` as little-endian unsigned 32-bit integers. Each row is a separate document, even if
    its id is null or duplicated. An empty document yields one piece containing only `eos_token_id`.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    return select_id_and_text(docs).mapInArrow(
        lambda batches: encode_and_split_batches(
            batches, tokenizer_bc.value, eos_token_id, capacity
        ),
        PIECES_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within that sequence.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; other lengths raise
    ValueError. Pieces of equal length are ordered by a hash of `doc_id`, `piece`, and `ids` or
    `ids_crc32` if present. This makes reruns deterministic and avoids skew from null or very frequent
    ids. Duplicate rows each get their own slot.
    """
    content_cols = [name for name in ("ids", "ids_crc32") if name in pieces.columns]
    keyed = pieces.select(
        struct(*other_columns(pieces, ("sequence_id", "offset"))).alias("row"),
        col("length").cast("long").alias("group"),
        xxhash64("doc_id", "piece", *content_cols).alias("lot"),
    )
    with limit_arrow_batch_bytes(pieces.sparkSession):
        materialized = materialize(keyed)
    ranked, counts = compute_group_prefix_sums(
        materialized.withColumn("amount", lit(1))
    )
    histogram = dict(counts.limit(capacity + 1).collect())
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    # The slot table is small enough to broadcast: one row per length, with a few slots each.
    slots = broadcast(
        _build_slot_table(pieces.sparkSession, choose_layouts(histogram, capacity))
    )
    slot = element_at(F.filter("slots", lambda entry: entry.rank <= col("ahead")), -1)
    assigned = ranked.join(slots, "group").select(
        "row", "group", "ahead", slot.alias("slot")
    )
    return assigned.selectExpr(
        "row.*",
        "slot.sequence_id + (ahead - slot.rank) div slot.each AS sequence_id",
        "slot.offset + (ahead - slot.rank) % slot.each * `group` AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with the concatenated `ids` and its pieces' `doc_ids` and `offsets`."""
    parts = sort_array(
        collect_list(
            make_struct(offset=col("offset"), doc_id=col("doc_id"), ids=col("ids"))
        )
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _build_slot_table(
    spark: SparkSession, layouts: Sequence[tuple[Layout, int]]
) -> DataFrame:
    """Build a lookup from piece length to slots of (first rank, first sequence id, offset, pieces per sequence)."""
    slots = defaultdict(list)
    ranks = Counter()
    first_sequence_id = 0
    for layout, n_sequences in layouts:
        offset = 0
        for length, per_sequence in Counter(layout).items():
            slots[length].append(
                (ranks[length], first_sequence_id, offset, per_sequence)
            )
            ranks[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence_id += n_sequences
    return summary_frame(spark, list(slots.items()), _SLOTS_SCHEMA)
