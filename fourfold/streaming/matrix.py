"""Incremental computation of the trace of a squared matrix from a stream of its blocks."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fourfold.kernels.mirrors import PAIR_STATE_SCHEMA, match_transpose_blocks
from fourfold.operators.matrix.blocks import valid_blocks
from fourfold.sources.store import Store, Table
from fourfold.streaming.batches import for_each_batch

CONTRIBUTIONS = Table("contributions", "bi bigint, bj bigint, contribution double")


def maintain_contributions(
    rows: DataFrame, side: int, store: Store
) -> DataStreamWriter:
    """Append the trace contribution of blocks (i, j) and (j, i) to `CONTRIBUTIONS` once both have arrived.

    A block is buffered in Spark's state store until its counterpart arrives. Once a pair is matched,
    only its key is retained, so that late duplicates are ignored.
    """
    keyed_blocks = valid_blocks(rows, side).selectExpr(
        "least(bi, bj) AS low",
        "greatest(bi, bj) AS high",
        "bi",
        "cast(cells AS array<double>)",
    )
    contributions = keyed_blocks.groupBy("low", "high").applyInPandasWithState(
        lambda key, blocks, state: match_transpose_blocks(key, blocks, state, side),
        CONTRIBUTIONS.schema,
        PAIR_STATE_SCHEMA,
        "update",
        "NoTimeout",
    )
    return for_each_batch(contributions, store, _upsert_contributions)


def _upsert_contributions(pairs: DataFrame, store: Store, tag: str) -> None:
    store.commit(tag, upsert={CONTRIBUTIONS: pairs})
