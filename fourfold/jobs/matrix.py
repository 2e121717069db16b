"""Jobs that report on block matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fourfold.operators.matrix.blocks import (
    is_valid_block,
    trace_of_square,
    valid_blocks,
)
from fourfold.operators.matrix.generate import DEFAULT_SEED, random_product_traces
from fourfold.plans.actions import summary_frame
from fourfold.plans.lineage import checkpoint
from fourfold.sources.outputs import OutputPublisher

# Trace report line format.
TRACE_TEMPLATE = "RESULT: trace = %s"


def quarantine_invalid_blocks(
    rows: DataFrame, side: int, output: OutputPublisher
) -> DataFrame:
    """Quarantine incomplete or non-finite blocks and return the valid ones."""
    output.quarantine("blocks", rows.filter(~is_valid_block(side)))
    return valid_blocks(rows, side)


def report_stored_trace(
    rows: DataFrame, side: int, output: OutputPublisher
) -> DataFrame:
    """Write the trace of a stored matrix's square to `report`; return it with related sums."""
    sums = checkpoint(
        trace_of_square(quarantine_invalid_blocks(rows, side, output))
    ).frame
    output.write_report("report", sums, TRACE_TEMPLATE, "trace_of_square")
    return sums


def report_random_trace(
    spark: SparkSession,
    output_path: str,
    n: int = 100_000,
    block_size: int = 1_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the trace of the square of a seeded random `n` by `n` matrix to `report`.

    Returns (bi, bj, n, block_trace, trace): each block's contribution and the total trace.
    """
    traces = checkpoint(
        random_product_traces(spark, n, block_size, seed),
        trace="coalesce(sum(trace), 0D)",
    )
    total = summary_frame(spark, [(traces.totals["trace"],)], "trace double")
    OutputPublisher(spark, output_path).write_report(
        "report", total, TRACE_TEMPLATE, "trace"
    )
    return traces.frame.select(
        "bi",
        "bj",
        lit(n).cast("bigint").alias("n"),
        col("trace").alias("block_trace"),
        lit(traces.totals["trace"]).alias("trace"),
    )
