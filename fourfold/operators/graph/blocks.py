"""Hash-partitioned vertex blocks, which let PageRank shuffle packed partial sums instead of a row per link.

A message holds one value per *channel*. A link is stored in its source's block, where all links to the same
destination share a channel. A hub's links would skew that block, so they are stored in their
destinations' blocks instead, and one channel to each of those blocks carries the hub's rank contribution.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when, xxhash64

from fourfold.kernels import ranks
from fourfold.kernels.ranks import Step
from fourfold.plans.joins import find_hot_keys
from fourfold.plans.lineage import Snapshot, pinned
from fourfold.plans.sizing import blocks_for

MIN_LINKS_PER_BLOCK = 100_000
MAX_LINKS_PER_BLOCK = 2_000_000

# An update step and its passthrough columns.
_Pass = tuple[Step, Sequence[str]]


@dataclass(frozen=True)
class LinkBlocks:
    """Cached topology (`wiring`) of each block: one row for its local links, plus rows for its inbound channels."""

    wiring: DataFrame
    count: int

    def out_degrees(self) -> DataFrame:
        """Return (vertex_id, out_degree) for every vertex, read from the block topology without a shuffle."""
        schema = "vertex_id bigint, out_degree bigint"
        return self.wiring.groupBy("block").applyInArrow(
            lambda table: ranks.RankBlock(table).out_degrees(), schema
        )

    def iterate(
        self,
        state: DataFrame,
        steps: Sequence[Step],
        reset: float,
        resolution: float = 0.0,
        traced: bool = False,
    ) -> DataFrame:
        """Run one iteration per step on `state`, which has one numeric row per `vertex_id`, including `out_degree`.

        If `resolution` is nonzero, partial sums sent between blocks are rounded to multiples of it. If `traced`
        is set, one row per block holds that block's metrics in `figures`, in iteration order.
        """
        names = [name for name in state.columns if name != "vertex_id"]
        messages = state.selectExpr(
            "*", f"{_block_of('vertex_id', self.count)} AS block"
        )
        incoming = None
        for step in steps:
            outgoing = step, [name for name in names if traced or name not in step]
            messages = self._visit(
                messages, names, incoming, outgoing, reset, resolution
            )
            names, incoming = list(dict.fromkeys([*names, *step])), outgoing
        result = self._visit(messages, names, incoming, None, reset, resolution)
        result = result.withColumns(
            {
                field.name: result[field.name].cast(field.dataType)
                for field in state.schema
            }
        )
        return result if traced else result.drop("figures")

    def _visit(
        self,
        messages: DataFrame,
        names: Sequence[str],
        incoming: _Pass | None,
        outgoing: _Pass | None,
        reset: float,
        resolution: float,
    ) -> DataFrame:
        """Finish the `incoming` iteration and start the `outgoing` one in each block.

        The input is unpacked vertex rows if `incoming` is None, as is the output if `outgoing` is None.
        """

        def process_block(topology: pa.Table, rows: pa.Table) -> pa.Table:
            block = ranks.RankBlock(topology, resolution)
            state = (
                block.receive(rows, *incoming, reset)
                if incoming
                else block.state_of(rows, names)
            )
            return (
                block.send(state, *outgoing)
                if outgoing
                else block.rows_of({name: state[name] for name in names})
            )

        row_schema = ", ".join(
            [
                "vertex_id bigint",
                *(f"{name} double" for name in names),
                "figures array<double>",
            ]
        )
        shuffled = messages.withColumnRenamed("block", "receiver").repartitionById(
            self.count, "receiver"
        )
        cogrouped = self.wiring.groupBy("block").cogroup(shuffled.groupBy("receiver"))
        return cogrouped.applyInArrow(
            process_block, ranks.MESSAGE_SCHEMA if outgoing else row_schema
        )


@contextmanager
def in_blocks(links: Snapshot) -> Iterator[LinkBlocks]:
    """Build and cache the block topology for distinct (src, dst, forward) links. Every vertex must have a self-link.

    Each link is shuffled as a row only once. Blocks then exchange their channel destinations as packed lists.
    """
    count = blocks_for(
        links.frame.sparkSession, links.rows, MIN_LINKS_PER_BLOCK, MAX_LINKS_PER_BLOCK
    )
    hub_hashes = (
        list(find_hot_keys(links.frame, "src")["src"].slices) if count > 1 else []
    )
    is_hub = xxhash64("src").isin(hub_hashes)
    block_id = when(is_hub, expr(_block_of("dst", count))).otherwise(
        expr(_block_of("src", count))
    )
    partitioned = links.frame.select(
        "src", "dst", "forward", block_id.alias("block")
    ).repartitionById(count, "block")
    routed = partitioned.withColumn("is_hub", is_hub).selectExpr(
        "block",
        "bigint(if(is_hub, dst, src)) AS vertex_id",
        "bigint(if(is_hub, src, dst)) AS via",
        f"{_block_of('via', count)} + if(is_hub, {count}, 0) AS route",
        "double(forward) AS weight",
    )
    topology = routed.groupBy("block").applyInArrow(
        lambda table: ranks.build_block_topology(table, count), ranks.TOPOLOGY_SCHEMA
    )
    with pinned(
        topology.repartitionById(count, "block").sortWithinPartitions("block")
    ) as cached:
        yield LinkBlocks(cached, count)


def _block_of(vertex_col: str, count: int) -> str:
    return f"int(pmod(xxhash64(bigint({vertex_col})), {count}))"
