"""Text writer for anagram groups: one line per group, largest first, with a tab after every word."""

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    expr,
    floor,
    least,
    lit,
    pmod,
    xxhash64,
)

from fourfold.operators.anagrams import anagram_groups, rank_sizes, concat_group_members
from fourfold.plans.joins import lookup_join
from fourfold.plans.lineage import checkpoint
from fourfold.plans.ordering import ROW_BITS
from fourfold.plans.sizing import partitions_for
from fourfold.sources.outputs import OutputPublisher

MAX_ROW_BYTES = 64 << 20
MIN_TOKENS_PER_FILE = 250_000
# Part numbers have five digits and a file may use two parts; beyond this limit, names would sort out of order.
MAX_FILES = 50_000


def write_groups(
    counts: DataFrame,
    output: OutputPublisher,
    name: str,
    max_row_bytes: int = MAX_ROW_BYTES,
) -> DataFrame:
    """Publish word counts as sorted anagram groups and return (anagram_key, group_size, size_rank, line).

    Output is partitioned by token count to avoid skew. Partitioning by group count, as a plain sort
    does, would put all the most frequent words, and so most of the corpus, in the first file.

    A line longer than `max_row_bytes` is never built in memory; its file is written in chunks. Spark
    can only end such a file with the chunk delimiter (a tab), so the final newline goes in the next
    part file. Concatenating the parts in name order gives the same bytes with or without chunking.
    """
    line_bytes = "aggregate(members, 0L, (total, member) -> total + member.n * (octet_length(member.word) + 1))"
    groups = checkpoint(
        anagram_groups(counts).selectExpr(
            "*", f"{line_bytes} > {max_row_bytes} AS is_long"
        ),
        n_tokens="coalesce(sum(group_size), 1)",
        n_long="count_if(is_long)",
    )
    n_tokens = groups.totals["n_tokens"]
    n_files = min(
        MAX_FILES, partitions_for(output.spark, n_tokens, MIN_TOKENS_PER_FILE)
    )

    # Groups of equal size share a range of token offsets and are distributed across it by key hash.
    token_offset = col("tokens_before") + pmod(xxhash64("anagram_key"), col("n_tokens"))
    file_no = least(floor(token_offset / n_tokens * n_files), lit(n_files - 1)).cast(
        "int"
    )
    ranks = checkpoint(rank_sizes(groups.frame))
    assigned = lookup_join(
        groups.frame, ranks.frame, "group_size", rows=ranks.rows
    ).withColumn("file_no", file_no)
    if groups.totals["n_long"]:
        output.publish(name, *_build_chunked_writers(assigned, n_files, max_row_bytes))
    else:
        output.write_text(
            name,
            _repartition_and_sort(assigned, n_files, col("file_no")).select(
                _format_group_line()
            ),
        )
    return assigned.select(
        "anagram_key", "group_size", "size_rank", _format_group_line()
    )


def _format_group_line() -> Column:
    return concat(concat_group_members("\t"), lit("\t")).alias("line")


def _repartition_and_sort(
    groups: DataFrame, n_partitions: int, partition_id: Column
) -> DataFrame:
    return groups.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        desc("group_size"), "anagram_key"
    )


def _build_chunked_writers(
    groups: DataFrame, n_files: int, max_row_bytes: int
) -> list[DataFrameWriter]:
    """Build writers that write file k to part 2k and, if it is chunked, its final newline to part 2k + 1."""
    chunked_files = groups.filter("is_long").select("file_no").distinct()
    is_chunked = col("file_no").isin([row.file_no for row in chunked_files.collect()])
    line_rows = groups.filter(~is_chunked).unionByName(
        chunked_files, allowMissingColumns=True
    )
    unchunked = _repartition_and_sort(
        line_rows, 2 * n_files, expr("2 * file_no + int(members IS NULL)")
    )
    chunks = _split_into_chunks(
        _repartition_and_sort(
            groups.filter(is_chunked), 2 * n_files, expr("2 * file_no")
        ),
        max_row_bytes,
    )
    return [
        unchunked.select(coalesce(_format_group_line(), lit(""))).write.format("text"),
        chunks.write.format("text").option("lineSep", "\t"),
    ]


def _split_into_chunks(groups: DataFrame, max_row_bytes: int) -> DataFrame:
    """Split groups into size-limited chunks of one repeated word, for a writer that ends each with a tab.

    The newline between two groups is prepended to the first chunk of the second group.
    """
    has_previous_group = (
        f"pmod(monotonically_increasing_id(), {1 << ROW_BITS}L) > 0 AS follows_another"
    )
    words = groups.selectExpr(has_previous_group, "members").selectExpr(
        "follows_another", "posexplode(members)"
    )
    with_chunk_size = words.selectExpr(
        "follows_another AND pos = 0 AS opens_line",
        "col.*",
        f"greatest({max_row_bytes}L DIV (octet_length(col.word) + 1), 1) AS per_piece",
    )
    chunks = with_chunk_size.selectExpr(
        "*", "explode(sequence(0L, n - 1, per_piece)) AS written"
    )
    return chunks.selectExpr(r"""concat(
            if(opens_line AND written = 0, '\n', ''),
            word,
            repeat(concat('\t', word), int(least(per_piece, n - written)) - 1)
        )""")
