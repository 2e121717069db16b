"""Many-to-one joins that handle key skew on the large side."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64
from pyspark.sql.types import IntegralType

from fourfold.plans.sizing import (
    BYTES_PER_VALUE,
    DEFAULT_BROADCAST_BYTES,
    is_auto_broadcastable,
    estimated_bytes,
    fits_broadcast,
    shuffle_partitions,
)

MAX_HOT_KEYS = 1000
SLICES_PER_PARTITION = 16


@dataclass(frozen=True)
class HotKeys:
    """Salt bucket counts for the hot values of `key`, indexed by each value's `xxhash64`."""

    key: str
    slices: Mapping[int, int]
    salt: str = "_salt"

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt is a hash of the row's integer columns and input partition ID, so it is deterministic
        across task retries and spreads even large numbers of duplicate rows.
        """
        integer_cols = [
            f"`{field.name}`"
            for field in df.schema
            if isinstance(field.dataType, IntegralType)
        ]
        hash_args = ", ".join([*integer_cols, "spark_partition_id()"])
        return df.withColumn(
            self.salt, expr(f"pmod(hash({hash_args}), {self._slice_count()})")
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return df.withColumn(
            self.salt, expr(f"explode(sequence(0, {self._slice_count()} - 1))")
        )

    def is_hot(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return xxhash64(f"`{self.key}`").isin(*self.slices)

    def _slice_count(self) -> str:
        if not self.slices:
            return "1"
        hash_expr = f"xxhash64(`{self.key}`)"
        hot_hashes = ", ".join(f"{key_hash}L" for key_hash in self.slices)
        map_entries = ", ".join(
            f"{key_hash}L, {n_buckets}" for key_hash, n_buckets in self.slices.items()
        )
        return f"if({hash_expr} IN ({hot_hashes}), map({map_entries})[{hash_expr}], 1)"


def find_hot_keys(df: DataFrame, *keys: str) -> dict[str, HotKeys]:
    """Detect the skewed values of each key column in a single pass, using fixed-size sketches.

    A value outside the top `MAX_HOT_KEYS` accounts for under 0.1% of the rows. It is joined without
    salting, and adaptive query execution splits its partition if that is still too large.
    """
    if not keys:
        return {}
    sketch_exprs = [
        f"approx_top_k(xxhash64(`{key}`), {MAX_HOT_KEYS}, {10 * MAX_HOT_KEYS})"
        for key in keys
    ]
    total_rows, *top_k_per_key = df.selectExpr("count(*)", *sketch_exprs).first()
    bucket_size = max(
        1, total_rows // (SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession))
    )
    return {
        key: HotKeys(
            key,
            {
                key_hash: math.ceil(rows / bucket_size)
                for key_hash, rows in top_k
                if rows > bucket_size
            },
        )
        for key, top_k in zip(keys, top_k_per_key, strict=True)
    }


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    rows: int | None = None,
) -> DataFrame:
    """Inner or left join `fact_df` to `lookup_df`, which must have one row per `key`.

    The lookup table is broadcast if it is small enough. Otherwise the join is shuffled, salting the
    hot keys of `fact_df` and replicating only their lookup rows. `rows` is a known upper bound on the
    row count of a numeric lookup table; without it, Spark's size estimate and broadcast threshold apply.
    """
    return lookup_join_each(fact_df, {key: lookup_df}, how, rows=rows)


def lookup_join_each(
    fact_df: DataFrame,
    lookup_tables: Mapping[str, DataFrame],
    how: str = "inner",
    *,
    rows: int | None = None,
    keys_from: DataFrame | None = None,
    limit: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Apply a `lookup_join` for each key and lookup table, detecting all hot keys in one pass.

    `keys_from` is a DataFrame with the same keys as `fact_df` that is cheaper to scan. When `rows` is
    given, tables of up to `limit` bytes are broadcast.
    """
    joined_df, large_tables = fact_df, {}
    for key, lookup_df in lookup_tables.items():
        if rows is None and is_auto_broadcastable(lookup_df):
            joined_df = joined_df.join(lookup_df, key, how)
        elif rows is None:
            large_tables[key] = lookup_df
        elif fits_broadcast(
            lookup_df.sparkSession, rows * len(lookup_df.columns), limit
        ):
            joined_df = joined_df.join(broadcast(lookup_df), key, how)
        else:
            # Force a sort-merge join in case Spark underestimates the size and broadcasts the table.
            large_tables[key] = lookup_df.hint("merge")

    for key, hot in find_hot_keys(
        fact_df if keys_from is None else keys_from, *large_tables
    ).items():
        if hot.slices:
            joined_df = (
                hot.split(joined_df)
                .join(hot.copy(large_tables[key]), [key, hot.salt], how)
                .drop(hot.salt)
            )
        else:
            joined_df = joined_df.join(large_tables[key], key, how)
    return joined_df


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], n_values: int
) -> DataFrame:
    """Filter `df` with a broadcast semi join on `keys_df` so a later join does not shuffle unmatched rows.

    `n_values` is the known number of key values in `keys_df`. Returns `df` unchanged if the keys are
    too large to broadcast or `df` is no larger than they are.
    """
    is_larger_than_keys = estimated_bytes(df) > n_values * BYTES_PER_VALUE
    if not (is_larger_than_keys and fits_broadcast(df.sparkSession, n_values)):
        return df
    return df.join(broadcast(keys_df.select(*on)), list(on), "semi")
