"""Mutable Parquet tables with atomic, idempotent commits.

A commit first reserves the next version number by writing `manifests/<number>`, which lists the parts
that make up each table. It writes its new parts to `commits/<tag>/<number>` and becomes visible only
once its marker file exists. An interrupted commit therefore leaves either the old or the new snapshot,
a retry of a committed tag is a no-op, and readers of older snapshots are unaffected. Reads and commits
never list the full history.

A store supports one writer at a time. Tags starting with an underscore are reserved for this package.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from fourfold.plans.actions import summary_frame, run_concurrently
from fourfold.sources.folders import Folder

MAX_PENDING_UPSERTS = 15

_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store.

    Upserted rows with the same `key` are combined by the SQL aggregates in `merge`, which must be
    commutative and associative. Upserts into a table without a key are plain appends.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    merge: tuple[str, ...] = ()

    def conform(self, rows: DataFrame) -> DataFrame:
        return rows.to(StructType.fromDDL(self.schema))

    def fold(self, rows: DataFrame) -> DataFrame:
        if not self.key:
            return rows
        return self.conform(rows.groupBy(*self.key).agg(*map(expr, self.merge)))


@dataclass(frozen=True)
class _Manifest:
    """Commit metadata, listing each table's parts after the commit as (path, compaction level) pairs."""

    number: int = -1
    tag: str = ""
    parts: Mapping[str, Sequence[tuple[str, int]]] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        return f"commits/{self.tag}/{self.number}"


class Store:
    """A directory of tables that are committed together atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def is_new(self) -> bool:
        """Return True if nothing has been committed yet."""
        return self._latest(self._count_attempts()).number < 0

    def start(self, tables: Mapping[Table, DataFrame]) -> None:
        """Initialize a new store with `tables`. Do nothing if the store already has a commit."""
        if self.is_new():
            self.commit("_start", replace=tables)

    def has(self, tag: str) -> bool:
        """Return True if a commit with this tag has completed."""
        if not re.fullmatch(r"[A-Za-z0-9_][A-Za-z0-9_.-]*", tag):
            raise ValueError(
                f"a tag may hold only letters, digits and '_', and after those '.' and '-': {tag!r}"
            )
        return any(self.folder.glob_descending(f"commits/{tag}/*/{_MARKER}"))

    def read(self, table: Table, folded: bool = True) -> DataFrame:
        """Return the current snapshot of the table, unaffected by later commits.

        Callers that filter or aggregate by the key can pass `folded=False` to skip merging pending upserts.
        """
        parts = self._latest(self._count_attempts()).parts.get(table.name, ())
        df = self._scan(table, parts)
        return table.fold(df) if folded and len(parts) > 1 else df

    def commit(
        self,
        tag: str,
        *,
        replace: Mapping[Table, DataFrame] | None = None,
        upsert: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        """Atomically apply table replacements and upserts, unless `tag` is already committed.

        An upsert must have one row per key. It writes only those rows, which are merged on read.
        More than `MAX_PENDING_UPSERTS` parts at the same level are compacted into one, so write
        amplification is logarithmic.
        """
        if self.has(tag):
            return
        version = self._count_attempts()
        parts = dict(self._latest(version).parts)
        manifest = _Manifest(version, tag, parts)
        pending_writes = {}
        for table, df in (replace or {}).items():
            pending_writes[table.name] = table.conform(df)
            parts[table.name] = [(f"{manifest.folder}/{table.name}", -1)]
        for table, df in (upsert or {}).items():
            existing_parts = parts.get(table.name, [])
            n_retained, level = _plan_compaction([level for _, level in existing_parts])
            df = table.conform(df)
            pending_writes[table.name] = (
                table.fold(df.union(self._scan(table, existing_parts[n_retained:])))
                if level
                else df
            )
            parts[table.name] = [
                *existing_parts[:n_retained],
                (f"{manifest.folder}/{table.name}", level),
            ]

        self._manifest_file(version).write_text(json.dumps(asdict(manifest)))
        commit_dir = self.folder / manifest.folder
        run_concurrently(
            self.spark,
            *(
                partial(df.write.parquet, f"{commit_dir.path}/{name}")
                for name, df in pending_writes.items()
            ),
        )
        (commit_dir / _MARKER).touch()

    def superseded(self) -> list[str]:
        """List the part directories that are no longer referenced. Deleting them is left to the caller."""
        latest = self._latest(self._count_attempts())
        live_suffixes = tuple(
            f"/{path}" for parts in latest.parts.values() for path, _ in parts
        )
        part_paths = self.folder.glob_descending("commits/*/*/[!_.]*")
        return [
            path
            for path in part_paths
            if int(path.split("/")[-2]) < latest.number
            and not path.endswith(live_suffixes)
        ]

    def _scan(self, table: Table, parts: Sequence[tuple[str, int]]) -> DataFrame:
        if not parts:
            return summary_frame(self.spark, [], table.schema)
        return self.spark.read.schema(table.schema).parquet(
            *(f"{self.folder.path}/{path}" for path, _ in parts)
        )

    def _manifest_file(self, version: int) -> Folder:
        return self.folder / f"manifests/{version}"

    def _count_attempts(self) -> int:
        """Count commit attempts by binary search, relying on manifests being numbered without gaps."""
        upper_bound = 0
        while self._manifest_file(upper_bound).exists():
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._manifest_file(n).exists(),
        )

    def _latest(self, n_attempts: int) -> _Manifest:
        for version in reversed(range(n_attempts)):
            try:
                manifest = _Manifest(
                    **json.loads(self._manifest_file(version).read_text())
                )
            except json.JSONDecodeError:
                # This attempt was interrupted while writing its manifest, so it never wrote any parts.
                continue
            if (self.folder / f"{manifest.folder}/{_MARKER}").exists():
                return manifest
        return _Manifest()


class Progress(Store):
    """A checkpoint store for iterative jobs. Each commit is tagged with the number of completed steps."""

    def steps_done(self) -> int | None:
        """Return the number of steps completed at the last checkpoint, or None if there is no checkpoint."""
        tag = self._latest(self._count_attempts()).tag
        return int(tag.removeprefix("step-")) if tag else None

    def save(self, steps: int, **tables: Mapping[Table, DataFrame]) -> None:
        """Commit the state after `steps` steps. Accepts the same `replace` and `upsert` arguments as `commit`."""
        self.commit(f"step-{steps}", **tables)


def _plan_compaction(levels: list[int]) -> tuple[int, int]:
    """Return the number of oldest parts to retain and the compaction level of the part that replaces the rest."""
    level = 0
    while levels[-MAX_PENDING_UPSERTS:] == [level] * MAX_PENDING_UPSERTS:
        levels = levels[:-MAX_PENDING_UPSERTS]
        level = level + 1
    return len(levels), level
