"""Merge-on-read upserts on plain Parquet: each batch adds a folder, and reads resolve the row versions.

A batch therefore writes only its own rows, regardless of table size. To limit read amplification,
folders are compacted with others of the same level, so no step ever rewrites the whole history.
"""

from collections.abc import Callable, Sequence
from functools import cached_property
from heapq import nlargest
from itertools import batched, chain, pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stridelake.functions.sql import named, over
from stridelake.operators.frames import union_by_name
from stridelake.sources import files
from stridelake.sources.versions import VersionedFolder

# Number of folders at one level that are compacted into one folder at the next. Batches are level 0.
FOLDERS_PER_MERGE = 16

# Rows per Parquet page. Reads skip whole pages, so a single-key lookup scans about this many rows per file.
PAGE_ROWS = 2000

# Maximum number of range predicates pushed down to the scan per key column.
MAX_RANGES = 32

# Maximum number of value blocks collected to compute those ranges. Above this, the block width is increased.
MAX_BLOCKS = 20_000

# Maximum number of keys to broadcast, since a broadcast passes through the driver once per join.
MAX_BROADCAST_KEYS = 20_000


class Store(Protocol):
    """Persisted tables that apply each numbered batch of raw rows idempotently."""

    def apply(self, batch: int, /, *rows: DataFrame) -> None: ...

    def read(self) -> DataFrame: ...


class KeySet:
    """The keys affected by a batch, one per row of `frame`, which should be cheap to recompute."""

    def __init__(self, frame: DataFrame) -> None:
        self.frame = frame

    @classmethod
    def of(cls, rows: DataFrame, *columns: str) -> "KeySet":
        """Build a key set from the distinct values of `columns`."""
        return cls(rows.select(*columns).distinct())

    @cached_property
    def ranges(self) -> str:
        """A predicate on the integer and date columns that matches every key and can be pushed down to Parquet.

        Each column's values are split at their largest gaps, so correcting an old row does not scan all newer data.
        """
        dtypes = {
            name: dtype
            for name, dtype in self.frame.dtypes
            if dtype in ("int", "bigint", "date")
        }
        numeric_exprs = ", ".join(
            f"unix_date({name})" if dtypes[name] == "date" else f"bigint({name})"
            for name in dtypes
        )
        values = self.frame.selectExpr(
            f"posexplode(array({numeric_exprs})) AS (place, value)"
        )
        for shift in range(0, 64, 6):
            blocks = (
                values.selectExpr("place", f"shiftright(bigint(value), {shift})")
                .distinct()
                .take(MAX_BLOCKS + 1)
            )
            if len(blocks) <= MAX_BLOCKS:
                break

        def build_predicate(index: int, name: str) -> str:
            to_sql = (
                "date_from_unix_date({})".format
                if dtypes[name] == "date"
                else "{}L".format
            )
            bounds = _compute_key_ranges(
                sorted(block for column_index, block in blocks if column_index == index)
            )
            ranges = (
                f"{name} BETWEEN {to_sql(low << shift)} AND {to_sql((high + 1 << shift) - 1)}"
                for low, high in bounds
            )
            return f"({' OR '.join(ranges)})"

        return (
            " AND ".join(
                build_predicate(index, name) for index, name in enumerate(dtypes)
            )
            if blocks
            else "false"
        )

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter `df` to these keys with a left semi join."""
        return df.join(self._join_side, self.frame.columns, "left_semi").selectExpr(
            *df.columns
        )

    @cached_property
    def _join_side(self) -> DataFrame:
        """The keys with a join hint based on row count. Sorted keys compress so well that Spark would broadcast millions."""
        can_broadcast = self.frame.count() <= MAX_BROADCAST_KEYS
        return (
            F.broadcast(self.frame)
            if can_broadcast
            else self.frame.hint("shuffle_hash")
        )


def _compute_key_ranges(ascending: Sequence[int]) -> list[tuple[int, int]]:
    """Split sorted values at their largest gaps into at most `MAX_RANGES` inclusive ranges."""
    gaps = (gap for gap in pairwise(ascending) if gap[1] - gap[0] > 1)
    largest_gaps = sorted(
        nlargest(MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    return list(batched([ascending[0], *chain(*largest_gaps), ascending[-1]], 2))


class BatchLog:
    """An append-only log of batches, sorted by `sort_keys` within each file to enable data skipping.

    `resolve` reduces the stored versions to the current rows. It must return the same result when part of its input
    has already been resolved.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sort_keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
        folders_per_merge: int = FOLDERS_PER_MERGE,
    ) -> None:
        self._spark = spark
        self._root = root
        self._batches = self._level(0)
        self._sort_keys = sort_keys
        self._resolve = resolve
        self._folders_per_merge = folders_per_merge
        self._schema: StructType | None = None

    def has(self, batch: int) -> bool:
        """Return whether the batch has been committed."""
        return batch in self._batches.after(batch - 1)

    def append(self, batch: int, rows: DataFrame) -> DataFrame:
        """Append a batch unless it is already committed. Return its stored rows either way."""
        self._schema = rows.schema
        committed = self._batches.after(batch - 1)
        if batch in committed:
            return self._scan([committed[batch]])
        if committed:
            raise ValueError(
                f"batch {batch} comes after batch {max(committed)} under {self._root}"
            )
        self._merge_full_levels()
        return self._scan([self._write(self._batches, batch, rows)])

    def versions(self, keys: KeySet | None = None) -> DataFrame:
        """Return the unresolved row versions, including those that were current before the latest batch."""
        folders = [
            folder for level in self._unmerged().values() for folder in level.values()
        ]
        if not folders:
            raise FileNotFoundError(f"no batch has been stored under {self._root}")
        rows = self._scan(folders)
        if keys is None:
            return rows
        # A single folder holds only the first batch, so the range predicate would prune nothing.
        return keys.restrict(rows.filter(keys.ranges) if len(folders) > 1 else rows)

    def read(self, keys: KeySet | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to `keys`."""
        return self._resolve(self.versions(keys))

    def _level(self, level: int) -> VersionedFolder:
        return VersionedFolder(self._spark, f"{self._root}/level-{level}")

    def _unmerged(self) -> dict[int, dict[int, str]]:
        """Return each level's folders not yet compacted into a higher level, keyed by their last batch number."""
        levels, high_watermark = {}, -1
        for level in reversed(range(len(files.list_names(self._spark, self._root)))):
            levels[level] = self._level(level).after(high_watermark)
            high_watermark = max(levels[level], default=high_watermark)
        return levels

    def _merge_full_levels(self) -> None:
        for level, folders in self._unmerged().items():
            if len(folders) >= self._folders_per_merge:
                rows = self._scan(list(folders.values()))
                compacted = (
                    self._resolve(rows)
                    .selectExpr(*rows.columns)
                    .repartitionByRange(*self._sort_keys)
                )
                self._write(self._level(level + 1), max(folders), compacted)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        self._schema = self._schema or self._spark.read.parquet(folders[-1]).schema
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _write(self, versions: VersionedFolder, number: int, rows: DataFrame) -> str:
        with versions.commit(number) as folder:
            writer = rows.sortWithinPartitions(*self._sort_keys).write
            writer.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(folder)
        return folder


class KeyedTable:
    """A table where each batch replaces all rows for a set of keys. A key with no replacement rows is deleted."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        folders_per_merge: int = FOLDERS_PER_MERGE,
    ) -> None:
        self._keys = list(keys)
        self._log = BatchLog(spark, root, keys, self._latest, folders_per_merge)

    def has(self, batch: int) -> bool:
        """Return whether the batch has been committed."""
        return self._log.has(batch)

    def replace(self, batch: int, keys: KeySet, rows: DataFrame) -> DataFrame:
        """Replace all rows for `keys` with `rows`, unless the batch is already committed. Return its stored rows."""
        tombstones = keys.frame.select(*self._keys, *named(_is_marker="true"))
        stored = self._log.append(
            batch,
            union_by_name([rows, tombstones]).select(
                "*", *named(_batch=f"bigint({batch})")
            ),
        )
        return self._without_markers(stored)

    def read(self, keys: KeySet | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to `keys`."""
        return self._without_markers(self._log.read(keys))

    def _latest(self, rows: DataFrame) -> DataFrame:
        """Return each key's rows from its latest batch, keeping the tombstone to mask older rows in other folders."""
        ranked = rows.select(
            "*", *named(_rank=f"rank() {over(self._keys, ['_batch DESC'])}")
        )
        return ranked.filter("_rank = 1").drop("_rank")

    @staticmethod
    def _without_markers(rows: DataFrame) -> DataFrame:
        return rows.filter("_is_marker IS NULL").drop("_batch", "_is_marker")
