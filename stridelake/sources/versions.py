"""Versioned directories with atomic commits.

Output is written to a new version directory and then committed with an empty marker file.
Readers only see committed versions, so a failed job exposes no partial output, and a rerun neither
overwrites nor deletes anything. Each root supports a single writer at a time.

Markers are sharded by the leading digits of their version, so finding the latest ones lists at most
a thousand entries per directory regardless of how many versions exist.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile

from pyspark.sql import SparkSession

from stridelake.sources import files


class VersionedFolder:
    """Committed directories under one root, indexed by version number."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def newest_first(self) -> Iterator[tuple[int, str]]:
        """Iterate over committed (version, path) pairs in descending order, listing older shards lazily."""
        return self._walk(f"{self.root}/_committed")

    def latest(self) -> int | None:
        """Return the highest committed version, or None if there are no commits."""
        return next((version for version, _ in self.newest_first()), None)

    def after(self, version: int) -> dict[int, str]:
        """Return the paths of committed versions greater than `version`, in ascending order."""
        return dict(
            sorted(takewhile(lambda entry: entry[0] > version, self.newest_first()))
        )

    @contextmanager
    def commit(self, version: int | None = None) -> Iterator[str]:
        """Yield a new directory path and commit it if the block succeeds. Versions auto-increment by default."""
        if version is None:
            version = (self.latest() or 0) + 1
        if version < 0:
            raise ValueError(f"a version number must not be negative, got {version}")
        name = f"{version:08d}-{uuid.uuid4().hex[:12]}"
        yield f"{self.root}/{name}"
        shard = f"{version // 10**9}/{version // 10**6 % 1000}/{version // 1000 % 1000}"
        files.create_marker(self.spark, f"{self.root}/_committed/{shard}/{name}")

    def _walk(self, folder: str) -> Iterator[tuple[int, str]]:
        names = files.list_names(self.spark, folder)
        for shard in sorted(filter(str.isdigit, names), key=int, reverse=True):
            yield from self._walk(f"{folder}/{shard}")
        commits = (
            (int(name.split("-")[0]), f"{self.root}/{name}")
            for name in names
            if "-" in name
        )
        yield from sorted(commits, reverse=True)
