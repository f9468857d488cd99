"""Versioned storage for published tables. Each release atomically replaces the tables it contains."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from stridelake.sources import files
from stridelake.sources.named_files import write_atomically
from stridelake.sources.parquet import write_parquet
from stridelake.sources.scratch import scratch_folder
from stridelake.sources.versions import VersionedFolder


@dataclass(frozen=True)
class Release:
    """The output tables of one job run, invisible to readers until the run succeeds."""

    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table or set of files in this release."""
        return f"{self.folder}/{name}"

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table as Parquet and return a DataFrame backed by the written files."""
        return write_parquet(df, self.path(name), partition_by)


class Warehouse:
    """A directory of releases. `root` defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self._versions = VersionedFolder(
            spark, root or scratch_folder(spark, "warehouse")
        )

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Yield a new release and publish it only if the block succeeds."""
        with self._versions.commit() as folder:
            yield Release(folder)

    def find(self, name: str) -> str | None:
        """Return a table's path in the latest release that contains it, or None if there is none."""
        paths = (
            Release(folder).path(name) for _, folder in self._versions.newest_first()
        )
        return next((path for path in paths if files.exists(self.spark, path)), None)

    def path(self, name: str) -> str:
        """Return a table's current path, raising if it has not been published."""
        path = self.find(name)
        if path is None:
            raise FileNotFoundError(
                f"{name} has not been published under {self._versions.root}"
            )
        return path

    def point_to(self, name: str) -> None:
        """Write a `{name}.json` pointer file in the root with the current root-relative path of `name`."""
        pointer = {"folder": self.path(name).removeprefix(f"{self._versions.root}/")}
        file_system, root = FileSystem.from_uri(
            files.to_arrow_uri(self.spark, self._versions.root)
        )
        write_atomically(
            file_system, f"{root}/{name}.json", [json.dumps(pointer).encode()]
        )

    def table(self, name: str) -> DataFrame:
        """Read the latest published version of a table."""
        return self.spark.read.parquet(self.path(name))

    def superseded(self) -> list[str]:
        """Return the paths of releases that can be expired because all their tables have newer versions."""
        seen_tables: set[str] = set()
        folders = []
        for _, folder in self._versions.newest_first():
            tables = set(files.list_names(self.spark, folder))
            if tables <= seen_tables:
                folders.append(folder)
            seen_tables |= tables
        return folders
