"""Tables kept in versions: readers see a change when all of it is written, and can go back.

Rows are written once, into a folder of their own.  A commit then names the folders
that make up the new version, so appending or replacing a few partitions leaves
all other files where they are.  A write that fails makes no commit and so takes no
version number.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.commits import CommitLog
from ledgerflow.sources.tables import ParquetTable

#: A part of a version: a folder of rows, and the partitions that later parts replace.
Part = dict[str, object]


class VersionedTable(ParquetTable):
    """A table at ``path`` with numbered versions; one without any reads the plain files there as version 0.

    Several writers may change it at once: each change applies to the newest
    version at the moment of its commit.  Files of old versions are kept.
    """

    @property
    def log(self) -> CommitLog:
        return CommitLog(f"{self.path}/_versions")

    def versions(self, spark: SparkSession) -> list[int]:
        return self.log.numbers(spark)

    def exists(self, spark: SparkSession) -> bool:
        return bool(self.versions(spark)) or super().exists(spark)

    def _parts(self, spark: SparkSession, version: int) -> list[Part]:
        if version:
            return self.log.read(spark, version)["parts"]
        return [{"folder": "", "without": []}] if super().exists(spark) else []

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The newest version, or the one with the given number."""
        known = self.versions(spark)
        if version is None:
            version = max(known, default=0)
        elif version and version not in known:
            raise ValueError(f"{self.path} has no version {version}")
        parts = self._parts(spark, version)
        if not parts:
            return spark.createDataFrame([], self.schema)
        reader = spark.read.format(self.format).schema(self.schema)
        folders = [f"{self.path}/{part['folder']}".rstrip("/") for part in parts]
        if not self.partition_by:
            return reader.load(folders).select(*self.schema.fieldNames())
        frames = []
        for folder, part in zip(folders, parts):
            rows = reader.load(folder)
            frames.append(rows.where(~self._partition().isin(part["without"])) if part["without"] else rows)
        return reduce(DataFrame.union, frames).select(*self.schema.fieldNames())

    def _partition(self):
        """The partition of a row as text; a null one differs from every text."""
        (name,) = self.partition_by
        return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))

    def _write(self, df: DataFrame) -> Part:
        spark, folder = df.sparkSession, f"_data/{uuid.uuid4().hex}"
        try:
            self._writer(df, "error").save(f"{self.path}/{folder}")
        except Exception:
            path = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}")
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)  # only what this write made
            raise
        return {"folder": folder, "without": []}

    def _commit(self, spark: SparkSession, change: Callable[[list[Part]], list[Part]]) -> int:
        while True:
            newest = max(self.versions(spark), default=0)
            if self.log.add(spark, newest + 1, {"parts": change(self._parts(spark, newest))}):
                return newest + 1

    def replace(self, df: DataFrame) -> int:
        """Make the rows of ``df`` the whole table; returns the new version."""
        part = self._write(df)
        return self._commit(df.sparkSession, lambda parts: [part])

    def append(self, df: DataFrame) -> int:
        part = self._write(df)
        return self._commit(df.sparkSession, lambda parts: [*parts, part])

    def replace_partitions(self, df: DataFrame, emptied: Sequence[object] = ()) -> int:
        """Replace the partitions that ``df`` has rows for, and those named in ``emptied``; others keep their files.

        Needs one partition column.
        """
        if len(self.partition_by) != 1:
            raise ValueError("replace_partitions needs a table with one partition column")
        part, spark = self._write(df), df.sparkSession
        written = spark.read.format(self.format).schema(self.schema).load(f"{self.path}/{part['folder']}")
        gone = {row[0] for row in written.select(self._partition()).distinct().collect()}
        gone |= {"" if value is None else f"={value}" for value in emptied}
        return self._commit(spark, lambda parts: [*({**old, "without": sorted({*old["without"], *gone})} for old in parts), part])

    def restore(self, spark: SparkSession, version: int) -> int:
        """Make an earlier version the newest one again, without copying its rows."""
        parts = self._parts(spark, version)
        return self._commit(spark, lambda _: parts)
