"""Numbered commit files: of several writers that want the same number, one gets it.

A commit is a small JSON file named by its number.  It is written aside and then put
in place in one step that fails if the name is taken, so readers see whole commits
only, and no commit replaces another.  Local file systems do this with a hard link,
others with a rename that doesn't overwrite, which HDFS does atomically.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SUFFIX = ".json"


@dataclass(frozen=True)
class CommitLog:
    """The commits in ``folder``, numbered from 1."""

    folder: str

    def _files(self, spark: SparkSession):
        hadoop = spark._jvm.org.apache.hadoop.fs
        path = hadoop.Path(self.folder)
        return hadoop, path, path.getFileSystem(spark._jsc.hadoopConfiguration())

    def numbers(self, spark: SparkSession) -> list[int]:
        """Committed numbers in ascending order."""
        _, path, files = self._files(spark)
        names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
        return sorted(int(name[: -len(SUFFIX)]) for name in names if name.endswith(SUFFIX) and name[0].isdigit())

    def path_of(self, number: int) -> str:
        return f"{self.folder}/{number:019d}{SUFFIX}"

    def read(self, spark: SparkSession, number: int) -> dict:
        return json.loads(spark.read.text(self.path_of(number)).first()[0])

    def add(self, spark: SparkSession, number: int, record: dict) -> bool:
        """Commit ``record`` under ``number``; False if that number is taken."""
        hadoop, path, files = self._files(spark)
        files.mkdirs(path)
        data, aside = json.dumps(record).encode(), f".{uuid.uuid4().hex}"
        place = urlparse(files.resolvePath(path).toString())
        if place.scheme == "file":
            folder = unquote(place.path)
            with open(os.path.join(folder, aside), "xb") as out:
                out.write(data)
            try:
                os.link(os.path.join(folder, aside), os.path.join(folder, os.path.basename(self.path_of(number))))
            except FileExistsError:
                return False
            finally:
                os.unlink(os.path.join(folder, aside))
            return True
        return self._add_by_rename(spark, hadoop, files, hadoop.Path(path, aside), number, data)

    def _add_by_rename(self, spark: SparkSession, hadoop, files, aside, number: int, data: bytes) -> bool:
        out = files.create(aside)
        out.write(bytearray(data))
        out.close()
        context = hadoop.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
        keep_existing = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            context.rename(aside, hadoop.Path(self.path_of(number)), keep_existing)
        except Py4JJavaError as error:
            files.delete(aside, False)
            if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
                return False
            raise
        return True
