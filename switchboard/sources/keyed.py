"""A stored table that changes by parts and can be read at any time.

Rows belong to parts by a number computed from them, such as the hour of a window
or a range of ids. A change writes new files for the parts that it touches, then a
small manifest that names the files of every part. Readers follow the newest
manifest, so they see the table before or after a change, never between. A change
that ends early leaves files that no manifest names, and can be made again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Manifests in one folder.
_FOLDER = 1000


class KeyedTable:
    """The table under ``path``, whose rows lie in the parts that ``part`` numbers."""

    def __init__(self, spark: SparkSession, path: str, part: Column):
        self.spark, self.path, self.part = spark, path, part
        self._jvm = spark.sparkContext._jvm
        self._files = self._at(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _numbers(self, path: str) -> list[int]:
        """Folders or manifests in ``path``, by their numbers."""
        if not self._files.exists(self._at(path)):
            return []
        names = (x.getPath().getName().removesuffix(".json") for x in self._files.listStatus(self._at(path)))
        return sorted(int(n) for n in names if n.isdigit())

    def _manifest(self, version: int) -> str:
        return f"{self.path}/manifests/{version // _FOLDER}/{version}.json"

    def version(self, before: int | None = None) -> int | None:
        """The newest version, or the newest one before another; None if there is none."""
        for folder in reversed(self._numbers(f"{self.path}/manifests")):
            if before is None or folder * _FOLDER < before:
                for number in reversed(self._numbers(f"{self.path}/manifests/{folder}")):
                    if before is None or number < before:
                        return number
        return None

    def _folders(self, version: int | None) -> dict[int, str]:
        """The folder of each part."""
        if version is None:
            return {}
        stream = self._files.open(self._at(self._manifest(version)))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return {int(k): v for k, v in json.loads(text).items()}

    def _write_manifest(self, version: int, folders: dict[int, str]) -> None:
        draft = self._at(f"{self.path}/drafts/{uuid.uuid4().hex}")
        out = self._files.create(draft)
        out.write(bytearray(json.dumps(folders).encode()))
        out.close()
        self._files.mkdirs(self._at(self._manifest(version)).getParent())
        if not self._files.rename(draft, self._at(self._manifest(version))):
            raise RuntimeError(f"version {version} of {self.path} was written by another job")

    def _rows(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/columns", *(f"{self.path}/rows/{f}" for f in folders))

    def read(self, version: int | None = None, parts: Iterable[int] | None = None) -> DataFrame:
        """The table as of a version, by default the newest; only some parts if given."""
        folders = self._folders(self.version() if version is None else version)
        return self._rows(folders.values() if parts is None else [folders[p] for p in sorted(set(parts)) if p in folders])

    def read_before(self, version: int, parts: Iterable[int]) -> DataFrame:
        """Some parts as they were before a version was made."""
        folders = self._folders(self.version(before=version))
        return self._rows(folders[p] for p in sorted(parts) if p in folders)

    def create(self, empty: DataFrame) -> None:
        """Make the table readable before its first change, with the columns of ``empty``."""
        if self._files.exists(self._at(f"{self.path}/columns/_SUCCESS")):
            return
        empty.limit(0).write.mode("append").parquet(f"{self.path}/columns")

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The parts that rows lie in; ``rows`` needs only the columns that part numbers come from."""
        return [r[0] for r in rows.select(self.part.cast("long")).distinct().collect()]

    def change(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], version: int | None = None,
               touched: list[int] | None = None) -> list[int]:
        """Replace the parts that ``changes`` touch by ``merge(their rows, changes)``; returns these parts.

        ``version`` numbers the change. A change whose version exists is not made again.
        ``changes`` is read twice, so keep it cached or stored, unless ``touched`` names
        the parts that it has rows in.
        """
        self.create(changes)
        if touched is None:
            touched = self.parts_of(changes)
        version = (-1 if (newest := self.version()) is None else newest) + 1 if version is None else version
        if self._files.exists(self._at(self._manifest(version))):
            return touched
        folders = self._folders(self.version(before=version))
        if touched:
            merged = merge(self._rows(folders[p] for p in touched if p in folders), changes)
            attempt = uuid.uuid4().hex
            # Few files for each part, several for a large one.
            merged.withColumn("_part", self.part.cast("long")).hint("rebalance", "_part").write.partitionBy("_part").parquet(f"{self.path}/rows/{attempt}")
            folders |= {p: f"{attempt}/_part={p}" for p in touched}
        self._write_manifest(version, folders)
        return touched
