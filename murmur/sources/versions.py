"""Tables whose changes appear to readers in a single step.

A table's data files are never changed. Every write adds a new folder of files, and
then a numbered version: a small file that lists, for each partition, the folder
that holds it. Readers take the version with the highest number, so they see either
all of a change or nothing, and a reader that has begun keeps its version's files.

A version comes into being by one rename, which fails if another writer was first.
That is atomic on HDFS and local disks; an object store needs a committer that
refuses to overwrite. Files of older versions stay, for readers still at work.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class VersionedTable:
    """The table under ``root``, which is empty and at version 0 until written to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._fs = spark._jvm.org.apache.hadoop.fs

    def _path(self, *parts: str):
        return self._fs.Path("/".join([self.root, *parts]))

    def _files(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def version(self) -> int:
        """The number of the latest version."""
        found = self._files().globStatus(self._path("versions", "[0-9]*.json")) or []
        return max((int(f.getPath().getName().split(".")[0]) for f in found), default=0)

    def _describe(self, version: int) -> dict:
        stream = self._files().open(self._path("versions", f"{version:010}.json"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def note(self) -> str | None:
        """What the latest write noted, such as how far its source had been read."""
        version = self.version()
        return self._describe(version).get("note") if version else None

    def folders(self, version: int | None = None) -> list[str]:
        """Where the partitions of a version (the latest by default) lie."""
        version = self.version() if version is None else version
        held = self._describe(version)["partitions"] if version else {}
        return [f"{self.root}/data/{write}/{partition}".rstrip("/") for partition, write in held.items()]

    def read(self, version: int | None = None) -> DataFrame:
        """One whole version of the table, the latest by default."""
        version = self.version() if version is None else version
        if not version:
            raise FileNotFoundError(f"{self.root} has no version yet")
        schema = StructType.fromJson(self._describe(version)["schema"])
        folders = self.folders(version)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/data").parquet(*folders).select(*schema.names)

    def write(self, rows: DataFrame, partition_by: Iterable[str] = ()) -> int:
        """Replace the whole table by ``rows``; returns the new version."""
        keys, version = list(partition_by), self.version()
        return self._commit(version, rows.schema, keys, self._add(rows, keys))

    def replace_partitions(self, rows: DataFrame, partitions: Iterable[str], note: str | None = None) -> int:
        """Replace the named partitions (``key=value/...``) by ``rows``, which belong
        there; those without rows disappear. The others aren't read or written.
        ``note`` appears in the same step."""
        version = self.version()
        old = self._describe(version)
        gone = set(partitions)
        held = {p: w for p, w in old["partitions"].items() if p not in gone}
        new = self._add(rows, old["keys"])
        if stray := new.keys() & held.keys():
            raise ValueError(f"rows of partitions that aren't to be replaced: {sorted(stray)[:3]}")
        return self._commit(version, StructType.fromJson(old["schema"]), old["keys"], held | new, note)

    def _add(self, rows: DataFrame, keys: list[str]) -> dict[str, str]:
        """Write ``rows`` to a folder of their own; the partitions found there."""
        write = f"write={uuid.uuid4().hex}x"  # a text, also if all its digits are decimal
        writer = rows.write.partitionBy(*keys) if keys else rows.write
        writer.parquet(f"{self.root}/data/{write}")
        if not keys:
            return {"": write}
        found = self._files().globStatus(self._path("data", write, *(f"{k}=*" for k in keys))) or []
        return {"/".join(f.getPath().toString().split("/")[-len(keys) :]): write for f in found}

    def _commit(self, after: int, schema: StructType, keys: list[str], partitions: dict[str, str], note: str | None = None) -> int:
        text = json.dumps({"schema": json.loads(schema.json()), "keys": keys, "partitions": partitions, "note": note})
        draft = self._path("versions", f".{uuid.uuid4().hex}")
        stream = self._files().create(draft)
        stream.write(text.encode())
        stream.close()
        context = self._fs.FileContext.getFileContext(draft.getFileSystem(self.spark._jsc.hadoopConfiguration()).getUri(), self.spark._jsc.hadoopConfiguration())
        no_overwriting = self.spark.sparkContext._gateway.new_array(getattr(self._fs, "Options$Rename"), 0)
        context.rename(self._files().makeQualified(draft), self._files().makeQualified(self._path("versions", f"{after + 1:010}.json")), no_overwriting)
        return after + 1
