"""Stored tables that change by whole buckets.

A :class:`BucketStore` keeps several tables, each split into the same number of
buckets by the hash of a key. A change reads and rewrites only the buckets that
hold its keys: they are written to a new folder, and a small version file then
names the folder of every bucket. Readers follow the newest whole version, so
all tables change in one step and a job that stops half-way changes nothing.
Folders of older versions stay until someone deletes them.

Version files hold one name per bucket and table. Choose ``buckets`` so that a
bucket suits one task.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loomledger.functions.files import create_text, names_in, read_text


class BucketStore:
    """Tables under ``root``, bucketed by ``key``; ``schemas`` gives their names and columns."""

    def __init__(self, spark: SparkSession, root: str, key: list[str], schemas: dict[str, StructType], buckets: int = 64):
        self.spark, self.root, self.key, self.schemas = spark, root.rstrip("/"), key, schemas
        found = self.version()
        self.buckets = found["buckets"] if found else buckets

    def version(self) -> dict | None:
        """The newest whole version, or ``None`` before the first commit."""
        folder = f"{self.root}/versions"
        for name in sorted((n for n in names_in(self.spark, folder) if n.endswith(".json")), reverse=True):
            try:
                return {**json.loads(read_text(self.spark, f"{folder}/{name}")), "number": int(name[:-5])}
            except json.JSONDecodeError:  # its writer stopped half-way
                continue
        return None

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def touched(self, changes: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``changes``."""
        return sorted(r[0] for r in changes.select(self.bucket().alias("b")).distinct().collect())

    def read(self, table: str, buckets: list[int] | None = None) -> DataFrame:
        """A table as of the newest version, or only some of its buckets."""
        held = (self.version() or {"tables": {}})["tables"].get(table, {})
        paths = [f"{self.root}/{path}" for b, path in held.items() if buckets is None or int(b) in buckets]
        reader = self.spark.read.schema(self.schemas[table])
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], self.schemas[table])

    def commit(self, tables: dict[str, DataFrame], buckets: list[int], notes: dict) -> None:
        """Put ``tables`` in place of ``buckets``, all in one step; ``notes`` are kept with the version."""
        before = self.version() or {"tables": {}, "number": 0, "notes": {}}
        name = f"{before['number'] + 1:08d}"
        after = {table: dict(before["tables"].get(table, {})) for table in self.schemas}
        for table, rows in tables.items():
            folder = f"{table}/{name}-{uuid.uuid4().hex}"
            (rows.withColumn("bucket", self.bucket()).repartition(max(len(buckets), 1), "bucket")
             .write.partitionBy("bucket").parquet(f"{self.root}/{folder}"))
            written = set(names_in(self.spark, f"{self.root}/{folder}"))
            for b in buckets:
                after[table].pop(str(b), None)
                if f"bucket={b}" in written:
                    after[table][str(b)] = f"{folder}/bucket={b}"
        create_text(self.spark, f"{self.root}/versions/{name}.json", json.dumps(
            {"buckets": self.buckets, "tables": after, "notes": {**before["notes"], **notes}}))
