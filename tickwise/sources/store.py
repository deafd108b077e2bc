"""Tables that change by commits: all tables of a commit appear at once, or none does.

Every attempt at a commit writes new folders and never touches older ones. The
commit itself is the creation of one empty file. Readers look only at folders
whose attempt has that file, so a job that dies at any point leaves the tables as
they were, and can simply be run again.

Layout: ``<table>/commit=<name>/attempt=<id>/`` holds rows, ``commits/<name>/<id>`` makes them count.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.sources.landing import path_exists


class Store:
    """The tables under ``path``. One job at a time may write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _at(self, path: str):
        """A path of the file system that holds the store, and that file system."""
        jvm = self.spark.sparkContext._jvm
        place = jvm.org.apache.hadoop.fs.Path(path)
        return place, place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def commits(self) -> dict[str, str]:
        """The attempt behind each commit, in the order of the commits' names."""
        place, fs = self._at(f"{self.path}/commits")
        found = []
        if fs.exists(place):
            files = fs.listFiles(place, True)
            while files.hasNext():
                file = files.next().getPath()
                found.append((file.getParent().getName(), file.getName()))
        # Should two jobs have made the same commit after all, the first one counts.
        return dict(sorted(found, key=lambda f: (f[0], -int(f[1].split("-")[0]))))

    def begin(self, name: str) -> Change:
        """Start writing the commit ``name``. Names order the commits, so later ones must be greater."""
        return Change(self, name, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")

    def read(self, table: str, schema: T.StructType, since: str = "") -> DataFrame:
        """All committed rows of ``table`` with their ``commit``; ``since`` leaves out smaller commits."""
        whole = T.StructType([*schema.fields, T.StructField("commit", T.StringType()), T.StructField("attempt", T.StringType())])
        folders = [f for name, attempt in self.commits().items() if name >= since
                   if path_exists(self.spark, f := self.folder(table, name, attempt))]
        if not folders:
            return self.spark.createDataFrame([], whole).drop("attempt")
        return self.spark.read.schema(whole).option("basePath", f"{self.path}/{table}").parquet(*folders).select(
            *schema.fieldNames(), "commit")

    def newest(self, table: str, schema: T.StructType, key: str = "ticker", since: str = "") -> DataFrame:
        """The rows that the last commit with rows of the same ``key`` wrote: each commit replaces the keys it holds."""
        rows = self.read(table, schema, since)
        if sum(name >= since for name in self.commits()) <= 1:
            return rows.select(*schema.fieldNames())
        # One short row for each key goes to every task, so that the rows themselves stay where they are.
        last = F.broadcast(rows.groupBy(key).agg(F.max("commit").alias("commit")))
        return rows.join(last, [key, "commit"], "left_semi").select(*schema.fieldNames())

    def folder(self, table: str, name: str, attempt: str) -> str:
        return f"{self.path}/{table}/commit={name}/attempt={attempt}"


class Change:
    """A commit in the making: nobody else sees its rows before :meth:`commit`."""

    def __init__(self, store: Store, name: str, attempt: str):
        self.store, self.name, self.attempt = store, name, attempt

    def write(self, table: str, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Write the commit's rows of ``table`` and read them back.

        Rows of one ``by`` lie together, so that readers can skip the rest. Files follow the amount of data, not the
        number of keys: thousands of keys would mean thousands of folders to make, and to list for each reader.
        """
        path = self.store.folder(table, self.name, self.attempt)
        if by:
            order = [c for c in (by, "trade_date") if c in rows.columns]
            rows = rows.repartition(by).sortWithinPartitions(*order)
        rows.write.parquet(path)
        return self.store.spark.read.schema(rows.schema).parquet(path)

    def commit(self) -> None:
        """Let everything written count, at once."""
        place, fs = self.store._at(f"{self.store.path}/commits/{self.name}/{self.attempt}")
        fs.create(place, False).close()
