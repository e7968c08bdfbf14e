"""Append-only Parquet tables whose groups are replaced by newer versions.

A merge never changes a stored file. It appends the new version of the groups
it touches, under a commit name, and counts only once that name is in the
store's commit log. A stop at any earlier point leaves files that no reader
sees, and all tables of a store change together. A reader takes the newest
committed version of every group.

Files are partitioned by commit and by a hash bucket of some key columns, so a
merge reads only the buckets that its batch touches. The bucket count is part
of the log; a new store takes the session's shuffle width unless told
otherwise. Versions pile up with every merge until ``compact`` writes the
current content as one commit and has readers ignore all earlier ones. Their
files stay in place for jobs that still read them.

One job at a time may merge into a store.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructType

BUCKET_COL = "_bucket"
COMMIT_COL = "_commit"
LIVE_COL = "_live"
LOG_SCHEMA = "name string, n_buckets int, replaces_earlier boolean"


def child_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}" if "://" in location else os.path.join(location, name)


def rows_with_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose key columns occur in ``keys``; NULL equals NULL."""
    names = keys.columns
    wanted = keys.distinct().toDF(*[f"_wanted_{k}" for k in names])
    same = [F.col(k).eqNullSafe(F.col(f"_wanted_{k}")) for k in names]
    return df.join(wanted, same, "left_semi")


class CommitLog:
    """The merges that count, in order; one short row each."""

    def __init__(self, spark: SparkSession, location: str, n_buckets: int | None = None):
        self.spark = spark
        self.location = child_path(location, "commits")
        stored = self._rows()
        if stored and n_buckets is not None and int(n_buckets) != stored[-1]["n_buckets"]:
            raise ValueError(f"{location} has {stored[-1]['n_buckets']} buckets, not {n_buckets}")
        self.n_buckets = stored[-1]["n_buckets"] if stored else int(
            n_buckets or spark.conf.get("spark.sql.shuffle.partitions"))

    def _rows(self) -> list:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.location).orderBy("name").collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def commits(self) -> list[str]:
        """Names of the commits that readers combine, oldest first."""
        names = []
        for row in self._rows():
            names = [row["name"]] if row["replaces_earlier"] else names + [row["name"]]
        return names

    @staticmethod
    def following(commits: list[str]) -> str:
        """A fresh name that sorts after ``commits``; a repeated attempt gets another one."""
        number = int(commits[-1].split("-")[0]) + 1 if commits else 0
        return f"{number:012d}-{uuid.uuid4().hex}"

    def finish(self, commit: str, replaces_earlier: bool = False) -> None:
        """Make a commit count: one file, moved into place at once."""
        row = self.spark.createDataFrame([(commit, self.n_buckets, replaces_earlier)], LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.location)

    def compact(self, tables: list[VersionedTable]) -> None:
        """Write the current rows of all the store's tables as one commit that replaces the earlier ones."""
        commits = self.commits()
        if len(commits) < 2:
            return
        commit = self.following(commits)
        for table in tables:
            table.append(commit, table.read(commits))
        self.finish(commit, replaces_earlier=True)


class VersionedTable:
    """One table of a store.

    ``group`` names the columns whose rows are replaced together. Without it rows
    add up over the commits, equal ones once. ``bucket_by`` are columns of
    the group, or of the row, that choose the bucket.
    """

    def __init__(self, log: CommitLog, location: str, schema: StructType, bucket_by: list[str],
                 group: list[str] | None = None):
        self.log = log
        self.location = location
        self.schema = schema
        self.bucket_by = bucket_by
        self.group = group

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.log.n_buckets)).cast("int")

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Buckets that rows of ``df`` fall into: at most ``n_buckets`` small numbers."""
        return sorted(r[0] for r in df.select(self._bucket().alias("b")).distinct().collect())

    def versions(self, commits: list[str], buckets: list[int] | None = None) -> DataFrame:
        """Everything that ``commits`` wrote, with marks of removed groups (not ``_live``)."""
        stored = StructType(list(self.schema.fields)).add(LIVE_COL, BooleanType()).add(
            COMMIT_COL, StringType()).add(BUCKET_COL, IntegerType())
        if not commits:
            return self.log.spark.createDataFrame([], stored)
        rows = self.log.spark.read.schema(stored).parquet(self.location).filter(F.col(COMMIT_COL).isin(commits))
        return rows if buckets is None else rows.filter(F.col(BUCKET_COL).isin(buckets))

    def read(self, commits: list[str] | None = None, buckets: list[int] | None = None) -> DataFrame:
        """Current rows, of all buckets or of some."""
        commits = self.log.commits() if commits is None else commits
        rows = self.versions(commits, buckets)
        columns = self.schema.fieldNames()
        if self.group is None:
            rows = rows.select(*columns)
            return rows.dropDuplicates() if len(commits) > 1 else rows
        if len(commits) > 1:
            newest = F.max(COMMIT_COL).over(Window.partitionBy(*self.group))
            rows = rows.withColumn("_newest", newest).filter(F.col(COMMIT_COL) == F.col("_newest"))
        return rows.filter(LIVE_COL).select(*columns)

    def append(self, commit: str, rows: DataFrame, replaced: DataFrame | None = None) -> None:
        """Write new versions of groups; groups in ``replaced`` without new rows become empty."""
        rows = rows.select(*self.schema.fieldNames(), F.lit(True).alias(LIVE_COL))
        if replaced is not None:
            marks = replaced.select(*self.group).distinct().withColumn(LIVE_COL, F.lit(False))
            rows = rows.unionByName(marks, allowMissingColumns=True)
        # Adaptive execution splits a bucket larger than the advisory size over several writers.
        (rows.withColumn(COMMIT_COL, F.lit(commit)).withColumn(BUCKET_COL, self._bucket())
         .hint("rebalance", BUCKET_COL)
         .write.mode("append").partitionBy(COMMIT_COL, BUCKET_COL).parquet(self.location))


__all__ = ["CommitLog", "VersionedTable", "rows_with_keys", "child_path"]
