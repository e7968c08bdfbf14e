"""Structured Streaming jobs that keep the batch results up to date as data lands.

Every job keeps its progress in a checkpoint folder and survives stops and
restarts without loss or duplicates:

- File ingestion writes through Spark's file sink, which commits each batch
  exactly once through its own log.
- The merges (current points, live summary, Kramers-Kronig results) run in
  ``foreachBatch`` against append-only tables. A merge counts as a whole or
  not at all, and a batch that is replayed after a failure changes nothing.

No watermark is set: a landing that arrives months late is still merged,
because the state lives in the tables rather than in the streaming engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ohmflow.operators import kk as KK
from ohmflow.plans.instruments import parse_nested
from ohmflow.sinks.point_store import PointStore
from ohmflow.sinks.versioned import CommitLog, VersionedTable, child_path, rows_with_keys
from ohmflow.streaming.reference_checks import ReferenceCheckStore


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def start_file_ingest(files: DataFrame, samples: DataFrame, points_path: str, status_path: str,
                      checkpoint: str, available_now: bool = True,
                      interval: str | None = None) -> list[StreamingQuery]:
    """Parse arriving instrument files into the points table and the status table.

    ``files`` is a stream with the binary-file columns (``path``,
    ``modification_time``, ``length``, ``content``); ``samples`` is a static
    table. Points are appended partitioned by ``temp_c``; every file, parsed
    or not, gets a status row.
    """
    points, report = parse_nested(files, samples)
    q_points = _trigger(points.writeStream.format("parquet").partitionBy("temp_c")
                        .option("checkpointLocation", child_path(checkpoint, "points")),
                        available_now, interval).start(points_path)
    q_status = _trigger(report.writeStream.format("parquet")
                        .option("checkpointLocation", child_path(checkpoint, "status")),
                        available_now, interval).start(status_path)
    return [q_points, q_status]


def start_point_merge(rows: DataFrame, store: PointStore | ReferenceCheckStore, checkpoint: str,
                      available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Merge arriving points into a store of current sweeps or of reference-cell checks."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


KK_RESULT_COLUMNS = ["spectrum_id", "sample_id", "temp_c", "m", "mu", "verdict", "kk_score",
                     "error"]


KK_RESULT_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("spectrum_id", "long"), ("sample_id", "string"), ("temp_c", "integer"),
        ("m", "integer"), ("mu", "double"), ("verdict", "string"),
        ("kk_score", "double"), ("error", "string")]]})


class KKResultStore:
    """Spectrum points as they arrived, and the fixed-order KK result of every spectrum."""

    def __init__(self, spark: SparkSession, location: str, point_schema: StructType,
                 n_buckets: int | None = None):
        schema = StructType([f for f in point_schema.fields if not f.name.startswith("_")])
        self.log = CommitLog(spark, location, n_buckets)
        self.points = VersionedTable(self.log, child_path(location, "points"), schema, ["spectrum_id"])
        self.results = VersionedTable(self.log, child_path(location, "results"), KK_RESULT_SCHEMA,
                                      ["spectrum_id"], ["spectrum_id"])

    def merge(self, batch: DataFrame) -> None:
        """Add points and test again the spectra that they belong to."""
        batch = batch.select(*self.points.schema.fieldNames()).dropDuplicates()
        buckets = self.points.buckets_of(batch)
        if not buckets:
            return
        earlier = self.log.commits()
        commit = self.log.following(earlier)
        self.points.append(commit, batch)
        touched = self.points.read([commit]).select("spectrum_id")
        stored = rows_with_keys(self.points.read([*earlier, commit], buckets), touched)
        self.results.append(commit, KK.kk_summary(
            KK.kk_test(stored, ["spectrum_id"], "fixed", extra=["sample_id", "temp_c"]),
            ["spectrum_id"], ["sample_id", "temp_c"]))
        self.log.finish(commit)

    def compact(self) -> None:
        """Gather all versions into one, for faster reads after many merges."""
        self.log.compact([self.points, self.results])

    def read(self) -> DataFrame:
        return self.results.read().select(*KK_RESULT_COLUMNS)


def start_kk_stream(points: DataFrame, store: KKResultStore, checkpoint: str,
                    available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Re-test every spectrum that receives points; results are upserted by spectrum."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)

    writer = points.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def await_all(queries) -> None:
    for q in queries if isinstance(queries, (list, tuple)) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


__all__ = ["start_file_ingest", "start_point_merge", "KKResultStore", "start_kk_stream",
           "await_all", "KK_RESULT_COLUMNS"]
