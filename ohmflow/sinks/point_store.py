"""A merged table of current sweep points, with an optional live summary.

Landings are merged batch by batch:

1. The stored rows of the batch's paths are read (only their buckets).
2. Those paths get a new version: the newest landing over old and new rows,
   exact duplicates once. A landing older than the stored one changes nothing,
   a newer one replaces every row of the older, including points it lacks.
3. With ``keep_summary``, a second copy of the points bucketed by
   ``(sample_id, temp_c)`` is updated the same way, and the replicate
   statistics are recomputed for the groups that the batch's paths are in or
   have left. No other group is written.

Nothing counts before the merge's last step, so a stopped merge leaves all
tables as they were, and a repeated one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ohmflow.operators.landings import current_rows, eis_rows
from ohmflow.operators.summary import replicate_stats
from ohmflow.sinks.versioned import CommitLog, VersionedTable, child_path, rows_with_keys

SUMMARY_SCHEMA = StructType.fromJson({
    "type": "struct", "fields": [
        {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
            ("sample_id", "string"), ("temp_c", "integer"), ("freq_hz", "double"),
            ("z_mod_avg", "double"), ("z_mod_min", "double"), ("z_mod_max", "double"),
            ("z_phz_avg", "double"), ("z_phz_min", "double"), ("z_phz_max", "double"),
            ("n_rows", "long")]]})

GROUP = ["sample_id", "temp_c"]


class PointStore:
    """Current sweep points (and optionally their summary) under ``location``."""

    def __init__(self, spark: SparkSession, location: str, point_schema: StructType,
                 n_buckets: int | None = None, keep_summary: bool = False):
        self.keep_summary = keep_summary
        self.schema = StructType([f for f in point_schema.fields if not f.name.startswith("_")])
        self.log = CommitLog(spark, location, n_buckets)
        self.by_path = VersionedTable(self.log, child_path(location, "points"), self.schema, ["path"], ["path"])
        self.by_group = VersionedTable(self.log, child_path(location, "points_by_group"), self.schema,
                                       GROUP, [*GROUP, "path"])
        self.summary = VersionedTable(self.log, child_path(location, "summary"), SUMMARY_SCHEMA, GROUP, GROUP)

    def points(self) -> DataFrame:
        return self.by_path.read()

    def summary_rows(self) -> DataFrame:
        return self.summary.read()

    def compact(self) -> None:
        """Gather all versions into one, for faster reads after many merges."""
        self.log.compact([self.by_path, self.by_group, self.summary] if self.keep_summary else [self.by_path])

    def merge(self, batch: DataFrame) -> None:
        batch = batch.select(*self.schema.fieldNames())
        buckets = self.by_path.buckets_of(batch)
        if not buckets:
            return
        earlier = self.log.commits()
        commit = self.log.following(earlier)
        before = rows_with_keys(self.by_path.read(earlier, buckets), batch.select("path")) if earlier else None
        # The stored rows of the same paths are about as many.
        n_rows = batch.count() * (2 if earlier else 1)
        self.by_path.append(commit, current_rows(before.unionByName(batch) if earlier else batch, n_rows))
        if self.keep_summary:
            self._refresh_groups(earlier, commit, before)
        self.log.finish(commit)

    def _refresh_groups(self, earlier: list[str], commit: str, before: DataFrame | None) -> None:
        self.by_group.append(commit, self.by_path.read([commit]), replaced=before)
        groups = self.by_group.versions([commit]).select(*GROUP).distinct()
        points = self.by_group.read([*earlier, commit], self.by_group.buckets_of(groups) if earlier else None)
        if earlier:
            points = rows_with_keys(points, groups)
        self.summary.append(commit, replicate_stats(eis_rows(points)), replaced=groups)


__all__ = ["PointStore", "SUMMARY_SCHEMA"]
