"""Streaming jobs end equal to their batch counterparts, across restarts and replays."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from ohmflow.plans.landed import REFERENCE_CELL
from ohmflow.operators.landings import POINT_COLUMNS, current_rows, eis_rows
from ohmflow.operators.summary import SUMMARY_COLUMNS, replicate_stats
from ohmflow.plans import instruments, validation
from ohmflow.sinks.point_store import PointStore
from ohmflow.sinks.versioned import CommitLog, VersionedTable
from ohmflow.sources import tables
from ohmflow.streaming import jobs
from ohmflow.streaming.reference_checks import ReferenceCheckStore


def write_arrivals(df, root, n, order_col, reverse=False):
    """Split ``df`` into ``n`` folders by quantiles of ``order_col``; return folder paths."""
    keyed = df.withColumn("_o", order_col)
    cuts = keyed.approxQuantile("_o", [i / n for i in range(1, n)], 0.0)
    bounds = [None] + cuts + [None]
    folders = []
    for i in range(n):
        part = keyed
        if bounds[i] is not None:
            part = part.filter(F.col("_o") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(F.col("_o") <= bounds[i + 1])
        folders.append(part.drop("_o"))
    if reverse:
        folders.reverse()
    paths = []
    for i, part in enumerate(folders):
        p = os.path.join(root, f"arrival-{i:03d}")
        paths.append(p)
    return folders, paths


def stream_of(spark, root, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .parquet(os.path.join(root, "arrival-*")))


def rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def run_merge_stream(spark, points, tmp_path, reverse):
    src = str(tmp_path / "src")
    parts, paths = write_arrivals(points, src, 3, F.monotonically_increasing_id().cast("double"),
                                  reverse)
    store = PointStore(spark, str(tmp_path / "store"), points.schema, n_buckets=8,
                       keep_summary=True)
    ckpt = str(tmp_path / "ckpt")
    for part, path in zip(parts[:2], paths[:2]):
        part.write.parquet(path)
    jobs.await_all(jobs.start_point_merge(stream_of(spark, src, points.schema), store, ckpt))
    # Stop, let the last arrival land, restart from the same checkpoint.
    parts[2].write.parquet(paths[2])
    jobs.await_all(jobs.start_point_merge(stream_of(spark, src, points.schema), store, ckpt))
    return store


def test_point_merge_stream_equals_batch(spark, odd, tmp_path):
    points = tables.sweep_points(spark, odd)
    store = run_merge_stream(spark, points, tmp_path, reverse=False)
    assert_same_rows(rows(store.points(), POINT_COLUMNS),
                     rows(current_rows(points), POINT_COLUMNS), POINT_COLUMNS)
    assert_same_rows(rows(store.summary_rows(), SUMMARY_COLUMNS),
                     rows(replicate_stats(eis_rows(current_rows(points))), SUMMARY_COLUMNS),
                     SUMMARY_COLUMNS)


def test_late_landings_in_reverse_order(spark, sf0001, tmp_path):
    """Newest landings first: older landings that arrive later change nothing."""
    points = tables.sweep_points(spark, sf0001)
    ordered = points.orderBy(F.col("ingested_at").desc())
    store = run_merge_stream(spark, ordered, tmp_path, reverse=False)
    assert_same_rows(rows(store.summary_rows(), SUMMARY_COLUMNS),
                     rows(replicate_stats(eis_rows(current_rows(points))), SUMMARY_COLUMNS),
                     SUMMARY_COLUMNS)


def test_replayed_batch_changes_nothing(spark, sf0001, tmp_path):
    points = tables.sweep_points(spark, sf0001)
    store = PointStore(spark, str(tmp_path / "store"), points.schema, n_buckets=4,
                       keep_summary=True)
    store.merge(points)
    before = rows(store.summary_rows(), SUMMARY_COLUMNS)
    store.merge(points)
    assert_same_rows(rows(store.summary_rows(), SUMMARY_COLUMNS), before, SUMMARY_COLUMNS)
    assert store.points().count() == current_rows(points).count()


def moved_sweep(points, degrees=20):
    """The newest rows of one sweep, landed again at another temperature."""
    path = points.where("temp_c is not null").agg(F.min("path")).first()[0]
    return (current_rows(points).where(F.col("path") == path).withColumn("temp_c", F.col("temp_c") + degrees)
            .withColumn("ingested_at", F.expr("ingested_at + interval 9999 days")).select(*points.columns))


@pytest.mark.parametrize("after_writing", [False, True])
@pytest.mark.parametrize("part, step", [("by_path", "append"), ("by_group", "append"), ("summary", "append"),
                                        ("log", "finish")])
def test_a_stopped_merge_changes_nothing_and_its_replay_completes_it(
        spark, sf0001, tmp_path, monkeypatch, part, step, after_writing):
    """A sweep that moves to another temperature counts in its new group only."""
    points = tables.sweep_points(spark, sf0001)
    moved = moved_sweep(points)
    store = PointStore(spark, str(tmp_path / "store"), points.schema, n_buckets=4, keep_summary=True)
    store.merge(points)
    before = replicate_stats(eis_rows(current_rows(points)))
    after = replicate_stats(eis_rows(current_rows(points.unionByName(moved))))
    write = getattr(getattr(store, part), step)

    def stop(*args, **kwargs):
        if after_writing:
            write(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(getattr(store, part), step, stop)
        with pytest.raises(InterruptedError):
            store.merge(moved)
    counts = part == "log" and after_writing
    assert_same_rows(rows(store.summary_rows(), SUMMARY_COLUMNS),
                     rows(after if counts else before, SUMMARY_COLUMNS), SUMMARY_COLUMNS)
    store.merge(moved)
    assert_same_rows(rows(store.summary_rows(), SUMMARY_COLUMNS), rows(after, SUMMARY_COLUMNS), SUMMARY_COLUMNS)


def test_a_merge_writes_only_groups_of_its_paths_and_compaction_keeps_the_rows(spark, sf0001, tmp_path):
    points = tables.sweep_points(spark, sf0001)
    moved = moved_sweep(points)
    store = PointStore(spark, str(tmp_path / "store"), points.schema, n_buckets=4, keep_summary=True)
    store.merge(points)
    store.merge(moved)
    commits = store.log.commits()
    here = moved.select("sample_id", "temp_c").first()
    written = store.summary.versions(commits[-1:]).select("sample_id", "temp_c").distinct().collect()
    assert {tuple(r) for r in written} == {(here[0], here[1]), (here[0], here[1] - 20)}
    summary, current = rows(store.summary_rows(), SUMMARY_COLUMNS), rows(store.points(), POINT_COLUMNS)
    store.compact()
    assert len(store.log.commits()) == 1
    assert_same_rows(rows(store.summary_rows(), SUMMARY_COLUMNS), summary, SUMMARY_COLUMNS)
    assert_same_rows(rows(store.points(), POINT_COLUMNS), current, POINT_COLUMNS)
    store.merge(moved_sweep(points, 0))
    assert_same_rows(rows(store.summary_rows(), SUMMARY_COLUMNS),
                     rows(replicate_stats(eis_rows(store.points())), SUMMARY_COLUMNS), SUMMARY_COLUMNS)


def test_kk_stream_equals_batch(spark, sf0001, tmp_path):
    spectra = tables.rect_spectra(spark, sf0001)
    src = str(tmp_path / "src")
    parts, paths = write_arrivals(spectra, src, 3, F.monotonically_increasing_id().cast("double"))
    for part, path in zip(parts, paths):
        part.write.parquet(path)
    store = jobs.KKResultStore(spark, str(tmp_path / "store"), spectra.schema, n_buckets=4)
    jobs.await_all(jobs.start_kk_stream(stream_of(spark, src, spectra.schema), store,
                                        str(tmp_path / "ckpt")))
    cols = jobs.KK_RESULT_COLUMNS
    assert_same_rows(rows(store.read(), cols),
                     rows(validation.kk_fixed_order(spark, sf0001), cols), cols, rel=1e-7)


def test_file_ingest_stream_equals_batch(spark, sf0001, tmp_path):
    files = tables.instrument_files(spark, sf0001)
    src = str(tmp_path / "src")
    parts, paths = write_arrivals(files, src, 2,
                                  F.unix_micros(F.col("modification_time").cast("timestamp"))
                                  .cast("double"))
    parts[0].write.parquet(paths[0])
    out = tmp_path / "out"
    args = (tables.samples(spark, sf0001), str(out / "points"), str(out / "status"),
            str(out / "ckpt"))
    jobs.await_all(jobs.start_file_ingest(stream_of(spark, src, files.schema), *args))
    parts[1].write.parquet(paths[1])
    jobs.await_all(jobs.start_file_ingest(stream_of(spark, src, files.schema), *args))
    cols = instruments.NESTED_POINT_COLUMNS
    got = spark.read.parquet(str(out / "points"))
    want, report = instruments.parse_nested(files, tables.samples(spark, sf0001))
    assert_same_rows(rows(got, cols), rows(want, cols), cols)
    status = spark.read.parquet(str(out / "status"))
    assert status.count() == files.count()


def test_groups_are_replaced_emptied_and_kept_in_their_buckets(spark, tmp_path):
    schema = spark.createDataFrame([], "path string, v int").schema
    where = str(tmp_path / "t")
    assert CommitLog(spark, where).n_buckets == int(spark.conf.get("spark.sql.shuffle.partitions"))
    log = CommitLog(spark, where, 5)
    table = VersionedTable(log, str(tmp_path / "t" / "rows"), schema, ["path"], ["path"])
    assert table.read().count() == 0
    first, second = [("a", 1), ("a", 2), ("b", 3), (None, 4)], [(None, 5)]
    for content, replaced in [(first, None), (second, [("b", 0)])]:
        commit = log.following(log.commits())
        table.append(commit, spark.createDataFrame(content, schema),
                     None if replaced is None else spark.createDataFrame(replaced, schema))
        log.finish(commit)
    assert sorted((r["v"], r["path"]) for r in table.read().collect()) == [(1, "a"), (2, "a"), (5, None)]
    assert CommitLog(spark, where).n_buckets == 5
    with pytest.raises(ValueError):
        CommitLog(spark, where, 6)


def steps_in_plain_python(points):
    values, starts = defaultdict(lambda: defaultdict(list)), {}
    for r in points:
        known = [r["freq_hz"], r["z_mod"]]
        if r["sample_id"] == REFERENCE_CELL and None not in [r["instrument_id"], r["temp_c"], *known] and min(known) > 0:
            key = (r["instrument_id"], r["temp_c"], r["sweep_id"])
            values[key][r["freq_hz"]].append(r["z_mod"])
            starts[key] = min(starts.get(key, r["measured_at"]), r["measured_at"])
    out, last = [], {}
    for key in sorted(starts, key=lambda k: (starts[k], k[2])):
        before = last.get(key[:2])
        mean = lambda k, f: sum(values[k][f]) / len(values[k][f])
        logs = [math.log(mean(key, f) / mean(before, f)) for f in values[key] if before and f in values[before]]
        out.append((key[2], key[0], key[1], starts[key], before and before[2], len(logs),
                    100 * (math.exp(sum(logs) / len(logs)) - 1) if logs else None))
        last[key[:2]] = key
    return out


def test_reference_checks_do_not_depend_on_the_order_of_arrival(spark, odd, tmp_path):
    """Points of one sweep arrive in several batches, later sweeps before earlier ones."""
    points = tables.series_points(spark, odd)
    expected = steps_in_plain_python(points.collect())
    store = ReferenceCheckStore(spark, str(tmp_path / "store"), points.schema, n_buckets=4)
    part = F.pmod(F.xxhash64("sweep_id", F.col("point_idx") > 3), F.lit(3))
    for i in range(3):
        store.merge(points.where(part == i))
    cols = ["sweep_id", "instrument_id", "temp_c", "started_at", "prev_sweep_id", "n_compared", "step_pct"]
    assert len(expected) > 50
    assert_same_rows(rows(store.read(), cols), expected, cols)
    store.compact()
    store.merge(points.where(part == 1))
    assert_same_rows(rows(store.read(), cols), expected, cols)
