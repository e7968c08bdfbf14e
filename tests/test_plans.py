"""Physical plans: no shuffle or Python where none is needed, pruned and filtered scans."""

from __future__ import annotations

from ohmflow.operators import landings
from ohmflow.operators.landings import current_rows, eis_rows
from ohmflow.operators.spectra import nyquist_points
from ohmflow.operators.summary import replicate_stats
from ohmflow.sources import instrument as I
from ohmflow.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_instrument_parsing_has_no_shuffle_and_no_python(spark, sf0001):
    files = tables.instrument_files(spark, sf0001)
    plan = plan_of(I.explode_rows(I.locate_sections(files), keep=["path"]))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_replicate_stats_shuffles_twice_with_partial_aggregation(spark, sf0001):
    """One exchange on path (window and de-duplication share it), one on the group key."""
    df = replicate_stats(eis_rows(current_rows(tables.sweep_points(spark, sf0001))))
    explained = formatted(df)
    assert explained.count("hashpartitioning(") == 2
    assert "hashpartitioning(path" in explained
    assert "partial_avg" in explained


def test_scans_are_pruned_and_filtered(spark, sf0001):
    explained = formatted(nyquist_points(tables.rect_spectra(spark, sf0001)))
    assert "PushedFilters: [IsNotNull(z_re), IsNotNull(z_im)]" in explained
    assert "sample_id" not in explained.split("ReadSchema:")[1].split("\n")[0]


def test_solver_input_keeps_its_spread_after_a_window_on_the_key(spark, sf0001):
    """A fixed-width exchange survives before the solvers even when a window hashed the key."""
    from ohmflow.operators.kk import gather_spectra
    from ohmflow.operators.spectra import trim_ends
    trimmed = trim_ends(tables.rect_spectra(spark, sf0001), ["spectrum_id"], 10.0)
    explained = formatted(gather_spectra(trimmed, ["spectrum_id"]))
    assert "REPARTITION_BY_NUM" in explained
    assert explained.count("Exchange (") == 2


def test_partitioned_writes_are_rebalanced(spark, sf0001):
    from ohmflow.plans.common import cluster_for_write
    summary = replicate_stats(eis_rows(current_rows(tables.sweep_points(spark, sf0001))))
    assert "REBALANCE_PARTITIONS_BY_COL" in formatted(cluster_for_write(summary, ["temp_c"]))


def test_landing_duplicates_shuffles_only_on_path(spark, sf0001):
    """Every grouping reuses an exchange on path; none adds one on its own keys."""
    from ohmflow.operators.landings import landing_duplicates
    explained = formatted(landing_duplicates(tables.sweep_points(spark, sf0001)))
    keys = [line.split("hashpartitioning(")[1].split(",")[0]
            for line in explained.split("\n") if "hashpartitioning(" in line]
    assert keys and all(k.startswith("path#") for k in keys)
    assert len(keys) <= 4


def test_more_rows_are_resolved_by_more_tasks(spark, monkeypatch):
    rows = spark.range(400).selectExpr("concat('file', id % 40) as path", "id % 3 as ingested_at", "id div 120 as point_idx")
    expected = sorted(current_rows(rows).collect())
    monkeypatch.setattr(landings, "TASK_ROWS", 10)
    found = current_rows(rows)
    assert found.rdd.getNumPartitions() == 40
    assert sorted(found.collect()) == expected
