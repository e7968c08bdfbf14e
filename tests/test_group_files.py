"""One CSV file for each spectrum."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ohmflow.sinks import write_group_csv


def files_under(root: str) -> dict[str, list[str]]:
    return {os.path.relpath(at, root): names for at, _, names in os.walk(root) if at != root}


def test_each_group_folder_holds_one_file_and_nothing_else(spark, tmp_path):
    rows = spark.createDataFrame(
        [("a/b=c.dta", 500, 10.0, 1.5, None), ("a/b=c.dta", 500, 20.0, 2.5, -1e-5), ("a/b=c.dta", None, 5.0, 1.0, 0.0),
         (None, 500, 1.0, 1.0, 1.0), ("", 500, 2.0, 2.0, 2.0)], "name string, temp_c int, freq_hz double, z_re double, z_im double")
    root = write_group_csv(rows, str(tmp_path / "csv"), ["name", "temp_c"], [F.col("freq_hz").desc()])
    found = {at: names for at, names in files_under(root).items() if names}
    assert set(found) == {"name=a%2Fb%3Dc.dta/temp_c=500", "name=a%2Fb%3Dc.dta/temp_c=__HIVE_DEFAULT_PARTITION__",
                          "name=__HIVE_DEFAULT_PARTITION__/temp_c=500"}
    assert all(len(names) == 1 for names in found.values())
    texts = {at: open(os.path.join(root, at, names[0])).read() for at, names in found.items()}
    header = "Frequency (Hz),Z' (Ohm),Z'' (Ohm)\n"
    assert texts["name=a%2Fb%3Dc.dta/temp_c=500"] == header + "20.0,2.5,-1.0E-5\n10.0,1.5,\n"
    assert texts["name=__HIVE_DEFAULT_PARTITION__/temp_c=500"] == header + "2.0,2.0,2.0\n1.0,1.0,1.0\n"


def test_a_group_longer_than_a_batch_is_one_file(spark, tmp_path):
    rows = spark.range(25_000).select(F.lit("long").alias("name"), F.col("id").cast("double").alias("freq_hz"), F.lit(1.0).alias("z_re"), F.lit(2.0).alias("z_im"))
    root = write_group_csv(rows, str(tmp_path / "csv"), ["name"], [F.col("freq_hz")])
    (name,) = files_under(root)["name=long"]
    lines = open(os.path.join(root, "name=long", name)).read().splitlines()[1:]
    assert [float(line.split(",")[0]) for line in lines] == list(range(25_000))
