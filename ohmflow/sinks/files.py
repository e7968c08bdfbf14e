"""Parquet tables and per-group CSV exports."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters that Spark writes as %XX in the names of partition folders, and its name for a missing value.
ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Header of the rectangular spectrum exports, in column order.
RECT_CSV_HEADER = ["Frequency (Hz)", "Z' (Ohm)", "Z'' (Ohm)"]


def write_result_table(df: DataFrame, path: str, partition_by=(), mode: str = "errorifexists"):
    """Write a result table as Parquet, optionally partitioned (e.g. by ``temp_c``)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _mounted_folder(df: DataFrame, path: str) -> str | None:
    """``path`` as a folder that tasks can open themselves; None if it is in another kind of store."""
    default = df.sparkSession.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
    parts = urlsplit(path)
    return parts.path if (parts.scheme or urlsplit(default).scheme) == "file" and "%" not in path else None


def _group_folder(names: list[str], values: list) -> str:
    """The partition folder of a group, named as Spark names it."""
    texts = (NO_VALUE if v in (None, "") else ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", str(v)) for v in values)
    return os.path.join(*(f"{name}={text}" for name, text in zip(names, texts)))


def _starts(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """Rows of a sorted batch that have other keys than the row before, with the first one."""
    new = np.zeros(max(batch.num_rows - 1, 0), bool)
    for name in names:
        after, before = batch.column(name)[1:], batch.column(name)[:-1]
        other = pc.or_(pc.fill_null(pc.not_equal(after, before), False), pc.xor(after.is_null(), before.is_null()))
        new |= other.to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.append(True, new)[:batch.num_rows])


def _write_files(lines: DataFrame, folder: str, names: list[str], header: str) -> None:
    """Write each run of equal keys as a file of its own, with the texts of column ``_line`` in their order."""

    def store(values: list, parts: list[bytes]) -> None:
        at = os.path.join(folder, _group_folder(names, values))
        os.makedirs(at, exist_ok=True)
        # Readers pass over hidden files, and a repeated task puts the same file in place of the first one.
        unfinished = os.path.join(at, f".{uuid.uuid4().hex}")
        with open(unfinished, "wb") as out:
            out.writelines([header.encode(), *parts])
        os.replace(unfinished, os.path.join(at, "part-00000.csv"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, parts, n = None, [], 0
        for batch in batches:
            starts = _starts(batch, names)
            for first, last in zip(starts, [*starts[1:], batch.num_rows]):
                own = [batch.column(name)[int(first)].as_py() for name in names]
                if parts and own != values:
                    store(values, parts)
                    parts, n = [], n + 1
                values = own
                parts.append("".join(batch.column("_line")[int(first):int(last)].to_pylist()).encode())
        if parts:
            store(values, parts)
            n += 1
        yield pa.RecordBatch.from_pydict({"n_files": pa.array([n], pa.int64())})

    os.makedirs(folder)
    lines.mapInArrow(write, "n_files long").agg(F.sum("n_files")).collect()
    open(os.path.join(folder, "_SUCCESS"), "w").close()


def write_group_csv(df: DataFrame, path: str, keys, order, value_cols=("freq_hz", "z_re", "z_im"),
                    header=RECT_CSV_HEADER, mode: str = "errorifexists"):
    """One CSV file per group of ``keys``, rows in ``order``, with a fixed header.

    Each group is hashed to one task, so each group folder holds exactly one
    file; an empty group writes nothing. Groups are small (one spectrum each).
    Sorting within partitions on the group keys first satisfies the writer's
    own ordering, so the row order given by ``order`` survives into the file.

    In a mounted folder tasks write the files themselves: Spark's writer starts
    processes there for every file, to set its permissions, which takes far longer
    than writing a spectrum.
    """
    keys = list(keys)
    # A missing and an empty name share a folder, so they are one group.
    df = df.withColumns({k: F.nullif(F.col(k), F.lit("")) for k in keys if isinstance(df.schema[k].dataType, StringType)})
    named = [F.col(c).alias(h) for c, h in zip(value_cols, header)]
    # An explicit width keeps adaptive execution from folding this small
    # shuffle into one task that would then write every group file alone.
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = df.repartition(width, *keys).sortWithinPartitions(*keys, *order)
    folder = _mounted_folder(df, path) if mode == "errorifexists" else None
    if folder:
        cells = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in value_cols]
        line = F.concat(F.concat_ws(",", *cells), F.lit("\n"))
        _write_files(sorted_rows.select(*keys, line.alias("_line")), folder, keys, ",".join(header) + "\n")
        return path
    out = sorted_rows.select(*keys, *named)
    # Tasks move their own files into place; otherwise the driver moves all of them one by one at the end.
    (out.write.mode(mode).partitionBy(*keys).option("header", True)
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2").csv(path))
    return path


__all__ = ["write_result_table", "write_group_csv", "RECT_CSV_HEADER"]
