"""How much text reaches Python at once."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ohmflow.llm.text_blocks import with_columns


def test_long_texts_reach_python_in_small_batches(spark):
    session = spark.newSession()
    docs = session.range(0, 8_000, 1, 1).select(F.repeat(F.lit("abcdefghij"), 300).alias("text"))
    sized = with_columns(docs, "text", StructType([StructField("size", LongType())]), lambda data, offsets: {"size": offsets[1:] - offsets[:-1]})

    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    assert docs.mapInArrow(measure, "size long").agg(F.max("size")).first()[0] < 6_000_000
    assert sized.agg(F.sum("size")).first()[0] == 24_000_000
