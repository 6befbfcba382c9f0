"""Whole texts reach Python in batches of bounded size."""

import pyarrow as pa
from pyspark.sql import functions as F

from summcorpus.llm.batches import small_batches


def test_long_texts_come_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    texts = spark.range(0, 3000, numPartitions=1).select(F.repeat(F.lit("made up "), 1250).alias("text"))
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with small_batches(spark):
        found = texts.mapInArrow(sizes, "rows long, size long").collect()
    assert sum(r["rows"] for r in found) == 3000
    assert max(r["size"] for r in found) < 5_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
