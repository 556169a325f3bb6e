"""Tests that Arrow batches sent to Python workers stay small regardless of text length."""

from rankcast.llm.batches import map_slices
from rankcast.session import ARROW_BATCH_BYTES, limit_arrow_batches
from tests.helpers import settings


def test_batch_size_is_bounded_for_long_texts(spark):
    def measure_batch(batch):
        return {"n_rows": [len(batch)], "held": [batch.get_total_buffer_size()]}

    spark.conf.unset(ARROW_BATCH_BYTES)
    df = spark.range(400, numPartitions=1).selectExpr(
        "repeat(md5(string(id)), 3000) AS text"
    )
    n_rows, n_bytes = zip(
        *map_slices(df, measure_batch, "n_rows long, held long").collect(), strict=True
    )
    assert sum(n_rows) == 400 and max(n_bytes) < 8 << 20


def test_preserves_configured_batch_limit(spark):
    with settings(spark, {ARROW_BATCH_BYTES: "1000000"}):
        limit_arrow_batches(spark)
        assert spark.conf.get(ARROW_BATCH_BYTES) == "1000000"
