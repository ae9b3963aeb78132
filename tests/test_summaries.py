"""Stored day summaries against exact counts, and lag records of consumer groups."""

import pytest
from pyspark.sql import functions as F
from postpulse.operators import terms
from postpulse.session import new_work_dir
from postpulse.sources.tables import MESSAGES_SCHEMA
from postpulse.streaming.groups import ConsumerGroup


def test_lag_is_recorded_after_every_batch(spark):
    work = new_work_dir(spark, "group")
    messages = spark.range(40).select(
        F.lit(None).cast("binary").alias("key"), F.lit(None).cast("binary").alias("value"), F.lit("a").alias("topic"),
        (F.col("id") % 2).cast("int").alias("partition"), (F.col("id") * 3).alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))
    assert messages.schema.fieldNames() == [c.split()[0] for c in MESSAGES_SCHEMA.split(", ")]
    seen: list[int] = []
    group = ConsumerGroup(spark, "g", "a, other", f"{work}/topic", work, handle=lambda batch, n: seen.append(batch.count()))
    for first in (0, 20):
        messages.where(f"offset >= {first * 3} AND offset < {first * 3 + 60}").coalesce(1).write.mode("append").parquet(f"{work}/topic")
        group.start().awaitTermination()
    log = {(r.batch, r.partition): (r.n_read, r.n_waiting, r.last_offset) for r in group.log.current().collect()}
    assert log == {(0, 0): (10, 0, 54), (0, 1): (10, 0, 57), (1, 0): (20, 0, 114), (1, 1): (20, 0, 117)} and seen == [20, 20]
    group.process(messages.where("offset >= 60"), 1)  # the last micro-batch again
    assert {(r.n_read, r.n_waiting) for r in group.lag().collect()} == {(20, 0)}
