"""Reports with word lists too large to hold in memory equal those with small ones."""

import pytest

from postpulse.plans import streams, topic
from postpulse.session import new_work_dir


@pytest.fixture(scope="module")
def padded_tables(spark, tables_root):
    """The small tables, with 60,000 made-up words added to the lists that no post contains."""
    source, folder = f"{tables_root}/sf0.001", new_work_dir(spark, "padded")
    lines = spark.read.parquet(f"{source}/lexicon_lines.parquet")
    more = spark.range(60_000).selectExpr("'negative' AS list", "CAST(id + 100000 AS INT) AS line_no", "concat('zz-', id) AS line")
    lines.union(more).write.parquet(f"{folder}/lexicon_lines.parquet")
    for name in ("post_messages", "tracked_keywords"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return source, folder


@pytest.mark.parametrize("job", [streams.stream_daily_sentiment, streams.stream_top_terms,
                                 streams.stream_keyword_daily_volume, topic.ingest_quarantine])
def test_same_report(spark, padded_tables, job):
    small, large = (sorted(map(str, job(spark, folder).collect())) for folder in padded_tables)
    assert small == large and small
