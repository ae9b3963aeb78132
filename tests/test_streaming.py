"""Stream results equal batch results however the topic is cut, across a restart and a replay."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from postpulse.plans import streams
from postpulse.plans.topic import TopicInputs, daily_sentiment
from postpulse.sources.tables import MESSAGES_SCHEMA
from postpulse.streaming import ingest as stream_ingest
from postpulse.streaming import views


def _split_topic(tables_dir, parts):
    """Write the landed topic as several files, each holding every parts-th row (so offsets interleave)."""
    table = pq.read_table(f"{tables_dir}/post_messages.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(folder, "all")
    os.makedirs(src)
    files = []
    for k in range(parts):
        path = os.path.join(folder, f"part-{k}.parquet")
        pq.write_table(table.take(list(range(k, table.num_rows, parts))), path)
        files.append(path)
    return folder, src, files


def test_ingest_stream_equals_batch_across_restart_and_replay(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.001"
    inputs = TopicInputs(spark, tables_dir)
    folder, src, files = _split_topic(tables_dir, 4)
    job = stream_ingest.IngestJob(spark, inputs.sets, f"{folder}/posts", f"{folder}/quarantine", f"{folder}/cp")
    # First run sees two files, one per micro-batch, then stops.
    for f in files[:2]:
        os.rename(f, os.path.join(src, os.path.basename(f)))
    job.start(stream_ingest.topic_stream(spark, src, files_per_trigger=1)).awaitTermination()
    job.posts.compact()
    # The rest arrives later; the restarted query resumes from its checkpoint.
    for f in files[2:]:
        os.rename(f, os.path.join(src, os.path.basename(f)))
    job.start(stream_ingest.topic_stream(spark, src, files_per_trigger=1)).awaitTermination()
    got = job.current().toPandas()
    assert_same_rows(got, inputs.current().toPandas())
    # Replaying a micro-batch leaves the table unchanged.
    batch = spark.read.schema(MESSAGES_SCHEMA).parquet(os.path.join(src, "part-1.parquet"))
    job.process(batch, 1)
    assert_same_rows(job.current().toPandas(), got)
    rejected = job.quarantine().count()
    assert rejected == inputs.messages.where(F.col("topic") == "posts_status").count() - inputs.scored().count()


def test_live_daily_split_counts_each_post_once(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.001"
    inputs = TopicInputs(spark, tables_dir)
    folder, src, files = _split_topic(tables_dir, 3)
    for f in files:
        os.rename(f, os.path.join(src, os.path.basename(f)))
    live = views.LiveReports(spark, inputs.sets, {"daily": views.daily_sentiment(), "terms": views.top_terms(inputs.stops())},
                             f"{folder}/live")
    live.start(stream_ingest.topic_stream(spark, src, files_per_trigger=1)).awaitTermination()
    want = daily_sentiment(inputs.current()).toPandas()
    assert_same_rows(live.result("daily").toPandas(), want)
    assert_same_rows(live.result("terms").toPandas(), duck(tables_dir, streams.STREAM_TOP_TERMS_SQL))
    # A micro-batch that comes again changes nothing, whether it got as far as one report, all or the posts.
    batch = spark.read.schema(MESSAGES_SCHEMA).parquet(src)
    live.process(batch, 2)
    half = views.LiveReports(spark, inputs.sets, live.reports, f"{folder}/half")
    add = half.totals["terms"].add
    half.totals["terms"].add = lambda sums, batch_id: 1 / 0
    with pytest.raises(ZeroDivisionError):
        half.process(batch, 0)
    half.totals["terms"].add = add
    half.process(batch, 0)
    for reports in (live, half):
        assert_same_rows(reports.result("daily").toPandas(), want)
        assert_same_rows(reports.result("terms").toPandas(), duck(tables_dir, streams.STREAM_TOP_TERMS_SQL))


@pytest.mark.parametrize("name", ["stream_daily_sentiment", "stream_top_terms", "stream_keyword_daily_volume"])
def test_live_reports_take_edits_back_across_restarts(spark, tables_root, name):
    """The topic arrives in three parts; the job stops after each, and later versions of posts replace earlier ones."""
    tables_dir = f"{tables_root}/sf0.001"
    folder, _, files = _split_topic(tables_dir, 3)
    landed = os.path.join(folder, "tables")
    os.makedirs(f"{landed}/post_messages.parquet")
    for table in ("lexicon_lines", "tracked_keywords"):
        pq.write_table(pq.read_table(f"{tables_dir}/{table}.parquet"), f"{landed}/{table}.parquet")
    for part in files:
        os.rename(part, f"{landed}/post_messages.parquet/{os.path.basename(part)}")
        report = getattr(streams, name)(spark, landed, work_dir=f"{folder}/work")
    assert_same_rows(report.toPandas(), duck(tables_dir, getattr(streams, f"{name.upper()}_SQL")))


def test_strict_ingest_fails_on_first_rejection(spark, tables_root):
    from pyspark.errors import StreamingQueryException

    from postpulse.plans.topic import ingest_quarantine

    try:
        ingest_quarantine(spark, f"{tables_root}/sf0.001", strict=True)
    except StreamingQueryException as e:
        assert "rejected message" in str(e)
    else:
        raise AssertionError("strict ingest accepted a topic with rejected messages")


def test_stream_jobs_on_an_empty_topic_return_empty_tables(spark, tables_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("post_messages", "lexicon_lines", "tracked_keywords"):
        table = pq.read_table(f"{tables_root}/sf0.001/{name}.parquet")
        pq.write_table(table.slice(0, 0) if name == "post_messages" else table, f"{folder}/{name}.parquet")
    for job in (streams.stream_ingest_posts, streams.stream_reject_rate, streams.stream_daily_sentiment,
                streams.stream_cells_ingest):
        assert job(spark, folder).count() == 0


def test_ingest_scores_with_the_word_table_when_lists_are_large(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.001"
    inputs = TopicInputs(spark, tables_dir)
    folder, src, files = _split_topic(tables_dir, 2)
    for f in files:
        os.rename(f, os.path.join(src, os.path.basename(f)))
    # Passing the word table instead of in-memory sets uses the join form.
    job = stream_ingest.IngestJob(spark, inputs.words, f"{folder}/posts", f"{folder}/quarantine", f"{folder}/cp")
    job.start(stream_ingest.topic_stream(spark, src, files_per_trigger=1)).awaitTermination()
    assert_same_rows(job.current().toPandas(), inputs.current().toPandas())


def test_topics_ingest_ignores_batch_cuts_and_list_order(spark, tables_root):
    """The topic read file by file over two runs, with the list turned around, gives the same table."""
    from postpulse.session import new_work_dir
    from postpulse.streaming.ingest import topic_stream
    from postpulse.streaming.topics import TopicsIngestJob

    tables_dir = f"{tables_root}/sf0.001"
    want = sorted(map(str, streams.stream_topics_ingest(spark, tables_dir).collect()))
    inputs = streams.TopicInputs(spark, tables_dir)
    work, landed = new_work_dir(spark, "topics-test"), new_work_dir(spark, "topics-landed")
    messages = spark.read.parquet(f"{tables_dir}/feed_messages.parquet")
    for part in range(2):
        messages.where(f"offset % 2 = {part}").repartition(2).write.mode("append").parquet(landed)
        job = TopicsIngestJob(spark, "feed_noodles, feed_sweets,feed_street", inputs.sets, f"{work}/posts", f"{work}/rejects",
                              f"{work}/checkpoint")
        job.start(topic_stream(spark, landed, files_per_trigger=1)).awaitTermination()
    assert sorted(map(str, job.current().collect())) == want
    rejects = spark.read.parquet(f"{work}/rejects")
    assert {r[0] for r in rejects.select("topic").distinct().collect()} <= set(job.topics) and rejects.count() > 0


def test_tables_of_a_stream_get_more_buckets_with_a_longer_topic(spark, tables_root, monkeypatch):
    from postpulse.operators import keyed_table

    tables_dir = f"{tables_root}/sf0.001"
    n_messages = spark.read.parquet(f"{tables_dir}/post_messages.parquet").count()
    monkeypatch.setattr(keyed_table, "ROWS_PER_BUCKET", n_messages // 10)
    cells, posts = streams.stream_cells_ingest(spark, tables_dir), streams.stream_ingest_posts(spark, tables_dir)
    assert cells.rdd.getNumPartitions() >= 40 and posts.rdd.getNumPartitions() >= 10
    assert_same_rows(cells.toPandas(), duck(tables_dir, streams.STREAM_CELLS_INGEST_SQL))
