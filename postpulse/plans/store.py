"""Jobs over the keyed post store (``post_versions``) and the cell dump (``post_cells``).

The landed store is an append-only change log; its current rows are
resolved on read (see :mod:`postpulse.operators.store`).  Jobs that change
the store append one batch to a new log folder under the shared work
folder and leave the landed history untouched.  Exports write under the
work folder as well and return exactly what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import store as store_ops
from postpulse.operators.ingest import latest_per_id
from postpulse.operators.keyed_table import KeyedTable, buckets_for
from postpulse.operators.scoring import WordSets, score_posts, token_polarity as token_polarity_op
from postpulse.plans.reference_sql import CURRENT_POSTS_CTE, POLARITY_CTE, STORE_CURRENT_CTE
from postpulse.session import apply_job_settings, ensure_checkpoint_dir, materialize, new_work_dir, work_root
from postpulse.sources import cells as cells_source
from postpulse.sources import csvfiles
from postpulse.sources import lexicon as lexicon_source
from postpulse.sources.tables import VERSIONS_SCHEMA, read_table, row_count, table_path

EXPORT_LIMIT = 1000


def landed_store(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> store_ops.KeyedStore:
    """The landed change log as a store; new batches go to a fresh log folder."""
    apply_job_settings(spark)
    return store_ops.KeyedStore(
        spark, log_dir or new_work_dir(spark, "store_log"), base=[table_path(tables_dir, "post_versions")]
    )


def store_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows of the landed store: ``id, text, date, score``."""
    apply_job_settings(spark)
    return store_ops.current_rows(read_table(spark, tables_dir, "post_versions"))


STORE_CURRENT_SQL = "WITH " + STORE_CURRENT_CTE + "\nSELECT id, text, date, score FROM store_current\n"


# --------------------------------------------------------------------- exports

def export_first_posts(posts: DataFrame, export_dir: str, limit: int = EXPORT_LIMIT) -> DataFrame:
    """Append the first ``limit`` posts by id (binary order) as one CSV file; return them.

    ``orderBy().limit()`` plans as a per-task top-k and a small merge, and
    the chosen rows are checkpointed so that the rows returned are exactly
    the rows written.
    """
    first = posts.orderBy("id", *[c for c in ("row_key",) if c in posts.columns]).limit(limit)
    first = first.select("id", "text", "date", "score").checkpoint(eager=True)
    csvfiles.write_posts_csv(first, export_dir, mode="append", files=1)
    return first


def default_export_dir(spark: SparkSession, name: str) -> str:
    """A stable export folder under the shared work folder; runs append to it."""
    return f"{work_root(spark)}/postpulse/exports/{name}"


def export_store_csv(spark: SparkSession, tables_dir: str, export_dir: str | None = None) -> DataFrame:
    """Append the first 1,000 current posts by id to the export folder as one CSV file."""
    ensure_checkpoint_dir(spark)
    current = store_current(spark, tables_dir)
    return export_first_posts(current, export_dir or default_export_dir(spark, "store_csv"))


EXPORT_STORE_CSV_SQL = "WITH " + STORE_CURRENT_CTE + """
SELECT id, text, date, score FROM store_current ORDER BY id LIMIT 1000
"""


def full_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every current post as CSV files in a new folder, ascending by id within and across files.

    File k holds the k-th range of ids; the write fails if the folder already exists.
    """
    current = store_current(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "full_export")
    csvfiles.write_sorted_posts_csv(materialize(current), out_dir)
    return csvfiles.read_posts_csv(spark, out_dir)


FULL_CSV_EXPORT_SQL = STORE_CURRENT_SQL


def csv_scan(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Read an export folder back into typed posts.

    Without a folder, current posts are exported twice into a new folder
    first, so the result holds every current row exactly twice.
    """
    if folder is None:
        folder = new_work_dir(spark, "csv_scan")
        current = materialize(store_current(spark, tables_dir))
        csvfiles.write_posts_csv(current, folder, mode="append", files=None)
        csvfiles.write_posts_csv(current, folder, mode="append", files=None)
    return csvfiles.read_posts_csv(spark, folder)


CSV_SCAN_SQL = "WITH " + STORE_CURRENT_CTE + """
SELECT id, text, date, score FROM store_current
UNION ALL
SELECT id, text, date, score FROM store_current
"""


def publish_messages(posts: DataFrame) -> DataFrame:
    """Posts as topic messages: ``key`` = id, ``value`` = JSON object without envelope.

    Fields id, text, date and score in that order; null fields and a NaN
    score are left out.
    """
    score = F.when(~F.isnan("score"), F.col("score"))
    value = F.to_json(F.struct("id", "text", "date", score.alias("score")))
    return posts.select(F.col("id").alias("key"), value.alias("value"))


def json_publish(spark: SparkSession, tables_dir: str, sink_dir: str | None = None,
                 kafka_servers: str | None = None, topic: str = "posts_current") -> DataFrame:
    """Publish current posts as JSON messages keyed by post id.

    With ``kafka_servers`` the messages go to that Kafka topic; otherwise
    they are written to a file sink folder.  Returns the published messages.
    """
    messages = publish_messages(store_current(spark, tables_dir))
    if kafka_servers:
        messages.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save()
        return messages
    sink_dir = sink_dir or new_work_dir(spark, "published")
    messages.write.mode("errorifexists").parquet(sink_dir)
    return spark.read.parquet(sink_dir)


def cells_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts as key-value cells: four text cells per post under its id."""
    return cells_source.encode(store_current(spark, tables_dir))


CELLS_ENCODE_SQL = "WITH " + STORE_CURRENT_CTE + """
SELECT * FROM (
  SELECT id AS row_key, 'tweet-data' AS family, 'id' AS qualifier, id AS value FROM store_current
  UNION ALL SELECT id, 'tweet-data', 'text', text FROM store_current
  UNION ALL SELECT id, 'tweet-data', 'date', date FROM store_current
  UNION ALL SELECT id, 'tweet-data', 'score',
     CASE WHEN isnan(score) THEN 'NaN' WHEN score = floor(score) THEN printf('%.1f', score) ELSE CAST(score AS VARCHAR) END
  FROM store_current
) WHERE value IS NOT NULL
"""


# ------------------------------------------------------------------ store jobs

def store_compaction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compact the change log into a snapshot of current rows, partitioned by date.

    The snapshot keeps each row's ``batch_id`` and ``seq``, so current rows
    of snapshot plus later batches equal those of the full history; the
    last (batch_id, seq) included is recorded in ``_last_included``.  The
    folders are named by a copy of the date, as a folder name can't tell an
    empty date from a missing one.
    """
    apply_job_settings(spark)
    versions = read_table(spark, tables_dir, "post_versions")
    snapshot = store_ops.current_versions(versions).where(~F.col("deleted"))
    out_dir = out_dir or new_work_dir(spark, "snapshot")
    (snapshot.hint("rebalance", "date").withColumn("day", F.col("date"))
     .write.mode("errorifexists").partitionBy("day").parquet(out_dir))
    last = versions.agg(F.max(F.struct("batch_id", "seq")).alias("last"))
    last.select("last.batch_id", "last.seq").coalesce(1).write.mode("errorifexists").json(f"{out_dir}/_last_included")
    return spark.read.schema(VERSIONS_SCHEMA).parquet(out_dir).select("id", "text", "date", "score")


STORE_COMPACTION_SQL = STORE_CURRENT_SQL


def version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id: distinct versions, first and last batch, deletes, and whether it is live."""
    apply_job_settings(spark)
    return store_ops.version_history(read_table(spark, tables_dir, "post_versions"))


VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT id, batch_id, seq, deleted FROM post_versions),
last AS (SELECT id, deleted FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, seq DESC) rn FROM v) WHERE rn = 1)
SELECT v.id, COUNT(*) AS n_versions, MIN(batch_id) AS first_batch_id, MAX(batch_id) AS last_batch_id,
       CAST(SUM(CASE WHEN v.deleted THEN 1 ELSE 0 END) AS BIGINT) AS n_deletes,
       NOT ANY_VALUE(last.deleted) AS live
FROM v JOIN last USING (id) GROUP BY v.id
"""


def store_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each batch changed in the store: ``batch_id, id, change, text, date, score``."""
    apply_job_settings(spark)
    return store_ops.change_feed(read_table(spark, tables_dir, "post_versions"))


STORE_CHANGE_FEED_SQL = """
WITH b AS (
  SELECT id, batch_id, text, date, score, deleted FROM (
    SELECT *, row_number() OVER (PARTITION BY id, batch_id ORDER BY seq DESC) AS rn FROM post_versions
  ) WHERE rn = 1
),
p AS (
  SELECT *, lag(text) OVER w AS old_text, lag(date) OVER w AS old_date, lag(score) OVER w AS old_score,
         COALESCE(lag(deleted) OVER w, true) AS was_absent
  FROM b WINDOW w AS (PARTITION BY id ORDER BY batch_id)
)
SELECT batch_id, id, CASE WHEN deleted THEN 'delete' WHEN was_absent THEN 'insert' ELSE 'update' END AS change,
       CASE WHEN NOT deleted THEN text END AS text, CASE WHEN NOT deleted THEN date END AS date,
       CASE WHEN NOT deleted THEN score END AS score
FROM p
WHERE (deleted AND NOT was_absent) OR (NOT deleted AND (was_absent OR text IS DISTINCT FROM old_text OR date IS DISTINCT FROM old_date
                                                 OR score IS DISTINCT FROM old_score))
"""


def _words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lexicon_source.polarity_words(read_table(spark, tables_dir, "lexicon_lines"))


def token_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-token polarity of every current post: ``id, pos, token, polarity``.

    The per-id sum of polarity is the post's score under the current lists.
    """
    return token_polarity_op(store_current(spark, tables_dir), _words(spark, tables_dir))


TOKEN_POLARITY_SQL = "WITH " + STORE_CURRENT_CTE + "," + POLARITY_CTE + """,
pieces AS (
  SELECT id, CAST(generate_subscripts(string_split(text, ' '), 1) - 1 AS INTEGER) AS pos,
         unnest(string_split(text, ' ')) AS token
  FROM store_current WHERE text IS NOT NULL
)
SELECT p.id, p.pos, p.token, CAST(COALESCE(w.polarity, 0.0) AS DOUBLE) AS polarity
FROM pieces p LEFT JOIN polarity w ON w.word = p.token
"""


def rescore(current: DataFrame, sets: WordSets | DataFrame) -> DataFrame:
    """``id, text, date, stored_score, new_score, changed`` for current rows.

    ``sets`` are the word lists in memory, or the word table (scored by a
    join per id) when the lists are too large.  ``changed`` is false when
    both scores are null or equal numbers; NaN never equals anything.
    """
    stored, new = F.col("stored_score"), F.col("new_score")
    changed = (
        F.when(stored.isNull() & new.isNull(), F.lit(False))
        .when(stored.isNull() | new.isNull() | F.isnan(stored), F.lit(True))
        .otherwise(stored != new)
    )
    renamed = current.withColumnRenamed("score", "stored_score")
    if isinstance(sets, WordSets):
        scored = renamed.withColumn("new_score", sets.score("text"))
    else:
        scored = score_posts(renamed, sets, key="id", out="new_score")
    return scored.withColumn("changed", changed)


def rescore_store(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Rescore every current post with the current word lists; append the rows whose score changed as one batch.

    Only these keep their text in the intermediate result.
    """
    ensure_checkpoint_dir(spark)
    store = landed_store(spark, tables_dir, log_dir)
    words = _words(spark, tables_dir)
    sets = WordSets.from_lines(read_table(spark, tables_dir, "lexicon_lines"))
    changing = [F.when(F.col("changed"), F.col(c)).alias(c) for c in ("text", "date")]
    rescored = rescore(store.current(), sets if sets is not None else words).select(
        "id", *changing, "stored_score", "new_score", "changed").checkpoint(eager=True)
    changed = rescored.where(F.col("changed")).select("id", "text", "date", F.col("new_score").alias("score"))
    store.upsert(changed)
    return rescored.select("id", "stored_score", "new_score", "changed")


RESCORE_STORE_SQL = "WITH " + STORE_CURRENT_CTE + "," + POLARITY_CTE + """,
pieces AS (SELECT id, unnest(string_split(text, ' ')) AS piece FROM store_current WHERE text IS NOT NULL),
sums AS (SELECT p.id, CAST(SUM(COALESCE(w.polarity, 0.0)) AS DOUBLE) AS s FROM pieces p LEFT JOIN polarity w ON w.word = p.piece GROUP BY p.id),
r AS (SELECT c.id, c.score AS stored_score, CASE WHEN c.text IS NULL THEN NULL ELSE COALESCE(s.s, 0.0) END AS new_score
      FROM store_current c LEFT JOIN sums s USING (id))
SELECT id, stored_score, new_score,
       CASE WHEN stored_score IS NULL AND new_score IS NULL THEN false
            WHEN stored_score IS NULL OR new_score IS NULL OR isnan(stored_score) THEN true
            ELSE stored_score <> new_score END AS changed
FROM r
"""


def merge_into_store(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Merge the topic's current posts into the store as one new batch; return current rows.

    A new row replaces the stored row of its id and revives a deleted id.
    Running the same merge again appends an identical batch and leaves the
    current rows unchanged.
    """
    from postpulse.plans.topic import TopicInputs

    store = landed_store(spark, tables_dir, log_dir)
    inputs = TopicInputs(spark, tables_dir)
    scored = inputs.scored()
    new_rows = latest_per_id(scored, ["partition", "offset"], ["text", "date", "score", "seq"])
    store.upsert(new_rows, seq="seq")
    return store.current()


MERGE_INTO_STORE_SQL = "WITH " + CURRENT_POSTS_CTE + "," + STORE_CURRENT_CTE + """
SELECT id, text, date, score FROM current_posts
UNION ALL
SELECT id, text, date, score FROM store_current WHERE id NOT IN (SELECT id FROM current_posts)
"""


# ------------------------------------------------------------------- lookups

def keyed_posts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> KeyedTable:
    """The landed change log as a keyed table in ``folder``, filled when it is first asked for.

    Later lookups in the same folder open one bucket of keys instead of the whole log.
    """
    apply_job_settings(spark)
    posts = KeyedTable(spark, folder or new_work_dir(spark, "keyed_posts"), "text STRING, date STRING, score DOUBLE",
                       order="batch_id BIGINT, seq BIGINT", buckets=buckets_for(row_count(spark, tables_dir, "post_versions")))
    if posts.is_empty():
        posts.write(posts.latest(read_table(spark, tables_dir, "post_versions")
                                 .select("*", F.lit(False).alias("final"), F.lit(0).alias("edit"))))
    return posts


def key_get(spark: SparkSession, tables_dir: str, key: str, folder: str | None = None) -> DataFrame:
    """The current row of one id as ``id, text``, or no row."""
    return keyed_posts(spark, tables_dir, folder).get(key).select("id", "text")


def key_prefix_scan(spark: SparkSession, tables_dir: str, prefix: str, folder: str | None = None) -> DataFrame:
    """Current rows whose id starts with ``prefix`` (exact characters)."""
    return keyed_posts(spark, tables_dir, folder).scan_prefix(prefix)


def key_multi_get(spark: SparkSession, tables_dir: str, keys: DataFrame, folder: str | None = None) -> DataFrame:
    """Current rows for a list of ids (column ``id``; repeats and unknown ids allowed)."""
    return keyed_posts(spark, tables_dir, folder).get_many(keys)


def key_delete(spark: SparkSession, tables_dir: str, keys: DataFrame, log_dir: str | None = None) -> DataFrame:
    """Append delete markers for ``keys`` as one batch; return the current rows afterwards."""
    store = landed_store(spark, tables_dir, log_dir)
    store.delete(keys)
    return store.current()


# --------------------------------------------------------------------- cells

def cells_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed posts rebuilt from the whole cell store: ``row_key, id, text, date, score``."""
    apply_job_settings(spark)
    return cells_source.decode(read_table(spark, tables_dir, "post_cells"))


CELLS_DECODED_CTE = r"""
newest AS (
  SELECT row_key, qualifier, value FROM (
    SELECT row_key, qualifier, value,
           row_number() OVER (PARTITION BY row_key, qualifier ORDER BY version_ts DESC) AS rn
    FROM post_cells WHERE family = 'tweet-data' AND qualifier IN ('id', 'text', 'date', 'score')
  ) WHERE rn = 1
),
newest_text AS (
  SELECT row_key, qualifier,
         COALESCE(TRY(decode(value)),
                  decode(unhex(replace(regexp_replace(regexp_replace(hex(value), '([0-9A-F]{2})', '\1,', 'g'),
                                                      '(C0|C1|F[5-9A-F]),', 'EFBFBD,', 'g'), ',', '')))) AS v
  FROM newest
),
decoded AS (
  SELECT row_key,
         MAX(CASE WHEN qualifier = 'id' THEN v END) AS id,
         MAX(CASE WHEN qualifier = 'text' THEN v END) AS text,
         MAX(CASE WHEN qualifier = 'date' THEN v END) AS date,
         MAX(CASE WHEN qualifier = 'score' THEN v END) AS score_text
  FROM newest_text GROUP BY row_key
),
decoded_posts AS (
  SELECT row_key, id, text, date,
         CASE WHEN regexp_matches(score_text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(score_text AS DOUBLE) END AS score
  FROM decoded WHERE id IS NOT NULL
)"""

CELLS_DECODE_SQL = "WITH " + CELLS_DECODED_CTE + "\nSELECT row_key, id, text, date, score FROM decoded_posts\n"


def export_cells_csv(spark: SparkSession, tables_dir: str, export_dir: str | None = None) -> DataFrame:
    """Decode the whole cell store and append the first 1,000 posts by id (then row key) as one CSV file."""
    ensure_checkpoint_dir(spark)
    decoded = cells_decode(spark, tables_dir)
    return export_first_posts(decoded, export_dir or default_export_dir(spark, "cells_csv"))


EXPORT_CELLS_CSV_SQL = "WITH " + CELLS_DECODED_CTE + """
SELECT id, text, date, score FROM decoded_posts ORDER BY id, row_key LIMIT 1000
"""


def warehouse_rows(decoded: DataFrame) -> DataFrame:
    """Decoded posts as the warehouse's four string columns."""
    from postpulse.functions.text import double_text

    return decoded.select(
        F.col("id").alias("tweet_id"),
        F.col("text").alias("tweet_text"),
        F.col("date").alias("tweet_date"),
        double_text(F.col("score")).alias("tweet_score"),
    )


def warehouse_load(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Load the whole cell store into a managed warehouse table of four string columns.

    Fails if the table already exists.  Returns the table as saved.
    """
    from postpulse.session import unique_name

    table = table or unique_name("default.warehouse_posts_loaded")
    warehouse_rows(cells_decode(spark, tables_dir)).write.mode("errorifexists").saveAsTable(table)
    return spark.table(table)


WAREHOUSE_LOAD_SQL = "WITH " + CELLS_DECODED_CTE + """
SELECT id AS tweet_id, text AS tweet_text, date AS tweet_date,
       CASE WHEN score = floor(score) THEN printf('%.1f', score) ELSE CAST(score AS VARCHAR) END AS tweet_score
FROM decoded_posts
"""


