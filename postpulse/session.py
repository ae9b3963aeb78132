"""Session settings and the shared work folder.

Jobs that write tables, exports or stream checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``: it is shared by all
executors and survives the loss of any one of them.  Each run takes a fresh
sub-folder, so reruns never collide and nothing is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: dates are UTC, ANSI casts stay on (bad input
# is handled with try_ and regex checks instead), and adaptive execution
# may coalesce small shuffles or split skewed ones at run time.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A field that occurs twice does not make a message malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def apply_job_settings(spark: SparkSession) -> SparkSession:
    """Set the session options every job relies on (see ``JOB_SETTINGS``)."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "postpulse") -> SparkSession:
    """A session for local runs and tests; clusters bring their own."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .getOrCreate()
    )
    return apply_job_settings(spark)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write need a folder shared by the cluster"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder path for one run of one job; it does not exist yet."""
    return f"{work_root(spark)}/postpulse/{label}-{uuid.uuid4().hex[:16]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints at the shared work folder when the context has none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/postpulse/checkpoints")


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used for intermediates that a job reads several times (term counts,
    current posts): later branches start from the written result instead of
    recomputing it, and the plan (lineage) is cut, so a lost executor never
    forces a recomputation from the raw input.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ensure_folder(spark: SparkSession, path: str, schema, partition_by: str) -> None:
    """Create a partitioned Parquet folder if it is missing; existing data is left untouched."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(partition_by).parquet(path)


def unique_name(label: str) -> str:
    """A catalog name that no earlier run used."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
