"""Intermediate tables that a job reads more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postpulse.session import new_work_dir


def write_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    Like a checkpoint it cuts the plan and survives lost executors, but it is
    compressed and later reads take only the columns they need.
    """
    folder = new_work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
