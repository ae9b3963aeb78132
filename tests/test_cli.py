"""The command-line entry point."""

import tempfile

from postpulse.__main__ import jobs, main


def test_every_job_is_reachable_by_name():
    names = set(jobs())
    for name in ("daily_sentiment_split", "stream_ingest_posts", "cells_decode", "sign_top_terms", "lexicon_audit",
                 "account_sentiment", "merge_into_store", "label_classifier"):
        assert name in names
    # Lookups need a key argument, and helpers that return no DataFrame are not jobs.
    assert "key_get" not in names and "landed_store" not in names


def test_main_writes_the_result(spark, tables_root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/result"
    assert main(["daily_sentiment_split", f"{tables_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
