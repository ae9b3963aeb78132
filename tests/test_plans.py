"""Plan shapes that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from postpulse.operators import ingest
from postpulse.plans import lexicon, store, topic, trends, warehouse
from postpulse.plans.topic import TopicInputs
from postpulse.session import materialize


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_is_narrow_and_stays_in_the_jvm(spark, tables_root):
    inputs = TopicInputs(spark, f"{tables_root}/sf0.001")
    plan = _plan(inputs.scored())
    assert "hashpartitioning" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_latest_per_id_without_text_is_a_hash_aggregation(spark, tables_root):
    inputs = TopicInputs(spark, f"{tables_root}/sf0.001")
    plan = _plan(ingest.current_posts(inputs.scored(), ("date", "score")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_id_lookups_reach_the_parquet_scan(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.001"
    get_plan = _plan(store.key_get(spark, tables_dir, "42"))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,42)]" in get_plan
    prefix_plan = _plan(store.key_prefix_scan(spark, tables_dir, "18"))
    assert "StringStartsWith(id,18)" in prefix_plan


def test_filters_on_other_columns_stay_above_version_resolution(spark, tables_root):
    current = store.store_current(spark, f"{tables_root}/sf0.001")
    plan = _plan(current.where(F.col("text") == "old"))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "text" not in scan.split("PushedFilters")[1].split("]")[0]


@pytest.mark.parametrize("job", [warehouse.sign_top_terms, topic.approx_top_terms, store.store_change_feed],
                         ids=lambda f: f.__name__)
def test_tables_are_read_once_and_stay_in_the_jvm(spark, tables_root, job):
    plan = _plan(job(spark, f"{tables_root}/sf0.001"))
    assert plan.count("FileScan") == 1 and "Python" not in plan and "InPandas" not in plan


def test_agreement_shuffles_no_text(spark, tables_root):
    plan = _plan(warehouse.sentiment_agreement(spark, f"{tables_root}/sf0.001"))
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "text" in line]


@pytest.mark.parametrize("job", [topic.redelivery_report, topic.account_sentiment, trends.thread_sentiment], ids=lambda f: f.__name__)
def test_reports_without_texts_shuffle_none(spark, tables_root, job, monkeypatch):
    plans = []
    monkeypatch.setattr(trends, "materialize", lambda df: plans.append(_plan(df)) or materialize(df))
    plans.append(_plan(job(spark, f"{tables_root}/sf0.001")))
    for line in "\n".join(plans).splitlines():
        assert "Exchange" not in line or "text" not in line
    # What an exchange carries is the output of the partial aggregation below it.
    below = [line for plan in plans for line in plan.splitlines() if "partial_" in line]
    assert below and not [line for line in below if re.search(r"\btext#", re.sub(r"sha2\([^)]*\)", "", line))]


def test_scans_read_only_the_needed_columns(spark, tables_root):
    plan = _plan(topic.daily_sentiment_split(spark, f"{tables_root}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan" in line and "post_messages" in line][0]
    assert "key" not in scan.split("[")[1].split("]")[0].split(",")
    assert "timestampType" not in scan


@pytest.mark.parametrize("job", [
    topic.daily_sentiment_split, topic.extreme_posts_daily, topic.keyword_sentiment, topic.lexicon_coverage,
    topic.unapplied_deletes, topic.redelivery_report, store.version_history, store.token_polarity,
    store.cells_decode, warehouse.class_term_counts, warehouse.class_collocations, warehouse.sign_top_terms,
    warehouse.sign_word_clouds, warehouse.label_word_log_odds, lexicon.lexicon_audit,
], ids=lambda f: f.__name__)
def test_no_cross_joins(spark, tables_root, job):
    plan = _plan(job(spark, f"{tables_root}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
