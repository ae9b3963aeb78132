"""Themes of short posts, on made-up posts about known subjects."""

import random

from postpulse.operators.terms import StopList
from postpulse.operators.themes import assign_themes, describe_themes, shared_terms
from postpulse.plans import causes
from postpulse.plans.topic import topic_current_posts

SUBJECTS = ["delivery driver late door parcel cold waited", "waiter table menu rude bill tip", "app login password crash update screen"]


def test_posts_of_one_subject_form_a_theme(spark):
    rng = random.Random(4)
    rows = [(str(i), f"the @user{i} {' '.join(rng.sample(SUBJECTS[i % 3].split(), 4))} https://example.invalid/{i} word{i}", -1.0 - i % 3)
            for i in range(300)] + [("alone", "nobody shares this", -2.0), ("empty", "", -1.0), ("null", None, -1.0)]
    posts = spark.createDataFrame(rows, "id string, text string, score double")
    terms = shared_terms(posts, StopList(spark.createDataFrame([("the",)], "stop string")), 0.001)
    assert {r["term"] for r in terms.select("term").distinct().collect()} == set(" ".join(SUBJECTS).split())
    found = [r for r in describe_themes(posts, terms, assign_themes(terms, 3), 4).collect()]
    assert [(r["n_posts"], r["theme"] is None) for r in found] == [(100, False)] * 3 + [(3, True)]
    for r in found[:3]:
        subject = SUBJECTS[int(-r["mean_score"]) - 1]
        assert set(r["terms"]) <= set(subject.split()) and len(r["terms"]) == 4
        assert r["example"] == rows[int(r["example_id"])][1] and subject == SUBJECTS[int(r["example_id"]) % 3]


def test_every_negative_post_counts_once(spark, tables_root):
    for folder in ("sf0.001", "odd"):
        themes = causes.complaint_themes(spark, f"{tables_root}/{folder}").collect()
        assert sum(r["n_posts"] for r in themes) == topic_current_posts(spark, f"{tables_root}/{folder}").where("score < 0").count()


def test_no_posts_give_no_themes(spark):
    posts = spark.createDataFrame([], "id string, text string, score double")
    terms = shared_terms(posts, StopList(spark.createDataFrame([], "stop string")), 0.001)
    assert describe_themes(posts, terms, assign_themes(terms, 3), 4).count() == 0
