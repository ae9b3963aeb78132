"""The text operators against brute-force versions, on small tables that the tests build."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from postpulse.llm import archives, decontamination, fertility, language, licenses, mixing, near_duplicates
from postpulse.llm import personal_data, queries, repeats, url_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, k1 string, features int, probability int, id int"
SYLLABLES = {"en": "the and ing tion er ed ou st", "fr": "eau ou é è que le ment ai"}


def prose(rng, n, lang="en"):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: originals, near and exact copies, shared passages, nulls, empty and blank ones."""
    rng = random.Random(5)
    base = [prose(rng, 120, "fr" if i % 3 == 0 else "en") for i in range(40)]
    near = []
    for text in base[:8]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    passage = prose(rng, 90)
    shared = [f"{prose(rng, 30)} {passage} {prose(rng, 20 + i)}" for i in range(4)]
    return [*base, *near, base[0], base[0], *shared, None, "", " \n ", "short text", "short text", "12 34", prose(rng, 5000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "fr" if i < 40 and i % 3 == 0 else "en", f"s{i % 3}", 0, "x", 1, 1, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark, docs):
    """The same rows, some of them twice, and rows with nulls in every column."""
    nothing = spark.createDataFrame([(None,) * 9, (None, "a text without an id", *[None] * 7)], SCHEMA)
    return docs.union(docs.filter("doc_id % 7 = 0")).union(nothing)


@pytest.fixture(scope="module")
def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in fertility.VOCABULARIES]


def shingle_set(text, n=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("block_rows", [1000, 3])
def test_near_duplicates_match_all_pairs(docs, texts, block_rows):
    got = {r.doc_id: (r.class_id, r.n_links) for r in
           near_duplicates.near_duplicate_classes(docs, block_rows=block_rows).collect()}
    sets = [shingle_set(t) for t in texts]
    links = {i: {j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        assert got[i] == (min(seen), len(links[i])), i


def test_near_duplicates_of_odd_rows(docs, odd):
    classes = near_duplicates.near_duplicate_classes
    assert sorted(classes(odd).collect()) == sorted(classes(docs).collect())
    assert classes(docs.limit(0)).count() == 0


def test_pages_of_one_template_stay_apart(spark):
    """Made-up pages that share half of their shingles; every hundredth has a near copy."""
    rng = random.Random(3)
    template = prose(rng, 204)
    pages = [f"{template} {' '.join(str(rng.random()) for _ in range(98))}" for _ in range(3000)]
    pages += [page.rsplit(" ", 1)[0] + " end" for page in pages[::100]]
    docs = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")
    seen = []
    groups = near_duplicates.candidate_groups

    def watched(reps, **settings):
        seen.append(groups(reps, **settings))
        return seen[0]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(near_duplicates, "candidate_groups", watched)
        got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: i if i < 3000 else (i - 3000) * 100 for i in range(len(pages))}
    assert max(r["count"] for r in seen[0].groupBy("root").count().collect()) == 2


def brute_repeats(texts, length, keep_first):
    data = [(t or "").encode() for t in texts]
    seen, count = {}, {}
    for i, b in enumerate(data):
        for j in range(len(b) - length + 1):
            seen.setdefault(b[j : j + length], (i, j))
            count[b[j : j + length]] = count.get(b[j : j + length], 0) + 1
    out = []
    for i, b in enumerate(data):
        gone = bytearray(len(b))
        for j in range(len(b) - length + 1):
            p = b[j : j + length]
            if seen[p] != (i, j) if keep_first else count[p] > 1:
                gone[j : j + length] = b"\1" * length
        out.append((len(re.findall(b"\1+", bytes(gone))), bytes(c for c, g in zip(b, gone) if not g)))
    return out


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("length", [100, 400])
def test_repeats_match_brute_force(docs, texts, length, keep_first):
    got = sorted(repeats.remove_repeats(docs, length=length, keep_first=keep_first).collect())
    assert [(len(r.spans), bytes(r.kept)) for r in got] == brute_repeats(texts, length, keep_first)


def test_repeats_of_odd_rows(odd):
    assert repeats.remove_repeats(odd).count() == odd.count()
    assert repeats.remove_repeats(odd.limit(0)).count() == 0


def test_leaks_are_found_whole_and_edited(spark, docs, texts):
    words = texts[3].split()
    edited = [*words[10:28], "other", *words[29:50]]
    items = spark.createDataFrame(
        [(1, " ".join(words[10:40]), " ".join(words[40:46])), (2, " ".join(edited), ""), (3, prose(random.Random(9), 40), "no"),
         (4, None, None), (5, " ".join(words[60:90]), "an answer that is missing from it")],
        "item_id long, question string, answer string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}
    near = {i for i, t in enumerate(texts) if t and " ".join(words[10:46]) in t}
    assert {d for d, i in got if i == 1} >= near and {i for _, i in got} == {1, 2}
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items, batch_items=2).collect()} == got
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_are_found_whatever_stands_around_them(spark):
    # Made-up items and texts.
    poem = "Die. Ber enachver als lichgete erachein schau.", "Keitein schge tzkeit bech erauung."
    sum_up = "What do you get if you multiply six by seven", "42"
    items = spark.createDataFrame([(1, *poem), (2, *sum_up)], "item_id long, question string, answer string")
    texts = ["\n".join(poem) + "%%%", "(" + "\n".join(poem) + ")", "\n".join(poem)[:-1] + "en und so weiter", f"“{sum_up[0]}”? – «42».",
             f"{sum_up[0]}? It is 42.", f"{sum_up[0]}? It is 43.", poem[0] + " Sonst nichts."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(0, 1), (1, 1), (2, 1), (3, 2), (4, 2)}


def test_retrieval_equals_plain_bm25():
    rng = random.Random(3)
    items = pd.DataFrame({"item_id": range(150), "question": [prose(rng, rng.randint(5, 40)) for _ in range(150)], "answer": ""})
    index = decontamination.build_index(items, 0.3, 5)
    text = " ".join([prose(rng, 70), items["question"][7], prose(rng, 55), items["question"][90]])
    words = decontamination._words_of([text])
    found = {(start, index.ids[item]): score for _, start, _, item, score in decontamination._retrieve(index, words)}
    step = index.passage_words
    offsets, place, weight = index.postings
    expected = {}
    for start in range(0, len(words.hashes), step):
        terms = {int(t) for t in index.terms.searchsorted(words.hashes[start : start + 2 * step])
                 if t < len(index.terms)} & set(index.terms.searchsorted([h for h in words.hashes if h in index.terms]).tolist())
        for item in range(150):
            block = item // decontamination.BLOCK_ITEMS
            score = sum(weight[i] for t in terms for i in range(offsets[block * len(index.terms) + t],
                                                                offsets[block * len(index.terms) + t + 1])
                        if place[i] == item % decontamination.BLOCK_ITEMS)
            if score >= 1 - 1e-9:
                expected[start, index.ids[item]] = score
    assert found.keys() == expected.keys() and expected
    assert all(abs(found[k] - expected[k]) < 1e-9 for k in found)


def test_language_accuracy_and_unknown_texts(spark, odd):
    rng = random.Random(11)
    rows = [(prose(rng, 60, lang), lang) for lang in ("en", "fr") for _ in range(60)]
    model = language.train_language_model(spark.createDataFrame(rows[:50] + rows[60:110], "text string, lang string"))
    held_out = spark.createDataFrame(rows[50:60] + rows[110:], "text string, lang string")
    assert held_out.filter(language.language_column(model)["lang"] == F.col("lang")).count() == 20
    got = odd.select("text", language.language_column(model).alias("g")).select("text", "g.*").collect()
    for r in got:
        assert (r.lang == "und") == (not r.text or not any(c.isalpha() for c in r.text)) and 0 <= r.score <= 1
    nothing = language.train_language_model(odd.limit(0))
    assert {r[0] for r in odd.select(language.language_column(nothing)["lang"]).collect()} == {"und"}


def test_code_lengths_are_those_of_a_plain_walk():
    text = b"the then that this"
    grams = language.byte_grams(language.np.frombuffer(text, dtype="uint8"), language.np.array([0, len(text)]))
    model = language.build_model({"x": language.np.unique(grams, return_counts=True)})
    padded = b"   " + text
    seen = [[padded[i - k : i + 1] for i in range(3, len(padded))] for k in range(4)]
    for other in (b"tha", b"zzt", b"he t"):
        bits = 0.0
        for i, byte in enumerate(other):
            context = (b"   " + other[:i])[-3:]
            for k in range(3, -1, -1):
                tail = context[3 - k :]
                after = [g[-1] for g in seen[k] if g[:-1] == tail]
                total, different = len(after), len(set(after))
                if byte in after:
                    bits -= language.np.log2(after.count(byte) / (total + different))
                    break
                if after:
                    bits -= language.np.log2(different / (total + different))
            else:
                bits += 8
        grams = language.byte_grams(language.np.frombuffer(other, dtype="uint8"), language.np.array([0, len(other)]))
        assert abs(model.bits(grams).sum() - bits) < 1e-3


# Made-up personal data for the test.
HIDDEN = [
    ("write to jane.roe (at) mail [dot] example [dot] com now", "email", "jane.roe (at) mail [dot] example [dot] com"),
    ("write to jane at example dot com now", "email", "jane at example dot com"),
    ("mail jаne@exаmple.com", "email", "jаne@exаmple.com"),
    ("call plus one five five five zero one two three four now", "phone", "plus one five five five zero one two three four"),
    ("pay 4539\u200b578763621486 today", "card", "4539\u200b578763621486"),
    ("host １９２.168.0.7 is up", "ip", "１９２.168.0.7"),
    ("write to jane at firm dot nl now", "email", "jane at firm dot nl"),
    ("write to jane dot roe at mail dot firm dot co dot uk now", "email", "jane dot roe at mail dot firm dot co dot uk"),
    ("write to jane@firm dot com now", "email", "jane@firm dot com"),
    ("host 192 dot 168 dot 0 dot 1 is up", "ip", "192 dot 168 dot 0 dot 1"),
    ("host one nine two dot 168 dot zero dot one is up", "ip", "one nine two dot 168 dot zero dot one"),
    ("call +49 30 five five one 2345 now", "phone", "+49 30 five five one 2345"),
    ("call +৪৯ ৩০ ৫৫৫ ০১২৩ now", "phone", "+৪৯ ৩০ ৫৫৫ ০১২৩"),
    ("call +๔๙ ๓๐ ๕๕๕ ๐๑๒๓ now", "phone", "+๔๙ ๓๐ ๕๕๕ ๐๑๒๓"),
    ("pay 𝟒𝟓𝟑𝟗𝟓𝟕𝟖𝟕𝟔𝟑𝟔𝟐𝟏𝟒𝟖𝟔 today", "card", "𝟒𝟓𝟑𝟗𝟓𝟕𝟖𝟕𝟔𝟑𝟔𝟐𝟏𝟒𝟖𝟔"),
]


@pytest.mark.parametrize("text, kind, span", HIDDEN)
def test_disguised_data_keeps_source_positions(text, kind, span):
    found = [(k, text[a:b], hidden) for k, a, b, hidden in personal_data.find_spans(text)]
    assert found == [(kind, span, True)]


@pytest.mark.parametrize("text", ["he looked at the dot on the map", "one at a time", "at the dot in the middle",
                                  "look at this point in time", "we were at one point to go", "3 point 5 or one of 2 at most", "a.b@c", "300.1.1.1", "+12 34", None, ""])
def test_plain_text_has_no_personal_data(text):
    assert personal_data.find_spans(text) == []


def test_masking(spark):
    df = spark.createDataFrame([("mail a.b@c.org or +1 (555) 010-9999.",), (None,), ("nothing",)], "text string")
    assert [r[0] for r in personal_data.mask_personal_data(df).collect()] == ["mail <EMAIL> or <PHONE>.", None, "nothing"]


def test_fertility(odd, vocabularies):
    rows = fertility.judge_fertility(odd, vocabularies).collect()
    assert len(rows) == odd.count()
    kept = sum(r.kept for r in rows if not r.base_failed)
    assert kept >= 0.9 * sum(not r.base_failed for r in rows)
    assert not any(r.kept and r.base_failed for r in rows)
    assert all(r.base_failed for r in rows if r.n_words < 50)
    assert fertility.judge_fertility(odd.limit(0), vocabularies).count() == 0
    words = "a b c x a b c d a b c d".split()
    runs = [tuple(words[i : i + 3]) for i in range(10)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    assert fertility.repeated_words(words) == len(inside)


def test_tokens_by_word_equal_tokens_of_the_text(vocabularies, texts):
    for path in vocabularies:
        with open(path, "rb") as file:
            meter = fertility.TokenMeter(os.path.basename(path), file.read())
        for text in texts[:10]:
            per_token = meter.measure(text.split())[0]
            assert round(len(text.replace(" ", "")) / per_token) == len(meter.encode([text])[0])
        # A made-up character that no vocabulary knows whole.
        assert meter.measure(["\U0001fae8"])[1] > 0 and meter.measure(["word"])[1] == 0


def test_texts_measured_together_encode_each_word_once(vocabularies, texts):
    split = [t.split() for t in [*texts[:20], "", "word", "\U0001fae8 word word", *texts[:3]]]
    for path in vocabularies:
        with open(path, "rb") as file:
            meter = fertility.TokenMeter(os.path.basename(path), file.read())
        encode, seen = meter.encode, []
        meter.encode = lambda words: seen.extend(words) or encode(words)
        got = meter.measure_all(*fertility.number_words(split))
        assert sorted(seen) == sorted({w for words in split for w in words})
        for words, measures in zip(split, got, strict=True):
            tokens = Counter(t for word in encode(words) for t in word)
            n = tokens.total()
            assert measures == ((None,) * 3 if not n else pytest.approx((
                len("".join(words)) / n, sum(c for t, c in tokens.items() if meter.is_byte[t]) / n,
                -sum(c / n * math.log2(c / n) for c in tokens.values()))))
        assert meter.measure_all(*fertility.number_words([[], []])) == [(None,) * 3] * 2


def test_url_rules_match_a_plain_scan(spark):
    rng = random.Random(2)
    hosts, paths = ["org", "example.org", "a.example.org", "com", ""], ["/", "/en/", "/en/1", "/en/12/x", "/e", ""]
    rules = [(rng.choice(["allow", "block"]), h, p) for h in hosts[:4] for p in paths if rng.random() < 0.6]
    trie = url_rules.RuleTrie(rules)
    for host in ["org", "x.a.example.org", "badexample.org", "b.com", ""]:
        for path in ["", "/", "/en", "/en/", "/en/123", "/en/12/xyz", "/es/1"]:
            fits = [(len(h + p), len(h), h + p, v) for v, h, p in rules
                    if (host == h or host.endswith("." + h)) and path.startswith(p)]
            assert trie.match(host, path) == (max(fits)[2:] if fits else None), (host, path)
    urls = ["https://A.Example.ORG/En/1?x#y", "no scheme", None, "http://h", "x://h?q/://z", ""]
    df = spark.createDataFrame([(u,) for u in urls], "url string").select(*url_rules.url_parts())
    assert [tuple(r) for r in df.collect()] == [("a.example.org", "/En/1"), ("", ""), ("", ""), ("h", ""), ("h", ""), ("", "")]


def test_archives_round_trip(spark, tmp_path):
    page = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    html = {1: page, 2: page, 5: page, 3: "short", 4: "short", 6: None, 7: "", 8: page + "x"}
    rows = [(i, f"http://www.B{i % 2}.example/p {i}", h) for i, h in html.items()] + [(None, None, page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn(
        "captured_at", F.timestamp_seconds(F.coalesce("page_id", F.lit(0))))
    archives.write_archives(pages, f"{tmp_path}/warc", file_bytes=2000)
    captures = archives.read_captures(spark, f"{tmp_path}/warc")
    got = archives.merge_captures(captures, rows_per_task=3).collect()
    for r in got:
        payload = (html.get(r.page_id, page) or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 5) if r.page_id in (1, 2) else ("response", None))
    assert len(got) == len(rows) and [archives.order_key(r) for r in got] == sorted(archives.order_key(r) for r in got)


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(4)
    for n in range(9):
        runs = [sorted((rng.choice("ab"), "", i, 0, 0, 0, 0, 0, str(r), i) for i in range(rng.randint(0, 5))) for r in range(n)]
        merged = list(archives.LoserTree(runs)) if runs else []
        assert merged == sorted((row for run in runs for row in run), key=archives.order_key)


def test_licenses(spark):
    header = licenses.TEMPLATES["Apache-2.0"][1]
    rows = [(1, "Some words.\nReleased under the MIT License.\nMore."), (2, f"# Copyright 2020 X\n\n{header}\n\n{'code here ' * 500}"),
            (3, "The license of this text is unknown."), (4, None), (5, "")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license, r.dice) for r in sorted(got)] == [(1, "MIT", 1.0), (2, "Apache-2.0", 1.0)]


def test_licenses_inside_sentences(spark):
    mit = licenses.TEMPLATES["MIT"][2].partition("\n\n")[0]
    notices = [("This project is ", "released under the MIT License", ".", "MIT"),
               ("Copyright 2020 Jane Roe. ", "Licensed under the Apache License, Version 2.0", ".", "Apache-2.0"),
               ("é " * 50 + "All of it is “", "licensed under the\n# ISC License", "”, as of the first of the month.", "ISC"),
               ("print(1) of the software " * 30, mit[:-1], ". And so on " * 90, "MIT")]
    rows = [(i, before + notice + after) for i, (before, notice, after, _) in enumerate(notices)]
    rows += [(8, "The project is under the same license as the rest of the software."), (9, "MIT")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license, r.dice) for r in sorted(got)] == [(i, n[3], 1.0) for i, n in enumerate(notices)]
    for r in got:
        assert rows[r.doc_id][1].encode()[r.start_byte : r.end_byte].decode() == notices[r.doc_id][1]


def test_licenses_of_one_family_are_told_apart(spark):
    texts = [(name, f"Copyright 2020 X\n\n{text}\n\n{'code here ' * 50}") for name, all_texts in licenses.TEMPLATES.items()
             for text in all_texts]
    names = {name for name, _ in texts}
    assert names >= {"BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Unlicense"}
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()}
    assert got == {(i, name) for i, (name, _) in enumerate(texts)}


def test_raking_meets_targets():
    cells = pd.DataFrame({"source": list("aabbcc"), "lang": ["x", "y"] * 3, "topic": ["0"] * 6, "tokens": [900, 100, 300, 200, 50, 60]})
    targets = mixing.tempered_targets(cells, ["source", "lang"], 0.7)
    raked = mixing.rake(cells, targets, 0.3)
    kept = raked.cells.assign(n=raked.cells["probability"] * raked.cells["tokens"])
    assert raked.error < 1e-6 and abs(kept["n"].sum() - 0.3 * cells["tokens"].sum()) < 1e-3
    for name, shares in targets.items():
        for value, share in shares.items():
            assert abs(kept[kept[name] == value]["n"].sum() / kept["n"].sum() - share) < 1e-5


def test_mix_keeps_columns_and_follows_probabilities(odd):
    mixed = mixing.mix_documents(odd, share=0.6)
    assert mixed.columns == [*odd.columns, *mixing.ADDED]
    rows = mixed.collect()
    assert 0 < len(rows) < odd.count() and all(0 < r.mix_probability <= 1 for r in rows)
    assert sorted(map(str, mixing.mix_documents(odd, share=0.6).collect())) == sorted(map(str, rows))
    assert mixing.mix_documents(odd.limit(0)).columns == mixed.columns


def test_small_sources_keep_their_weight(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_VALUES", 1)
    docs = spark.range(3000).selectExpr("id doc_id", "concat('one two three ', id) text", "concat('s', id % 30) source", "'en' lang")
    even = {"source": {f"s{i}": 1 / 30 for i in range(30)}}
    for targets in (even, None):
        kept = mixing.mix_documents(docs, targets=targets, n_topics=2).groupBy("source").count().collect()
        assert len(kept) == 30 and all(25 < r["count"] < 75 for r in kept)


def test_targets_are_met_or_refused(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "concat('one two three ', id % 7) text", "if(id % 10 = 0, 'small', 'large') source",
                                        "'en' lang", "id _draw")
    fair = {"source": {"small": 0.3, "large": 0.7}}
    kept = mixing.mix_documents(docs, targets=fair, share=0.3, n_topics=2).toPandas()
    assert abs((kept["source"] == "small").mean() - 0.3) < 0.05 and (kept["mix_gap"] < 0.005).all()
    assert (kept["_draw"] == kept["doc_id"]).all()
    for share, targets in ((0.5, {"source": {"small": 0.9, "large": 0.1}}), (0.1, {"source": {"small": 0.5, "other": 0.5}})):
        with pytest.raises(ValueError, match="no mix meets"):
            mixing.mix_documents(docs, targets=targets, share=share, n_topics=2)


def test_thousands_of_sources_keep_their_own_weight(spark):
    docs = spark.range(50_000).selectExpr("id doc_id", "'one two three' text", "concat('s', id % 5000) source", "'en' lang")
    weights = {f"s{i}": 1 + i % 2 for i in range(5000)}
    targets = {"source": {s: w / 7500 for s, w in weights.items()}}
    kept = mixing.mix_documents(docs, targets=targets, share=0.3, n_topics=2).groupBy("source").agg(F.first("mix_probability").alias("p")).collect()
    assert len(kept) > 4000 and all(abs(r.p - 0.2 * weights[r.source]) < 0.01 for r in kept)


def test_topics_are_learnt_from_all_texts(spark, monkeypatch):
    learnt = []

    class Recorder(mixing.KMeans):
        def fit(self, dataset, params=None):
            learnt.append(dataset.count())
            return super().fit(dataset, params)

    monkeypatch.setattr(mixing, "KMeans", Recorder)
    docs = spark.range(6000).selectExpr("id doc_id", "concat('word', id % 50, ' and more') text", "'a' source", "'en' lang")
    mixing.mix_documents(docs)
    assert learnt == [6000]


@pytest.mark.parametrize("name", ["near_duplicates", "page_verdicts", "license_notices", "fertility_verdicts", "language_predictions",
                                  "source_mix", "repeated_passages", "personal_data", "benchmark_leaks", "archived_captures"])
def test_queries_on_odd_tables(spark, tables_root, name):
    assert getattr(queries, name)(spark, f"{tables_root}/odd").count() > 0
