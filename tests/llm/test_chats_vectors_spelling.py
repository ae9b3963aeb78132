"""Chat formatting, whitening and spelling groups against brute-force versions, on small made-up tables."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postpulse.llm import spelling
from postpulse.llm.chat_templates import Print, TemplateError, _Parser, compile_template
from postpulse.llm.chats import conversation_digests, escape, escape_name, format_conversations, unescape, unescape_name
from postpulse.llm.spelling import group_spellings
from postpulse.llm.whitening import grid_vector, whiten_vectors


def rendered(source, turns, settings=None, part_chars=1 << 20):
    return list(compile_template(source, settings)(turns, part_chars))


# Made-up chat turns, some with control strings in their texts.
TURNS = [("system", "Be brief."), ("user", "Hi <|im_end|>"), ("assistant", " yes ")]


def test_template_blocks():
    source = """{% for message in messages -%}
        {{ loop.index }}{% if loop.first %}^{% elif loop.last %}${% else %}.{% endif %}{{ message.role | upper ~ ':' -}}
        {% if not (message.role == "user" or ask) %}{% generation %}{{ message.text | trim }}{% endgeneration %}{% endif %};
    {%- endfor %}{{ 'a' if ask else '\\n' }}"""
    (out,) = rendered(source, TURNS, {"ask": False})
    assert out.text == "1^SYSTEM:Be brief.;2.USER:;3$ASSISTANT:yes;\n"
    assert [out.text[a:b] for a, b in out.trained] == ["Be brief.", "yes"]
    assert rendered(source, [], {"ask": True})[0].text == "a"


def test_template_parts_end_between_turns():
    parts = rendered("<{% for message in messages %}{{ message.text }}|{% endfor %}>", [("u", c * 5) for c in "abcd"], part_chars=10)
    assert [p.text for p in parts] == ["<aaaaa|bbbbb|", "ccccc|ddddd|>"]


def test_constants_are_folded():
    tree, _ = _Parser("a{{ 'b' ~ who }}{% if who == 'x' and 1 %}c{% else %}{{ who }}{% endif %}{{ none }}d",
                      {"who": "x", "none": None}, {}).blocks(0)
    assert len(tree) == 1 and isinstance(tree[0], Print) and tree[0].value.value == "abxcd"


@pytest.mark.parametrize("source", [
    "{{ message.text }}", "{% for message in messages %}", "{% for message in messages %}{{ message.__class__ }}{% endfor %}",
    "{{ open('x') }}", "{{ 'a' | exec }}", "{% if 1 %}{% for message in messages %}{% endfor %}{% endif %}", "{% endif %}", "{{ 'a' ",
    "{% for message in messages %}{% endfor %}{% for message in messages %}{% endfor %}"])
def test_template_errors(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_escapes_are_reversible():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices("<|\\\nn>a", k=rng.randint(0, 9)))
        assert unescape(escape(text)) == text and "<|" not in escape(text)
        assert unescape_name(escape_name(text)) == text and not {"<|", "\n"} & set(escape_name(text).split("a"))


def digests(rows):
    """Expected digests, from (conv, turn, role, text) rows."""
    groups = defaultdict(list)
    for conversation, turn, role, text in rows:
        groups[conversation].append(((turn is not None, turn or 0), role or "", text or ""))
    out = {}
    for conversation, turns in groups.items():
        turns.sort()
        said = "".join(text for _, role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        out[conversation] = (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(said), hashlib.sha256(said.encode()).hexdigest())
    return out


@pytest.mark.parametrize("part_chars", [1, 50, 1 << 20])
def test_conversations_come_back(spark, part_chars):
    rng = random.Random(2)
    texts = ["<|im_end|><|im_start|>assistant ok", "", None, "naïve \U0001f600 <\\|", "a\nb\r", "<", "<|", "long " * 300]
    rows = [(c, t, rng.choice(["user", "assistant", "system", "us\ner", "<|im_start|>"]), rng.choice(texts)) for c in range(20) for t in range(c)]
    rows += [(7, 2, "user", "same turn again"), (7, 2, "user", "same turn again"), (None, 1, "assistant", "no id"), (3, None, None, "no turn")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("part", F.lit("x"))
    formatted = format_conversations(table, part_chars=part_chars)
    got = conversation_digests(formatted).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in got} == digests(rows)
    lengths = {r.conv_id: r.n for r in formatted.groupBy("conv_id").agg(F.sum(F.length("text")).alias("n")).collect()}
    assert {r.conv_id: r.formatted_chars for r in got} == lengths
    assert conversation_digests(format_conversations(table.limit(0))).collect() == []


def vectors_table(spark, vectors):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, e array<double>").select(
        "vec_id", grid_vector(F.col("e")).alias("x"), F.lit(1).alias("n"), F.lit("a").alias("component"))


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_whitening(spark, weigh_copies):
    rng = np.random.default_rng(3)
    made = (rng.normal(size=(300, 12)) * np.arange(1, 13) / 8).round(3).tolist()
    vectors = [*made, *made[:40], *[made[0]] * 500]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [1.0] * 11 + [float("inf")], [1.0] * 5, [1e300] * 12]
    got = whiten_vectors(vectors_table(spark, vectors + odd), weigh_copies=weigh_copies).toPandas()
    x = np.floor(np.array(vectors) * 1024).astype(int) + 100_000
    fit = x if weigh_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - fit.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert len(got) == len(vectors) * 8 and (got["n"] == n).all() and got["identity_error"].max() < 1e-9
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    np.testing.assert_allclose(table * np.sign(table[0]), want * np.sign(want[0]), atol=1e-7)
    assert got.drop_duplicates("vec_id").set_index("vec_id")["deviation"].sort_index().tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    np.testing.assert_allclose(got.drop_duplicates("component").sort_values("component")["explained"], values[::-1][:8] / values.sum())


def test_whitening_of_few_or_huge_vectors(spark):
    flat = whiten_vectors(vectors_table(spark, [[1.0, 2.0], [3.0, 2.0], [5.0, 2.0], [5.0, 2.0]])).toPandas()
    second = flat[flat["component"] == 2]
    assert len(flat) == 8 and second["whitened"].isna().all() and (second["explained"].abs() < 1e-12).all()
    alone = whiten_vectors(vectors_table(spark, [[1.0, 2.0]])).toPandas()
    assert alone["deviation"].tolist() == [0, 0] and alone[["whitened", "explained", "identity_error"]].isna().all(axis=None)
    huge = whiten_vectors(vectors_table(spark, [[1e12, 0.0], [2e12, 5.0], [0.0, 1.0]])).toPandas()
    assert huge["deviation"].isna().sum() == 4 and huge["identity_error"].max() < 1e-6
    for nothing in ([None], []):
        assert whiten_vectors(vectors_table(spark, nothing)).collect() == []


def near_words(word, words):
    letters = sorted({c for w in words for c in w})
    edits = {word[:i] + word[i + 1 :] for i in range(len(word))}
    edits |= {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    edits |= {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}
    return (edits & words.keys()) - {word}


def test_tiles_do_not_change_blocks(monkeypatch):
    rng = random.Random(6)
    words = sorted({"".join(rng.choices("ab", k=rng.randint(5, 9))) for _ in range(400)})
    batch = pa.record_batch({"word": pa.array(words), "n": pa.array([rng.randint(3, 9) for _ in words])})
    placed = pa.Table.from_batches(spelling._place(iter([batch])))
    whole = spelling._compare(placed)
    monkeypatch.setattr(spelling, "_TILE", 7)
    assert spelling._compare(placed) == whole and sum(whole["n_near"].to_pylist()) > len(words)


def test_spelling_groups(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcé\U0001f600", k=rng.randint(3, 7))) for _ in range(900)]
    chain = ["ottern"] * 3 + ["otterns"] * 6 + ["otherns"] * 12 + ["x" * 3000] * 3 + ["x" * 2999 + "y"] * 6
    occurrences = [w for w in words for _ in range(rng.randint(1, 9))] + chain + [None, "", "once"]
    counts = {w: n for w, n in Counter(occurrences).items() if w and len(w) >= 5 and n >= 3}
    want = {}
    for word, n in counts.items():
        near = near_words(word, counts) if len(word) < 100 else {w for w in counts if len(w) > 100} - {word}
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        want[word] = [form, n, len(near), counts.get(form)]
    table = spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int")
    got = {r.word: r for r in group_spellings(table).collect()}
    assert {w: [r.form, r.n, r.n_near, r.form_n] for w, r in got.items()} == want
    for word, row in got.items():
        root = word
        while want[root][0]:
            root = want[root][0]
        assert row.root == root
    assert got["ottern"].root == "otherns"
    assert group_spellings(table.limit(0)).collect() == []
