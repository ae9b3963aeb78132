"""Columns that the text queries derive from their operators, against plain versions on made-up documents."""

import hashlib
import random
import re
from collections import Counter

import pytest

from postpulse.llm import queries
from postpulse.llm.license_texts import TEMPLATES

WORDS = [f"{a}{b}" for a in "ka lo mi ru te sa".split() for b in "n r st ve pho".split()]
# Made-up personal data, some of it only nearly so.
PIECES = ["jo.do+x@mail.example.org", "a@b", "x@-.c", "10.0.0.1", "1.2.3.4.5", "999.1.1.1", "4539 5787 6362 1486", "4539-5787-6362-1487",
          "+49 (30) 555-0123", "+1 2", "+1 555 010 9999 ext", "0000000000000000", "#*$", "<b>", "100%", "a|b&c", "\n", "\n\n", "same line here\n"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    passage = " ".join(rng.choices(WORDS, k=110))
    made = [" ".join(rng.choices([*WORDS, *WORDS, *PIECES], k=rng.randint(1, 200))) for _ in range(60)]
    copies = [f"{made[i]} {passage} é{i}" for i in range(3)]
    return [*made, *copies, "one two three " * 40, "", None, " \t\n", "same\nsame\n same\n\n\nsame"]


@pytest.fixture(scope="module")
def tables_dir(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    return folder


def rows_by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_word_line_and_symbol_counts(spark, texts, tables_dir):
    got = rows_by_id(queries.fertility_verdicts(spark, tables_dir))
    assert len(got) == len(texts)
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall("[^\x20\x09-\x0d]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        inside = {j + k for j in range(len(words) - 2) for k in range(3) if runs[tuple(words[j : j + 3])] > 1}
        lines = text.split("\n")
        again = sum(bool(re.search("[^\x20\x09-\x0d]", line)) and line in lines[:j] for j, line in enumerate(lines))
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(inside))
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, i
        assert r["base_failed"] == (len(words) < 50 or 2 * len(inside) > len(words)) and not (r["kept"] and r["base_failed"])


def passes_luhn(digits):
    doubled = [int(d) * (1 + j % 2) for j, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 16 <= len(d) <= 19 and passes_luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 8 <= len(d) <= 15),
}


def test_plain_personal_data(spark, texts, tables_dir):
    got = rows_by_id(queries.personal_data(spark, tables_dir))
    found = set()
    for i, text in enumerate(t or "" for t in texts):
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, fits) in PLAIN.items() for m in re.finditer(pattern, text)
                 if fits(m.group(), re.sub("[^0-9]", "", m.group()))]
        found |= {s.split(":")[0] for s in spans}
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest(), i
        listed = got[i]["spans"].split(",") if got[i]["spans"] else []
        assert set(spans) <= set(listed)
        assert {k: got[i][f"n_{k}"] for k in PLAIN} == {k: sum(s.startswith(k) for s in listed) for k in PLAIN}
    assert found == set(PLAIN)


def test_what_is_left_without_repeats(spark, texts, tables_dir):
    got = rows_by_id(queries.repeated_passages(spark, tables_dir))
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[j : j + 400] for b in data for j in range(len(b) - 399))
    removed = 0
    for i, b in enumerate(data):
        gone = bytearray(len(b))
        for j in range(len(b) - 399):
            if seen[b[j : j + 400]] > 1:
                gone[j : j + 400] = b"\1" * 400
        kept = bytes(c for c, g in zip(b, gone) if not g)
        want = (len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
        assert tuple(got[i][c] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")) == want, i
        removed += sum(gone)
    assert removed > 1200


def test_license_lines_reach_their_dice_coefficient(spark, tmp_path):
    """Every line on its own, so that nothing else can match, against sets of word pairs in plain Python."""
    def pairs(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(words, words[1:]))

    rng = random.Random(2)
    notices = [t for own in TEMPLATES.values() for t in own if "\n" not in t]
    lines = [*notices, *(" ".join(w for w in rng.choice(notices).split() if rng.random() < 0.9) for _ in range(60))]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {}
    for r in queries.license_notices(spark, str(tmp_path)).collect():
        got.setdefault(r["doc_id"], {})[r["license"]] = r["dice"]
    for i, line in enumerate(lines):
        own = pairs(line)
        best = {name: max(2 * len(own & pairs(t)) / max(1, len(own) + len(pairs(t))) for t in texts) for name, texts in TEMPLATES.items()}
        closest = max(best.values())
        assert (i in got) or closest < 0.8, line
        if closest >= 0.8:
            assert max(got[i].values()) >= closest - 1e-9, line
