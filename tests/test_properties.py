"""Generated inputs checked against plain-Python brute-force versions (all inputs are made up for the tests)."""

import json
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postpulse.functions.messages import parse_status
from postpulse.sources import csvfiles


def brute_force_reason(value: bytes | None) -> str | None:
    """Brute-force rejection rule: strict JSON parse of the repaired text and exact field types."""
    if value is None:
        return "no_value"
    text = value.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    id_ok = "Id" in obj and isinstance(obj["Id"], (int, float, str)) and not isinstance(obj["Id"], bool)
    text_ok = isinstance(obj.get("Text"), str)
    created = obj.get("CreatedAt")
    created_ok = isinstance(created, int) and not isinstance(created, bool) and -(2**63) <= created < 2**63
    return None if id_ok and text_ok and created_ok else "bad_fields"


field_values = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**62), 2**62), st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=8), st.lists(st.integers(), max_size=2), st.dictionaries(st.text(max_size=3), st.integers(), max_size=2),
)
names = st.sampled_from(["Id", "Text", "CreatedAt", "id", "text", "createdat", "Other", "User"])
objects = st.dictionaries(names, field_values, max_size=5)


@st.composite
def messages(draw):
    obj = draw(objects)
    raw = json.dumps(obj).encode()
    how = draw(st.sampled_from(["plain", "plain", "plain", "cut", "bytes", "array", "envelope", "none", "tail", "repeat"]))
    if how == "cut" and len(raw) > 2:
        raw = raw[: draw(st.integers(1, len(raw) - 1))]
    elif how == "bytes":
        raw = raw[:-1] + b"\xff\xfe" + raw[-1:]
    elif how == "array":
        raw = b"[" + raw + b"]"
    elif how == "envelope":
        raw = json.dumps({"schema": {}, "payload": obj}).encode()
    elif how == "none":
        raw = None
    elif how == "tail":
        raw += draw(st.sampled_from([b" junk }", b'{"x":2}', b', {"x":2}', b"]", b"}", b' \n', b',"a"]']))
    elif how == "repeat":
        raw = b'{"extra":1,"extra":2' + (b"," if obj else b"") + raw[1:]
    return raw


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(messages(), min_size=50, max_size=150))
def test_validation_matches_brute_force(spark, batch):
    rows = [(v, "posts_status", 0, i) for i, v in enumerate(batch)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")
    got = {r["offset"]: r for r in parse_status(df).collect()}
    for i, value in enumerate(batch):
        want = brute_force_reason(value)
        assert got[i]["reason"] == want, (value, got[i]["reason"], want)
        if want is None:
            obj = json.loads(value.decode("utf-8", errors="replace"))
            assert got[i]["text"] == obj["Text"]
            if isinstance(obj["Id"], (str, int)):
                assert got[i]["id"] == str(obj["Id"])


awkward_text = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('ab ,"\n\r\t\\\'é😀;|')), max_size=12),
    st.sampled_from(["\\N", "\\\\N", "\u00a0x", "#x"]),
)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(awkward_text, awkward_text, st.one_of(st.none(), st.floats(allow_infinity=False))),
                min_size=20, max_size=60))
def test_csv_round_trip_is_exact(spark, rows):
    data = [(str(i), text, date, score) for i, (text, date, score) in enumerate(rows)]
    df = spark.createDataFrame(data, "id string, text string, date string, score double")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/export"
    csvfiles.write_posts_csv(df, folder)
    back = {r["id"]: r for r in csvfiles.read_posts_csv(spark, folder).collect()}
    for i, text, date, score in data:
        r = back[i]
        assert (r["text"], r["date"]) == (text, date)
        assert (r["score"] == score) or (score is None and r["score"] is None) or (score != score and r["score"] != r["score"])


def brute_force_terms(text: str) -> list[str]:
    """Terms by the plain rule: letter/digit/underscore runs with inner apostrophes, final 's cut, numbers dropped."""
    import regex

    out = []
    for run in regex.findall(r"[\p{L}\p{N}_][\p{L}\p{N}_']*", text):
        if run.endswith("'s"):
            run = run[:-2]
        if not regex.fullmatch(r"\p{Nd}+", run):
            out.append(run)
    return out


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab Zé'_s9 #!.,-😀\n\tß") + ["ﬁ", "٣", "’"]), max_size=25),
                min_size=30, max_size=80))
def test_terms_match_brute_force(spark, texts):
    from pyspark.sql import functions as F

    from postpulse.functions.text import raw_terms

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r["i"]: r["t"] for r in df.select("i", raw_terms(F.col("text")).alias("t")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == brute_force_terms(text), text


def brute_force_keywords(text: str, keywords: list[str]) -> set[str]:
    """Keywords whose words occur as consecutive words of the lower-cased text."""
    import regex

    words = regex.findall(r"[\p{L}\p{N}_]+", text.lower())
    hits = set()
    for kw in keywords:
        kw_words = regex.findall(r"[\p{L}\p{N}_]+", kw)
        n = len(kw_words)
        if n and any(words[i:i + n] == kw_words for i in range(len(words) - n + 1)):
            hits.add(kw)
    return hits


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.sampled_from(["food", "Food!", "#food", "street", "STREET", "seafood", "foods", "café",
                                          "cafe", "noodles", "x", ",", " ", "\n"]), max_size=8).map("".join),
                min_size=30, max_size=80))
def test_keyword_matches_match_brute_force(spark, texts):
    from pyspark.sql import functions as F

    from postpulse.operators import keywords

    tracked = spark.createDataFrame(
        [("food", True), (" Food ", True), ("street food", True), ("#Café", True), ("noodles", False), ("!!", True)],
        "keyword string, active boolean",
    ).withColumn("added_at", F.current_timestamp())
    active = keywords.active_keywords(tracked)
    posts = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, text string")
    got: dict[str, set] = {}
    for r in keywords.keyword_matches(posts, active).collect():
        got.setdefault(r["id"], set()).add(r["keyword"])
    for i, text in enumerate(texts):
        assert got.get(str(i), set()) == brute_force_keywords(text, ["food", "street food", "#café"]), text
