"""Find and mask personal data, disguised forms included, at exact source positions.

Plain forms are matched in the text itself.  Disguised ones (letters of other
scripts that look Latin, full-width characters, invisible characters, spelled
digits, "name (at) host dot com") go through two transducers that rewrite the
text and keep, for each character they put out, the source range it came from.
The same detectors then run on the rewritten text, and what they find is mapped
back, so every span refers to the text as it was given.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# The look-behinds and possessive repeats only keep long runs from being tried again at every character.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile(r"[0-9]")

# Letters of other scripts that look like a Latin one.
_CYRILLIC = {
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d",
}
_GREEK = {
    "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P",
    "Τ": "T", "Υ": "Y", "Χ": "X", "ο": "o", "ν": "v",
}
# Soft hyphen, zero-width characters, word joiner and byte order mark.
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# All characters that the first transducer changes, with the plain one they stand for; invisible ones for none.
_PLAIN = (
    {ch: str(unicodedata.decimal(ch)) for ch in map(chr, range(128, sys.maxunicode + 1)) if ch.isdecimal()}
    | {chr(code): chr(code - 0xFEE0) for code in range(0xFF01, 0xFF5F)}
    | _CYRILLIC | _GREEK | dict.fromkeys(_INVISIBLE, "")
)
_CHANGED = frozenset(_PLAIN)
# Number words of English, German, French and Spanish.
_DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
    "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7",
    "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7",
    "ocho": "8", "nueve": "9",
}
_DIGIT_WORD = "(?:" + "|".join(sorted(_DIGIT_WORDS, key=len, reverse=True)) + ")"
_AT_WORD = r"(?:at|arroba|arobase|ät)"
_DOT_WORD = r"(?:dot|punkt|point|punto)"
_OPEN, _CLOSE = r"[ ]?[\[({<][ ]?", r"[ ]?[\])}>][ ]?"
# Top-level domains that end a disguised address written without brackets.
_ENDINGS = "|".join("""
    com org net edu gov mil int info biz mobi aero coop museum eu io ai dev app xyz
    ac ad ae af ag al ao aq ar au aw ax az ba bb bd bf bg bh bi bj bm bn bo br bs bt bv bw by bz ca cc cd cf cg ch ci ck
    cl cm cn co cr cu cv cw cx cy cz de dj dk dm dz ec ee eg er es et fi fj fk fm fo fr ga gd ge gf gg gh gi gl gm gn gp
    gq gr gs gt gu gw gy hk hm hn hr ht hu ie il im iq ir je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr
    ls lt lu lv ly ma mc md mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx mz na nc ne nf ng ni nl np nr nu nz om pa pe
    pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sj sk sl sm sn sr ss st su sv sx sy sz
    tc td tf tg th tj tk tl tm tn tr tt tv tw tz ua ug uk uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw""".split())
# Those that are also common words: they count after "dot" only, and not in phrases like "at the dot in".
_WORD_ENDINGS = "|".join("""
    am as at be do id in is it me my no so to us name pro jobs travel cat tel post asia page blog shop store online site
    website web space tech cloud digital agency email company group team work works world life live news media press
    studio design art club fun link bank law health care academy school science support systems solutions services
    network software global international center berlin hamburg koeln wien paris london nyc amsterdam top vip wiki
    """.split())
_ARTICLE = "(?:the|this|that|a|an|any|some|one|each|every|what|which|my|your|his|her|its|our|their)"
_HOST = r"[a-z0-9-]++(?:\.[a-z0-9-]+)*+"
_SPELLED_HOST = (rf"(?:{_HOST}(?: {_DOT_WORD} {_HOST})* {_DOT_WORD} (?:{_ENDINGS})\b"
                 rf"|(?!{_ARTICLE} ){_HOST}(?: {_DOT_WORD} {_HOST})* dot (?:{_WORD_ENDINGS})\b)")
_LOCAL = r"[a-z0-9._%+-]++"
_REWRITES = re.compile(
    rf"(?P<at>{_OPEN}(?:{_AT_WORD}|@){_CLOSE})"
    rf"|(?P<dot>{_OPEN}(?:{_DOT_WORD}|\.){_CLOSE})"
    rf"|(?P<bare> (?:{_AT_WORD}|@) {_SPELLED_HOST})"
    rf"|@(?P<host>{_SPELLED_HOST})"
    # Between two numbers, or inside the name before an address.
    rf"|(?P<joint> {_DOT_WORD} (?:(?<=[0-9] dot )|(?<=[0-9] punkt )|(?<=[0-9] point )|(?<=[0-9] punto ))(?=[0-9]))"
    rf"|(?P<name> {_DOT_WORD} (?={_LOCAL}(?: {_DOT_WORD} {_LOCAL}){{0,5}}"
    rf"(?:@| (?:{_AT_WORD}|@) {_SPELLED_HOST}|{_OPEN}(?:{_AT_WORD}|@){_CLOSE})))", re.I)
_DIGIT_RUN = re.compile(rf"\b(?:plus )?{_DIGIT_WORD}(?:[ -]{_DIGIT_WORD})*\b", re.I)
_NUMBER_BEFORE = re.compile(rf"(?:[0-9+][ ().-]{{0,3}}|(?:[0-9]|\b{_DIGIT_WORD}) {_DOT_WORD} )\Z", re.I)
_NUMBER_AFTER = re.compile(rf"[ ().-]{{1,3}}[0-9]| {_DOT_WORD} (?:[0-9]|{_DIGIT_WORD}\b)", re.I)
# Seven spelled digits are a number on their own; fewer are part of one only next to other digits or a plus.
_LONE_DIGITS = 7


def _luhn(digits: str) -> bool:
    total = 0
    for i, ch in enumerate(reversed(digits)):
        n = int(ch) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches of local part, @ and a dotted domain; one look at each @."""
    spans, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            spans.append((start, free))
        at = text.find("@", max(at + 1, free))
    return spans


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Undisguised personal data of each kind: leftmost, not overlapping, in characters, end exclusive."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    if "@" in text:
        spans["email"] = _emails(text)
    if _DIGIT.search(text):
        if "." in text:
            spans["ip"] = [m.span() for m in _IP.finditer(text)
                           if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = re.sub("[ -]", "", m[0])
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans["card"].append(m.span())
        if "+" in text:
            spans["phone"] = [m.span() for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


@dataclass
class Rewritten:
    """A rewritten text; character i came from source[starts[i]:ends[i]]; changed[i] if it differs."""

    text: str
    starts: list[int]
    ends: list[int]
    changed: list[bool]


def _unify_characters(text: str) -> Rewritten:
    """First transducer: one source character to one plain character or none."""
    out = Rewritten("", [], [], [])
    chars = []
    for i, ch in enumerate(text):
        plain = _PLAIN.get(ch, ch)
        if not plain:
            if chars:
                out.changed[-1] = True
            continue
        chars.append(plain)
        out.starts.append(i)
        out.ends.append(i + 1)
        out.changed.append(plain != ch)
    out.text = "".join(chars)
    return out


def _spelled_digits(text: str) -> Iterator[re.Match[str]]:
    """Runs of spelled digits that are a number or a part of one."""
    for m in _DIGIT_RUN.finditer(text):
        a, b = m.span()
        if (_NUMBER_AFTER.match(text, b) or _NUMBER_BEFORE.search(text[max(0, a - 16) : a])
                or len(re.findall(r"\w+", m[0].lower().removeprefix("plus "))) >= _LONE_DIGITS):
            yield m


def _replace(source: Rewritten, changes: Iterable[tuple[int, int, str]]) -> Rewritten:
    """``source`` with a single character or none in place of some ranges, which come in order."""
    out = Rewritten("", [], [], [])
    parts: list[str] = []

    def keep(a: int, b: int) -> None:
        parts.append(source.text[a:b])
        out.starts += source.starts[a:b]
        out.ends += source.ends[a:b]
        out.changed += source.changed[a:b]

    done = 0
    for a, b, ch in changes:
        keep(done, a)
        if ch:
            parts.append(ch)
            out.starts.append(source.starts[a])
            out.ends.append(source.ends[b - 1])
            out.changed.append(True)
        done = b
    keep(done, len(source.text))
    out.text = "".join(parts)
    return out


def _digit_changes(text: str) -> Iterator[tuple[int, int, str]]:
    for m in _spelled_digits(text):
        words = list(re.finditer(r"\w+", m[0]))
        for n, word in enumerate(words):
            if n:
                yield m.start() + words[n - 1].end(), m.start() + word.start(), ""
            yield m.start() + word.start(), m.start() + word.end(), _DIGIT_WORDS.get(word[0].lower(), "+")


def _sign_changes(text: str) -> Iterator[tuple[int, int, str]]:
    for m in _REWRITES.finditer(text):
        if m["bare"] or m["host"]:
            # Signs and names take turns; a bare address begins with its sign.
            start = m.start("bare") if m["bare"] else m.start("host")
            words = list(re.finditer(r"[^ ]+", text[start : m.end()]))
            for n, word in enumerate(words):
                if n % 2 == (not m["bare"]):
                    yield start + word.start() - 1, start + word.end() + 1, "@" if m["bare"] and n == 0 else "."
        else:
            yield *m.span(), "@" if m["at"] else "."


def _unfold_words(source: Rewritten) -> Rewritten:
    """Second transducer: spelled digits, then at/dot words, to the characters they stand for."""
    digits = _replace(source, _digit_changes(source.text))
    return _replace(digits, _sign_changes(digits.text))


def _is_disguised(text: str) -> bool:
    """Whether the transducers would change anything."""
    return (not (text.isascii() or _CHANGED.isdisjoint(text)) or _REWRITES.search(text) is not None
            or next(_spelled_digits(text), None) is not None)


def find_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All personal data of a text: (kind, start, end, disguised), by kind as in ``KINDS``, then start."""
    if not text:
        return []
    plain = plain_spans(text)
    hidden: dict[str, list[tuple[int, int]]] = {}
    if _is_disguised(text):
        rewritten = _unfold_words(_unify_characters(text))
        for kind, spans in plain_spans(rewritten.text).items():
            taken = plain[kind]
            for a, b in spans:
                start, end = rewritten.starts[a], rewritten.ends[b - 1]
                if any(rewritten.changed[a:b]) and not any(s < end and start < e for s, e in taken):
                    hidden.setdefault(kind, []).append((start, end))
    return [(kind, start, end, disguised) for kind in KINDS
            for start, end, disguised in sorted([(*s, False) for s in plain[kind]]
                                                + [(*s, True) for s in hidden.get(kind, [])])]


def mask(text: str) -> str:
    """The text with each span of personal data replaced by its kind, such as ``<EMAIL>``."""
    parts, done = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e, _ in find_spans(text)):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        elif end > done:
            parts.append("")  # overlaps the one before: its rest goes too
        done = max(done, end)
    return "".join([*parts, text[done:]])


SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))


def spans_column(text_col: str = "text") -> Column:
    """Array of (kind, start, end, disguised) in characters, end exclusive; empty for null or clean texts."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,disguised:boolean>>")
    def spans(column: pa.Array) -> pa.Array:
        keys = ("kind", "start", "end", "disguised")
        return pa.array([[dict(zip(keys, s)) for s in find_spans(text.as_py())] for text in column], SPAN_TYPE)

    return spans(F.col(text_col))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data masked in ``text_col``; null texts stay null, all other columns stay as they are."""

    @F.arrow_udf("string")
    def masked(column: pa.Array) -> pa.Array:
        return pa.array([None if text.as_py() is None else mask(text.as_py()) for text in column], pa.string())

    return docs.withColumn(text_col, masked(F.col(text_col)))
