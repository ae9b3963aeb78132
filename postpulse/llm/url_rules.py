"""Allow and block rules for URLs, matched by a trie with the longest rule winning.

The trie's upper levels are host labels from the right (``com``, ``example``), so a
rule for a host also covers its subdomains.  Below a host stand the path segments of
its rules; the last piece of a path is kept as a prefix, since a rule may end within a
segment (``/en/1`` covers ``/en/147``).  A URL is judged in one walk down the trie.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Rules that every task may hold: at some hundred bytes each, a few hundred MB.
MAX_RULES = 1_000_000


@dataclass
class _Node:
    below: dict[str, _Node] = field(default_factory=dict)
    path: _Node | None = None  # from a host to the paths of its rules
    ends: dict[str, tuple[str, str]] = field(default_factory=dict)  # last piece of a path -> (rule, verdict)
    lengths: list[int] = field(default_factory=list)  # lengths of those pieces, longest first


class RuleTrie:
    """Rules as (verdict, host, path); of equal rules, ``block`` wins over ``allow``."""

    def __init__(self, rules: Sequence[tuple[str, str, str]]):
        if len(rules) > MAX_RULES:
            raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit a task")
        self.root = _Node()
        for verdict, host, path in rules:
            if verdict not in ("allow", "block"):
                raise ValueError(f"verdict {verdict!r} of {host}{path}")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.below.setdefault(label, _Node())
            node.path = node = node.path or _Node()
            *segments, last = path.split("/")
            for segment in segments:
                node = node.below.setdefault(segment, _Node())
            if node.ends.get(last, ("", "allow"))[1] == "allow":
                node.ends[last] = (host.lower() + path, verdict)
            node.lengths = sorted({*map(len, node.ends)}, reverse=True)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that covers the host and begins the path; of equal length, the longer host."""
        best: tuple[str, str] | None = None
        node, segments = self.root, path.split("/")
        for label in reversed(host.split(".")):
            if (node := node.below.get(label)) is None:
                break
            at = node.path
            for segment in segments:
                if at is None:
                    break
                for length in at.lengths:
                    if (found := at.ends.get(segment[:length])) and length <= len(segment):
                        if best is None or len(found[0]) >= len(best[0]):
                            best = found
                        break
                at = at.below.get(segment)
        return best


def url_parts(url_col: str = "url") -> tuple[Column, Column]:
    """Host (A-Z made small) and path of a URL; both empty for null and for text without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"(?s)\A.*?://(.*)\z", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)\A[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1)


def judge_urls(rules: Sequence[tuple[str, str, str]], host: Column, path: Column, default: str = "allow") -> Column:
    """Column expression: struct of ``rule`` (null if none fits) and ``verdict`` (``default`` then)."""
    trie = RuleTrie(rules)

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [trie.match(h or "", p or "") or (None, default) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)],
                                          names=["rule", "verdict"])

    return judge(host, path)
