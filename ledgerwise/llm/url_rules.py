"""Allow and block rules for URLs, found by the longest match in a trie.

The trie's first levels are the labels of the host from the last to the first
(``com``, ``example``, ``www``), its next ones the segments of the path. One
walk along a URL meets every rule that fits it. Rule sets are curated lists,
so the trie travels with the tasks; ``MAX_RULES`` guards that assumption.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_RULES = 1_000_000


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass
class Node:
    """``below`` leads to the next label or segment, ``ends`` maps the start of the next segment to a rule."""

    below: dict[str, "Node"] = field(default_factory=dict)
    ends: dict[str, Rule] = field(default_factory=dict)
    paths: "Node | None" = None


def build_trie(rules: Iterable[Rule]) -> Node:
    """A trie over all rules; of two rules for the same host and path, block wins."""
    root = Node()
    for count, rule in enumerate(rules, 1):
        if count > MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} URL rules: too many to send to every task")
        node = root
        for label in reversed(rule.host.split(".")):
            node = node.below.setdefault(label, Node())
        node.paths = node = node.paths or Node()
        *whole, rest = rule.path.split("/")
        for segment in whole:
            node = node.below.setdefault(segment, Node())
        if rest not in node.ends or rule.verdict == "block":
            node.ends[rest] = rule
    return root


def longest_match(root: Node, host: str, path: str) -> Rule | None:
    """The fitting rule with the longest host and path together; of equals, that with the longer host."""
    best, size = None, (-1, -1)
    node: Node | None = root
    segments = path.split("/")
    for label in reversed(host.split(".")):
        node = node.below.get(label)
        if node is None:
            break
        here = node.paths
        for segment in segments:
            if here is None:
                break
            for start, rule in here.ends.items():
                if segment.startswith(start) and (s := (len(rule.host) + len(rule.path), len(rule.host))) > size:
                    best, size = rule, s
            here = here.below.get(segment)
    return best


def judge_urls(
    pages: DataFrame, rules: Iterable[Rule], url: str = "url", keep: list[str] | None = None, default: str = "allow"
) -> DataFrame:
    """Add host, path, rule and verdict to the columns ``keep`` (default: all).

    The host is what stands between the first ``://`` and the next ``/``,
    ``?`` or ``#``, with A-Z lower-cased; the path goes on to ``?`` or ``#``.
    A url that is null or has no ``://`` has neither, fits no rule and gets
    the ``default`` verdict, as does any url without a fitting rule.
    """
    trie = build_trie(rules)
    new = T.StructType.fromDDL("host string, path string, rule string, verdict string")
    kept = [f for f in pages.schema if f.name in (keep or pages.columns) and f.name not in new.names]
    after = F.when(F.instr(url, "://") > 0, F.expr(f"substr(`{url}`, instr(`{url}`, '://') + 3)"))
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    parts = pages.select(
        *(F.col(f"`{f.name}`") for f in kept),
        F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1), F.lit("")).alias("path"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                longest_match(trie, *x)
                for x in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)
            ]
            rule = pa.array([r and r.host + r.path for r in found], pa.string())
            verdict = pa.array([r.verdict if r else default for r in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, rule, verdict], [*batch.schema.names, "rule", "verdict"])

    return parts.mapInArrow(run, T.StructType([*kept, *new]))
