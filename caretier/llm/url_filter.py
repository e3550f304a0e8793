"""URL allowlist and blocklist matching with a broadcast trie.

The trie indexes each rule by its host labels in reverse order, followed by its path segments, so a
single traversal finds every rule that matches a URL.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretier.llm.common.tasks import distribute_library

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Rule(NamedTuple):
    """Allows or blocks URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def precedence(self) -> tuple[int, bool, int]:
        """Sort key that prefers the longest rule, then block over allow, then the longer host."""
        return len(self.host) + len(self.path), self.verdict == BLOCK, len(self.host)


@dataclass(slots=True)
class _Node:
    labels: dict[str, "_Node"] = field(default_factory=dict)
    segments: dict[str, "_Node"] = field(default_factory=dict)
    # A rule's path may end mid-segment, so rules are keyed by that segment prefix's length and text.
    stubs: dict[int, dict[str, Rule]] = field(default_factory=dict)


class RuleTrie:
    """A trie of rules whose lookup time depends on URL length rather than the number of rules."""

    def __init__(self, rules: Iterable[Rule]):
        self._root = _Node()
        for verdict, host, path in rules:
            if verdict not in (ALLOW, BLOCK) or not host or path[:1] not in ("", "/"):
                raise ValueError(f"not a rule: {verdict} {host} {path}")
            self._add(Rule(verdict, host.translate(_LOWER_CASE), path))

    def _add(self, rule: Rule) -> None:
        node = self._root
        for label in reversed(rule.host.split(".")):
            node = node.labels.setdefault(label, _Node())
        *segments, segment_prefix = rule.path.split("/")
        for segment in segments:
            node = node.segments.setdefault(segment, _Node())
        rules = node.stubs.setdefault(len(segment_prefix), {})
        if (
            segment_prefix not in rules
            or rule.precedence > rules[segment_prefix].precedence
        ):
            rules[segment_prefix] = rule

    def match(self, host: str, path: str) -> Rule | None:
        """Return the highest-precedence rule matching a lowercase host and a path, or None."""
        return max(
            self._fitting(host, path), key=lambda rule: rule.precedence, default=None
        )

    def _fitting(self, host: str, path: str) -> Iterator[Rule]:
        host_node, segments = self._root, path.split("/")
        for label in reversed(host.split(".")):
            if (host_node := host_node.labels.get(label)) is None:
                return
            node = host_node
            for segment in segments:
                for length, rules in node.stubs.items():
                    if segment[:length] in rules:
                        yield rules[segment[:length]]
                if (node := node.segments.get(segment)) is None:
                    break


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[Rule],
    default: str = ALLOW,
    max_rules: int = 250_000,
) -> DataFrame:
    """Match each ``url`` against ``rules``, adding ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and
    the path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. If
    no rule matches, ``rule`` is null and the verdict is ``default``. Multiple matches are resolved
    by ``Rule.precedence``. Existing columns with these four names are overwritten; other columns
    and duplicate rows are preserved. The broadcast trie takes about a kilobyte per rule, so passing
    more than ``max_rules`` rules raises ``ValueError``.
    """
    rules = list(islice(rules, max_rules + 1))
    if len(rules) > max_rules:
        raise ValueError(f"more than max_rules={max_rules} rules")
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"not a verdict: {default}")
    distribute_library(pages.sparkSession)
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = list(
            map(broadcast_trie.value.match, hosts.to_pylist(), paths.to_pylist())
        )
        rule_names = pa.array(
            [rule.host + rule.path if rule else None for rule in matches], pa.string()
        )
        verdicts = pa.array(
            [rule.verdict if rule else default for rule in matches], pa.string()
        )
        return pa.StructArray.from_arrays([rule_names, verdicts], ["rule", "verdict"])

    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.withColumns({"host": host, "path": path})
    annotated = parsed.withColumn("rule", match_rules("host", "path"))
    return annotated.withColumns(
        {"rule": F.col("rule.rule"), "verdict": F.col("rule.verdict")}
    )
