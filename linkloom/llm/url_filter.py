"""Allow or block pages by URL, using rule lists of any size.

Testing every rule against every URL is too slow for blocklists with a million entries. Instead,
each rule is indexed by one token that every matching URL must contain, choosing the rarest in the
corpus. Each URL is then tested only against the rules indexed under its own tokens.
"""

from __future__ import annotations

import fnmatch
import glob
import re
import string
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.core.frames import create_local_df
from linkloom.core.scratch import materialize
from linkloom.llm.common.batches import chunk_slices

ALLOW, BLOCK = "allow", "block"
# The index is broadcast to avoid shuffling the pages. Rule lists above this size (about a million
# rules) are applied in sequential chunks.
RULE_BYTES_AT_ONCE = 24 << 20

_TOKEN = "[A-Za-z0-9]+"
_WHOLE_TOKEN = re.compile(rf"(?<![A-Za-z0-9*]){_TOKEN}(?![A-Za-z0-9*])")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Tokens are prefixed with their URL component. _ANY_ADDRESS is a catch-all token for every URL.
_IN_HOST, _IN_PATH, _ANY_ADDRESS = ".", "/", ""

RuleIndex = Mapping[str, Sequence[tuple[str, str, str]]]


class Rule(NamedTuple):
    """Matches ``host`` and its subdomains if the path starts with ``path``. ``*`` is a wildcard."""

    verdict: str
    host: str
    path: str = "/"

    @classmethod
    def parse(cls, line: str) -> Rule:
        """Parse a rule from a line such as ``block example.org/ads/``."""
        verdict, pattern = line.split()
        host, slash, path = pattern.partition("/")
        return cls(verdict, host.encode().lower().decode(), slash + path)

    def tokens(self) -> list[str]:
        """Return the tokens every matching URL contains, excluding any that may be partial."""
        host_tokens = [_IN_HOST + token for token in _WHOLE_TOKEN.findall(self.host)]
        return host_tokens + [
            _IN_PATH + token for token in _WHOLE_TOKEN.findall(f"{self.path}*")
        ]


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict`` for each ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased; the path
    follows up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. If no rule
    matches, ``rule`` is null and the verdict is ``default``. Ties on length are broken in favour
    of block rules, then by name. All rows are preserved, including duplicates, as are other columns
    unless they share a name with one of the four output columns. URLs are never truncated, and
    empty input produces empty output.
    """
    if invalid_verdicts := {default, *(rule.verdict for rule in rules)} - {
        ALLOW,
        BLOCK,
    }:
        raise ValueError(
            f"a verdict must be {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}"
        )
    default_columns = {"rule": F.lit(None).cast("string"), "verdict": F.lit(default)}
    classified_df = pages.withColumns(
        _extract_host_and_path(F.col("url")) | default_columns
    )
    rule_sizes = np.array([len(rule.host) + len(rule.path) + 1 for rule in rules], int)
    for chunk in chunk_slices(rule_sizes, RULE_BYTES_AT_ONCE):
        classified_df = _apply_rules(
            materialize(classified_df) if chunk.start else classified_df, rules[chunk]
        )
    return classified_df


def count_rule_tokens(urls_df: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """Count the occurrences of each rule token in a DataFrame of ``(host, path)``."""
    rule_tokens = {(token,) for rule in rules for token in rule.tokens()}
    lookup_df = create_local_df(urls_df.sparkSession, list(rule_tokens), "token string")
    parts_df = urls_df.selectExpr(
        f"stack(2, '{_IN_HOST}', host, '{_IN_PATH}', path) (mark, part)"
    )
    words_df = parts_df.select(
        "mark", F.explode(F.regexp_extract_all("part", F.lit(_TOKEN), 0))
    )
    tokens_df = words_df.select(F.concat("mark", "col").alias("token"))
    return dict(
        tokens_df.join(F.broadcast(lookup_df), "token")
        .groupBy("token")
        .count()
        .collect()
    )


def index_rules(rules: Sequence[Rule], token_counts: Mapping[str, int]) -> RuleIndex:
    """Index each rule by its rarest token, preferring the longest token on ties."""
    index: dict[str, list[tuple[str, str, str]]] = {}
    for rule in dict.fromkeys(rules):
        rarest_token = min(
            rule.tokens(),
            key=lambda token: (token_counts.get(token, 0), -len(token)),
            default=_ANY_ADDRESS,
        )
        index.setdefault(rarest_token, []).append(tuple(rule))
    return index


class RuleMatcher:
    """Per-task matcher over the rule index. Patterns are compiled lazily and cached."""

    def __init__(self, index: RuleIndex):
        self._index = index
        self._compiled = lru_cache(maxsize=1 << 14)(_compile_wildcard)

    def candidates(self, host: str, path: str) -> list[tuple[str, str, str]]:
        """Return the rules indexed under any of the URL's tokens."""
        tokens = {_ANY_ADDRESS}
        tokens.update(_IN_HOST + token for token in re.findall(_TOKEN, host))
        tokens.update(_IN_PATH + token for token in re.findall(_TOKEN, path))
        return [rule for token in tokens for rule in self._index.get(token, ())]

    def decide(
        self, host: str, path: str, rule: str | None = None, verdict: str = ALLOW
    ) -> tuple[str | None, str]:
        """Return the name and verdict of the highest-precedence matching rule.

        ``rule`` and ``verdict`` carry the best match so far, which is included in the comparison.
        """
        matches = [
            (rule_host + rule_path, rule_verdict)
            for rule_verdict, rule_host, rule_path in self.candidates(host, path)
            if self._compiled(f"*.{rule_host}").match(f".{host}")
            and self._compiled(f"{rule_path}*").match(path)
        ]
        matches += [(rule, verdict)] if rule is not None else []
        return min(matches, key=_precedence_key, default=(rule, verdict))


def _apply_rules(classified_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    index = index_rules(rules, count_rule_tokens(classified_df, rules))
    broadcast_index = classified_df.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("array<string>")
    def match_rules(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        matcher = RuleMatcher(broadcast_index.value)
        for columns in batches:
            decisions = map(matcher.decide, *(column.to_pylist() for column in columns))
            yield pa.array(decisions, pa.list_(pa.string()))

    url_columns = F.make_valid_utf8("host"), F.make_valid_utf8("path")
    result_df = classified_df.withColumn(
        "rule", match_rules(*url_columns, "rule", "verdict")
    )
    return result_df.withColumns(
        {"rule": F.col("rule")[0], "verdict": F.col("rule")[1]}
    )


def _precedence_key(fit: tuple[str, str]) -> tuple:
    name, verdict = fit
    return -len(name), verdict != BLOCK, name


def _compile_wildcard(pattern: str) -> re.Pattern:
    return re.compile(fnmatch.translate("*".join(map(glob.escape, pattern.split("*")))))


def _extract_host_and_path(url: Column) -> dict[str, Column]:
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, i) for i in (1, 2)
    )
    return {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }
