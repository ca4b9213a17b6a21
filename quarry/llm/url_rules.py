"""Allow and block lists for URLs, matched with a trie.

A rule names a host and the start of a path, like ``example.net/en/``. It holds for the host and
all its subdomains. The trie's edges are the host's labels from the last to the first, then the
path's segments, so one walk along a URL meets every rule that fits it, the longest last.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HOST_AND_PATH = r"^(?s).*?://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """The text behind the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


class RuleTrie:
    """Rules by the labels of their host in reverse, then by the whole segments of their path.

    A node keeps, under ``""``, the rules that end in it: pairs of the text with which the next
    segment has to start and the rule.
    """

    def __init__(self, rules: Iterable[str]):
        self.root: dict = {}
        for rule in rules:
            host, slash, path = rule.partition("/")
            *whole, start = path.split("/")
            node = self.root
            for key in [*reversed(host.lower().split(".")), slash, *(f"/{segment}" for segment in whole)]:
                node = node.setdefault(key, {}) if key else node
            node.setdefault("", []).append((start, rule))

    def fitting(self, host: str, path: str) -> Iterator[str]:
        """Every rule for the host, or a domain above it, with which the path starts."""
        node = self.root
        for label in reversed(host.split(".")):
            node = node.get(label) if label else None
            if node is None:
                return
            yield from (rule for _, rule in node.get("", ()))
            below = node.get("/") if path.startswith("/") else None
            for segment in path.split("/")[1:]:
                if below is None:
                    break
                yield from (rule for start, rule in below.get("", ()) if segment.startswith(start))
                below = below.get(f"/{segment}")

    def longest(self, host: str, path: str) -> str | None:
        """The longest fitting rule; of equally long ones, the one with the longer host."""
        return max(self.fitting(host, path), key=lambda rule: (len(rule), rule.find("/")), default=None)


def judge_urls(pages: DataFrame, rules: Mapping[str, str], default: str = "allow", max_rules: int = 1_000_000) -> DataFrame:
    """``page_id``, ``host``, ``path``, longest fitting ``rule`` (else null) and ``verdict`` of every page.

    ``rules`` maps each rule to ``allow`` or ``block``; a URL that no rule fits gets ``default``.
    The rules go to every executor, so more than ``max_rules`` are refused. A URL that is null or
    has no ``://`` has an empty host and path, which no rule fits. Repeated rows each give a row.
    """
    if len(rules) > max_rules:
        raise ValueError(f"{len(rules)} rules: at most {max_rules} can be sent to every executor")
    sent = pages.sparkSession.sparkContext.broadcast((RuleTrie(rules), dict(rules)))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        trie, verdicts = sent.value
        found = [trie.longest(host, path) for host, path in zip(hosts, paths)]
        return pd.DataFrame({"rule": found, "verdict": [verdicts.get(rule, default) for rule in found]}, dtype="object")

    parts = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    return parts.withColumn("_judged", judge("host", "path")).select("page_id", "host", "path", "_judged.*")
