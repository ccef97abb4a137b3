"""URL allowlists and blocklists, implemented as a broadcast trie over reversed host labels and path segments."""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# Default limit on the total length of all rules, since the trie is broadcast to every executor.
MAX_RULE_CHARS = 20_000_000
URL_PARTS = r"://([^/?#]*)([^?#]*)"
RULE_HOST, RULE_PATH = re.compile(r"[^/?#]+"), re.compile(r"(/[^?#]*)?")
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Reserved trie keys that cannot collide with a label or segment: a host's paths, and the rules ending in a segment.
PATHS, ENDINGS = "/", "?"


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


def build_trie(rules: Sequence[Rule], max_chars: int = MAX_RULE_CHARS) -> dict:
    """Build a trie of nested dictionaries, keyed by reversed host labels and then by complete path segments.

    A rule may end mid-segment. It is stored under that segment prefix, as a tuple that sorts by precedence.
    """
    if sum(len(rule.host) + len(rule.path) + 1 for rule in rules) > max_chars:
        raise ValueError(
            f"The rules have more than {max_chars} characters; raise max_chars if executors have room."
        )
    trie = {}
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK) or not (
            RULE_HOST.fullmatch(host) and RULE_PATH.fullmatch(path)
        ):
            raise ValueError(f"Not a rule: {verdict} {host} {path}")
        host, node = host.translate(ASCII_LOWER), trie
        *segments, prefix = path.split("/")
        for key in [*reversed(host.split(".")), PATHS, *segments, ENDINGS]:
            node = node.setdefault(key, {})
        node[prefix] = max(
            node.get(prefix, ()),
            (len(host + path), len(host), verdict == BLOCK, host + path, verdict),
        )
    return trie


def _iter_matching_rules(trie: dict, host: str, path: str) -> Iterator[tuple]:
    """Yield the precedence tuple of every rule that matches the host and path."""
    segments, host_node = path.split("/"), trie
    for label in reversed(host.split(".")):
        if (host_node := host_node.get(label)) is None:
            return
        path_node = host_node.get(PATHS)
        for segment in segments:
            if path_node is None:
                break
            rules = path_node.get(ENDINGS, {})
            prefixes = (
                rules
                if len(rules) <= len(segment)
                else (segment[:n] for n in range(len(segment) + 1))
            )
            yield from (
                rules[prefix]
                for prefix in prefixes
                if prefix in rules and segment.startswith(prefix)
            )
            path_node = path_node.get(segment)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing."""
    host = F.translate(
        F.regexp_extract(url, URL_PARTS, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return F.coalesce(host, F.lit(""))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def classify_url(
    spark: SparkSession,
    url: Column | str,
    rules: Sequence[Rule],
    default: str = ALLOW,
    max_chars: int = MAX_RULE_CHARS,
) -> Column:
    """Return ``struct<rule, verdict>``: the longest rule matching a URL, formatted as host plus path, and its verdict.

    Ties are broken by the longer host, then by block over allow. If no rule matches, as for a null or empty URL,
    the rule is null and the verdict is ``default``. Duplicate rows get identical results.
    """
    trie = spark.sparkContext.broadcast(build_trie(rules, max_chars))

    @F.arrow_udf("rule string, verdict string")
    def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = (
            _iter_matching_rules(trie.value, host, path)
            for host, path in zip(hosts.to_pylist(), paths.to_pylist())
        )
        best_matches = [
            max(url_matches, default=(None, default))[-2:] for url_matches in matches
        ]
        return pa.array(
            best_matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    return longest_match(url_host(url), url_path(url))


def filter_allowed_urls(
    pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW, **options
) -> DataFrame:
    """Keep the rows whose ``url`` is allowed, with all columns. ``options`` are passed to :func:`classify_url`."""
    return pages.filter(
        classify_url(pages.sparkSession, "url", rules, default, **options)["verdict"]
        == ALLOW
    )
