"""URL allowlist and blocklist filtering.

Rules are stored in a trie keyed by reversed host labels, then path segments. Each lookup is a single traversal, so
its cost depends on the URL length, not the number of rules. The trie is broadcast, so no shuffle is needed.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.errors import SizeLimitError, ValidationError
from stayline.llm.batches import to_struct_array, broadcast, lower_ascii, sanitize_text

ALLOW, BLOCK = "allow", "block"

# The trie has at most one edge per rule character, so this limit bounds the broadcast size.
MAX_RULE_CHARACTERS = 32 * 2**20

# The host follows the first "://"; the path follows the host and ends before the query or fragment.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
PATH_SEGMENT_PATTERN = re.compile(r"[^/]*/|[^/]+")


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`. An empty host matches any."""

    verdict: str
    host: str
    path: str = ""

    @classmethod
    def parse(cls, line: str) -> Self:
        """A rule written like `block example.com/ads/`."""
        verdict, _, pattern = line.strip().partition(" ")
        host, slash, path = pattern.strip().partition("/")
        return cls(verdict, host, slash + path)


class RuleTrie:
    """A trie of rules keyed by reversed host labels and path segments. `block` takes precedence on identical keys."""

    def __init__(self, rules: Iterable[UrlRule]):
        # Nodes are integer ids (root is 0). Segments end in a slash and labels have none, so they can share one dict.
        self._children: dict[tuple[int, str], int] = {}
        # Verdicts of the rules ending at each node, keyed by the part of the path after the last slash.
        self._verdicts: dict[int, dict[str, str]] = {}
        n_chars = 0
        for rule in rules:
            if rule.verdict not in (ALLOW, BLOCK) or "/" in rule.host:
                raise ValidationError(f"Not a valid URL rule: {rule}")
            if (
                n_chars := n_chars + len(rule.host) + len(rule.path) + 1
            ) > MAX_RULE_CHARACTERS:
                raise SizeLimitError(
                    f"More than {MAX_RULE_CHARACTERS:,} characters of URL rules"
                )
            self._add(rule)

    def longest_match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """Return the pattern and verdict of the longest matching rule, breaking ties by the longer host."""
        best: tuple[str | None, str | None] = (None, None)
        for domain, node in self._domains(host):
            for prefix, verdict in self._prefixes(node, path):
                if best[0] is None or len(domain) + len(prefix) >= len(best[0]):
                    best = (domain + prefix, verdict)
        return best

    def _add(self, rule: UrlRule) -> None:
        directory, slash, tail = rule.path.rpartition("/")
        labels = rule.host.encode().lower().decode().split(".") if rule.host else []
        node = 0
        for edge in [
            *reversed(labels),
            *PATH_SEGMENT_PATTERN.findall(directory + slash),
        ]:
            node = self._children.setdefault((node, edge), len(self._children) + 1)
        verdicts = self._verdicts.setdefault(node, {})
        if verdicts.get(tail) != BLOCK:
            verdicts[tail] = rule.verdict

    def _domains(self, host: str) -> Iterator[tuple[str, int]]:
        """Yield each host suffix present in the trie with its node, shortest first."""
        node, labels = 0, host.split(".")
        yield "", node
        for depth, label in enumerate(reversed(labels), start=1):
            if (node := self._children.get((node, label))) is None:
                return
            yield ".".join(labels[-depth:]), node

    def _prefixes(self, node: int | None, path: str) -> Iterator[tuple[str, str]]:
        """Yield each path prefix that has a rule under the given host node, with its verdict."""
        prefix = ""
        for segment in [*PATH_SEGMENT_PATTERN.findall(path), ""]:
            verdicts = self._verdicts.get(node, {})
            tails = (
                verdicts
                if len(verdicts) <= len(segment)
                else (segment[:n] for n in range(len(segment) + 1))
            )
            for tail in tails:
                if tail in verdicts and segment.startswith(tail):
                    yield prefix + tail, verdicts[tail]
            if (
                not segment.endswith("/")
                or (node := self._children.get((node, segment))) is None
            ):
                return
            prefix += segment


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    bare_hosts: bool = True,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Match each URL against the rules and return its id, `host`, `path`, matched `rule` and `verdict`.

    Returns one row per input row, including duplicates and null ids. Host matching is ASCII case-insensitive and
    path matching is case-sensitive. With `bare_hosts`, credentials, port and trailing dot are stripped from the host
    so they cannot be used to bypass a rule. A null URL, or one without `://`, has an empty host and path. If no rule
    matches, `rule` is null and the verdict is `default`. Other columns are ignored, and empty input returns no rows.
    """
    trie = broadcast(pages.sparkSession, RuleTrie(rules))

    @F.arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = list(
            map(trie.value.longest_match, hosts.to_pylist(), paths.to_pylist())
        )
        return to_struct_array(
            rule=pa.array([rule for rule, _ in matches], pa.string()),
            verdict=pa.array(
                [verdict or default for _, verdict in matches], pa.string()
            ),
        )

    host, path = (
        F.regexp_extract(sanitize_text(url_column), URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    host = lower_ascii(_normalize_host(host) if bare_hosts else host)
    url_parts = pages.select(
        F.col(id_column).alias("id"), host.alias("host"), path.alias("path")
    )
    matched = url_parts.withColumn("match", match_rules("host", "path"))
    return matched.select(F.col("id").alias(id_column), "host", "path", "match.*")


def _normalize_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")
