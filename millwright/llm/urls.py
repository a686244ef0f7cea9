"""URL filtering with a trie over reversed host labels and path segments."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.batches import add_columns, broadcast_value
from millwright.llm.frames import ascii_lower, index_range, salted_join

ALLOW, BLOCK = "allow", "block"

# In each Python worker, the trie uses about 30 times as much memory as the raw rules.
MAX_TRIE_RULE_BYTES = 4 * 2**20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(slots=True)
class _Node:
    """A trie node. Children are keyed by host label or by path segment, whose trailing slash prevents key collisions."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    # Rules that terminate at this node, keyed by the part of their path after the last slash.
    endings: dict[str, tuple[str, str]] | None = None


class RuleTrie:
    """A trie of (host, path, verdict) rules. Lookup time is independent of the number of rules."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]) -> None:
        self._root, self._longest_ending = _Node(), 0
        for host, path, verdict in rules:
            *segments, last_segment = path.split("/")
            node = self._root
            for key in (
                *reversed(host.split(".")),
                *(f"{segment}/" for segment in segments),
            ):
                node = node.children.setdefault(key, _Node())
            node.endings = node.endings or {}
            node.endings[last_segment] = max(
                node.endings.get(last_segment, ()), (verdict, host + path)
            )
            self._longest_ending = max(self._longest_ending, len(last_segment))

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """Return the verdict and text of the longest matching rule, or None. On a tie, block takes precedence."""
        matches = (
            rule
            for host_node in self._sites(host)
            for rule in self._along_path(host_node, path)
        )
        return max(matches, key=lambda rule: (len(rule[1]), rule), default=None)

    def _sites(self, host: str) -> Iterator[_Node]:
        node = self._root
        for label in reversed(host.split(".")):
            if not (node := node.children.get(label)):
                return
            yield node

    def _along_path(self, node: _Node, path: str) -> Iterator[tuple[str, str]]:
        for segment in path.split("/"):
            if node.endings:
                prefixes = (
                    segment[:length]
                    for length in range(min(len(segment), self._longest_ending) + 1)
                )
                yield from filter(None, map(node.endings.get, prefixes))
            if not (node := node.children.get(f"{segment}/")):
                return


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url_column: str = "url",
    max_trie_bytes: int = MAX_TRIE_RULE_BYTES,
) -> DataFrame:
    """Add each URL's `host` and `path`, its longest matching `rule`, and the `verdict` (allow or block).

    `rules` has the columns host, path and verdict. A rule matches its host and all subdomains if its path is a prefix
    of the URL's path. If no rule matches, `rule` is null and the verdict is `default`. Hosts are ASCII-lowercased and
    otherwise compared verbatim, including the port. Rule sets of up to `max_trie_bytes` are broadcast as a trie to
    avoid shuffling the pages; larger ones fall back to a join on host, with the same result.

    A null URL, or one without `://`, has an empty host and path and gets the default verdict. Duplicate rows are
    preserved. Rules without a host are ignored, a null path is treated as empty, and any verdict other than allow is
    treated as block.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW!r} or {BLOCK!r}")
    host, path = (
        F.coalesce(
            F.regexp_extract(url_column, _HOST_AND_PATH_PATTERN, group), F.lit("")
        )
        for group in (1, 2)
    )
    parsed_pages = pages.withColumns({"host": ascii_lower(host), "path": path})
    rules = rules.filter(F.col("host") != "").select(
        ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        F.when(F.col("verdict") == ALLOW, ALLOW).otherwise(BLOCK).alias("verdict"),
    )
    if (
        rules.agg(F.sum(F.octet_length(F.concat("host", "path")))).first()[0] or 0
    ) > max_trie_bytes:
        return _match_rules_by_join(parsed_pages, rules, default)
    get_trie = broadcast_value(pages.sparkSession, RuleTrie(rules.collect()))
    match_schema = "rule string, verdict string"
    return add_columns(
        parsed_pages,
        ["path", "host"],
        match_schema,
        lambda: partial(_match_rules_by_trie, get_trie(), default),
    )


def _match_rules_by_trie(
    trie: RuleTrie, default: str, paths: pa.Array, hosts: pa.Array
) -> tuple[tuple, tuple]:
    matches = (
        trie.match(host, path) or (default, None)
        for host, path in zip(hosts.to_pylist(), paths.to_pylist())
    )
    verdicts, rules = zip(*matches)
    return rules, verdicts


def _match_rules_by_join(pages: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    """Match rules by exploding each distinct URL into (host suffix, path prefix) keys and joining the rules on them."""
    page_rows = pages.drop("rule", "verdict").select(
        F.struct("*").alias("row"), F.struct("host", "path").alias("url")
    )
    url_counts = page_rows.groupBy("url").agg(F.count("*").alias("n_rows"))
    url_keys = url_counts.select(
        "url",
        F.explode(_candidate_rule_keys(F.col("url.host"), F.col("url.path"))).alias(
            "node"
        ),
    )
    rule_text = F.concat("host", "path")
    keyed_rules = rules.select(
        F.struct(
            "host", F.regexp_extract("path", r"(?s)^.*/", 0).alias("folder")
        ).alias("node"),
        F.struct(F.length(rule_text), "verdict", rule_text.alias("rule")).alias("fit"),
        "path",
    )
    key_counts = url_keys.groupBy("node").agg(F.count("*").alias("n_rows"))
    candidates = salted_join(
        url_keys, keyed_rules.join(key_counts, "node"), "node", F.col("url")
    )
    best_matches = (
        candidates.filter(F.col("url.path").startswith(F.col("path")))
        .groupBy("url")
        .agg(F.max("fit").alias("fit"))
    )
    joined = salted_join(
        page_rows, url_counts.join(best_matches, "url", "left"), "url", F.to_json("row")
    )
    return joined.select(
        "row.*", "fit.rule", F.coalesce("fit.verdict", F.lit(default)).alias("verdict")
    )


def _candidate_rule_keys(host: Column, path: Column) -> Column:
    def keys_for_host(host_suffix: Column) -> Column:
        return F.transform(
            path_prefixes,
            lambda prefix: F.struct(host_suffix.alias("host"), prefix.alias("folder")),
        )

    def substring_index(text: Column, separator: str, count: Column) -> Column:
        return F.call_function("substring_index", text, F.lit(separator), count)

    depths = index_range(F.regexp_count(path, F.lit("/")))
    path_prefixes = F.array_prepend(
        F.transform(
            depths,
            lambda depth: F.concat(substring_index(path, "/", depth + 1), F.lit("/")),
        ),
        "",
    )
    label_indices = index_range(F.regexp_count(host, F.lit(r"\.")) + 1)
    return F.flatten(
        F.transform(
            label_indices, lambda i: keys_for_host(substring_index(host, ".", -1 - i))
        )
    )
