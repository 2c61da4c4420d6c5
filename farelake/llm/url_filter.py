"""URL allowlist and blocklist filtering without joining or shuffling the pages.

An entry matches a URL only if it equals a host suffix plus a path prefix. The lists have few
distinct shapes (host label count and path length), so each URL has few candidate keys. A Bloom
filter cascade over the keys of all URLs tests membership exactly. Uses only DataFrame functions.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from farelake.llm.bloom_cascade import (
    MAX_LEVEL_BYTES,
    BloomCascade,
    FilterTooLargeError,
)
from farelake.llm.columns import collection_literal, sanitize_text
from farelake.operators.joins import lookup_join
from farelake.storage.scratch import materialize

# Hostname keywords that indicate gambling, adult, pill, advertising and spam sites.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SHAPES_SCHEMA = "array<struct<list: string, labels: int, path_length: int>>"
_HOST_LIST = "host"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    max_level_bytes: int = MAX_LEVEL_BYTES,
) -> DataFrame:
    """Classify each row's URL, returning page_id, host, path, rule and verdict (allow or block).

    `rules` has host, path and verdict. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest match wins, and ties resolve to block. If no rule matches,
    rule is null and the URL is blocked if its host or a parent domain is a `host` in
    `blocked_hosts`. Falls back to an equivalent join if the filter would exceed `max_level_bytes`.

    A null URL or one without `://` has an empty host and path, and is allowed. Entries without a
    host or with an unknown verdict are ignored, and a null path matches every path. Duplicate rows
    each get a verdict, other columns are ignored, and empty input returns an empty result.
    """
    urls_df = pages.select(
        col(id_column).alias("page_id"), *_parse_host_and_path(url_column)
    )
    entries_df = materialize(_build_rule_entries(rules, blocked_hosts))
    shapes = _collect_rule_shapes(entries_df)
    candidates = _build_candidates(shapes)
    rule_keys_df = entries_df.select(
        _lookup_key(col("list"), concat("host", "path")).alias("key")
    )
    candidate_keys_df = urls_df.select(explode(candidates["key"]).alias("key"))
    try:
        cascade = BloomCascade.of(
            rule_keys_df,
            candidate_keys_df,
            pages.count() * len(shapes),
            max_level_bytes,
        )
        matches = F.filter(
            candidates, lambda candidate: cascade.contains(candidate["key"])
        )
        matched_df = urls_df.withColumn("fitting", matches)
    except FilterTooLargeError:
        matched_df = _join_matching_candidates(urls_df, candidates, rule_keys_df)
    best_rule = array_max(
        F.filter("fitting", lambda entry: entry["list"] != _HOST_LIST)
    )
    host_verdict = when(size("fitting") > 0, "block").otherwise("allow")
    return matched_df.select(
        *urls_df.columns,
        best_rule["entry"].alias("rule"),
        coalesce(best_rule["list"], host_verdict).alias("verdict"),
    )


def find_hosts_with_keywords(
    pages: DataFrame, keywords: Sequence[str] = BLOCKED_WORDS, url_column: str = "url"
) -> DataFrame:
    """Build a blocklist of each distinct `host` whose name contains a keyword as a whole word."""
    pattern = rf"(?<![a-z])(?:{'|'.join(map(re.escape, keywords))})(?![a-z])"
    host, _ = _parse_host_and_path(url_column)
    return (
        pages.select(host)
        .filter(col("host").rlike(pattern) & lit(bool(keywords)))
        .distinct()
    )


def _join_matching_candidates(
    urls_df: DataFrame, candidates: Column, rule_keys_df: DataFrame
) -> DataFrame:
    """Add matching candidates as `fitting`, handling join skew from hot hosts and duplicate URLs."""
    url_keys = ["host", "path"]
    candidates_df = (
        urls_df.select(url_keys).distinct().withColumn("candidate", explode(candidates))
    )
    keyed_df = candidates_df.withColumn("key", col("candidate.key"))
    matches_by_url = lookup_join(
        keyed_df, rule_keys_df.distinct(), ["key"], "path", "inner"
    ).groupBy(url_keys)
    matches_df = materialize(
        matches_by_url.agg(collect_list("candidate").alias("fitting"))
    )
    return lookup_join(urls_df, matches_df, url_keys, "page_id")


def _parse_host_and_path(url_column: str) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(sanitize_text(url_column), _URL_PATTERN, group)
        for group in (1, 2)
    )
    return _lower_ascii(host).alias("host"), path.alias("path")


def _lower_ascii(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _build_rule_entries(rules: DataFrame, blocked_hosts: DataFrame | None) -> DataFrame:
    """Combine the rules and blocked hosts into one DataFrame of list, host and path."""
    host = _lower_ascii(col("host")).alias("host")
    entries_df = rules.filter(col("verdict").isin("allow", "block")).select(
        col("verdict").alias("list"), host, sanitize_text("path").alias("path")
    )
    if blocked_hosts is not None:
        entries_df = entries_df.union(
            blocked_hosts.select(lit(_HOST_LIST), host, lit(""))
        )
    absolute_path = regexp_replace("path", "^(?=[^/])", "/")
    return entries_df.filter(col("host") != "").withColumn("path", absolute_path)


def _collect_rule_shapes(entries_df: DataFrame) -> list[dict]:
    """Collect the distinct combinations of list, host label count and path length."""
    label_count = size(split("host", r"\.")).alias("labels")
    shapes_df = entries_df.select(
        "list", label_count, length("path").alias("path_length")
    ).distinct()
    return [row.asDict() for row in shapes_df.collect()]


def _build_candidates(shapes: list[dict]) -> Column:
    """Build one candidate per shape from a row's host and path. Greater structs take precedence."""

    def build_candidate(shape: Column) -> Column:
        host_suffix = call_function(
            "substring_index", col("host"), lit("."), -shape["labels"]
        )
        entry = concat(host_suffix, substring("path", 1, shape["path_length"]))
        return struct(
            length(entry).alias("length"),
            shape["list"].alias("list"),
            entry.alias("entry"),
            _lookup_key(shape["list"], entry).alias("key"),
        )

    return transform(collection_literal(shapes, _SHAPES_SCHEMA), build_candidate)


def _lookup_key(list_name: Column, entry: Column) -> Column:
    return concat(list_name, lit(" "), entry)
