"""Filter URLs with a blocklist and allow/block rules, either of which may be too large to broadcast.

Blocklisted URLs and rules are both stored as keyed *entries*. A page has one lookup key for its canonical URL and one
for each way a rule could match it. A Bloom filter over the entries rules out most pages map-side. Only keys that pass
it are shuffled, to a hash join with the entries that removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    split,
    struct,
    transform,
    when,
)

from revlake.functions.text import ascii_lower
from revlake.llm.bloom import BlockedBloomFilter
from revlake.llm.urls import canonicalize_url, extract_host, extract_path
from revlake.plans.salting import look_up
from revlake.session import materialize

ALLOW, BLOCK = "allow", "block"


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: DataFrame | None = None,
    *,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Return ``host``, ``path``, ``rule``, ``verdict`` and ``is_listed`` for each ``page_id`` and ``url``.

    ``blocklist`` holds the ``url`` of each blocked page, with or without a scheme; URLs are compared by
    ``canonical_url``. Each row of ``rules`` has a ``verdict`` (``allow`` or ``block``), a ``host``, and a ``path``
    that is empty or starts with a slash. A rule matches URLs on that host or its subdomains with that path prefix.

    The longest matching rule sets the verdict and is returned as its concatenated host and path; ``block`` wins ties.
    If no rule matches, blocklisted pages are blocked and all others are allowed.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed. Each input row produces one output
    row, including duplicates and rows with a null id. Null or duplicate entries have no effect, and a null rule path
    is treated as empty. Rules without a host or a valid verdict are ignored, as are extra columns. URLs are never
    truncated. Empty ``pages`` gives an empty result, and with no entries every page is allowed.
    """
    entries = _build_url_entries(blocklist)
    keys = array(_url_key(col("canonical_url")))
    if rules is not None:
        rules = _filter_valid_rules(rules)
        entries = entries.unionByName(_build_rule_entries(rules))
        keys = concat(keys, _candidate_rule_keys(rules))
    entries = materialize(entries)
    bloom = BlockedBloomFilter(entries, max_bytes=max_filter_bytes)

    url = col("url")
    # Checkpoint so each URL is parsed and probed only once, and row ids stay stable if later stages are recomputed.
    probed = materialize(
        pages.select("page_id", url)
        .withColumns(
            {
                "host": extract_host(url),
                "path": extract_path(url),
                "canonical_url": canonicalize_url(url),
            }
        )
        .withColumn("keys", array_distinct(array_compact(keys)))
        .withColumn("passes", bloom.may_contain(col("keys")))
        .withColumn("keys", F.filter("keys", lambda _, index: col("passes")[index]))
        .withColumn("row_no", monotonically_increasing_id())
        .drop("url", "passes")
    )
    is_bloom_miss = array_size("keys") == 0
    with_matches = _join_exact_matches(
        probed.filter(~is_bloom_miss), entries
    ).unionByName(probed.filter(is_bloom_miss), allowMissingColumns=True)
    is_listed = coalesce("is_listed", lit(False))
    return with_matches.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", when(is_listed, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        is_listed.alias("is_listed"),
        "canonical_url",
    )


def _join_exact_matches(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each candidate page to its exact key matches. The join is salted because broad rules create hot keys."""
    candidate_keys = candidates.select("row_no", explode("keys").alias("key"))
    matches = look_up(
        candidate_keys, entries.hint("shuffle_hash"), ["key"], spread_by=["row_no"]
    )
    page_matches = matches.groupBy("row_no").agg(
        F.max("fit").alias("fit"), bool_or(col("fit").isNull()).alias("is_listed")
    )
    return candidates.drop("keys").join(page_matches, "row_no", "left")


def _build_url_entries(blocklist: DataFrame) -> DataFrame:
    url = col("url")
    with_scheme = when(url.rlike(r"^[\w+.-]*://"), url).otherwise(
        concat(lit("://"), url)
    )
    keys = (
        blocklist.select(_url_key(canonicalize_url(with_scheme)).alias("key"))
        .distinct()
        .dropna()
    )
    return keys.withColumn(
        "fit", lit(None).cast("struct<length: int, verdict: string, rule: string>")
    )


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    valid_rules = rules.filter((host != "") & col("verdict").isin(ALLOW, BLOCK))
    return valid_rules.select("verdict", host.alias("host"), path.alias("path"))


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    rule = concat("host", "path")
    rule_match = struct(length(rule).alias("length"), "verdict", rule.alias("rule"))
    return rules.groupBy(_rule_key(col("host"), col("path")).alias("key")).agg(
        F.max(rule_match).alias("fit")
    )


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Build lookup keys by truncating a page's host and path to each rule *shape*: (host label count, path length).

    The number of distinct shapes depends on rule length, not on the number of rules.
    """
    shapes = (
        rules.select(array(array_size(split("host", r"\.")), length("path")))
        .distinct()
        .collect()
    )
    return transform(
        lit(sorted(shape for shape, in shapes)).cast("array<array<int>>"),
        lambda shape: _rule_key(
            call_function("substring_index", col("host"), lit("."), -shape[0]),
            left("path", shape[1]),
        ),
    )


def _url_key(canonical_url: Column) -> Column:
    return concat(lit("#"), canonical_url)


def _rule_key(host: Column, path: Column) -> Column:
    """Build a rule's join key. Hosts and paths never contain ``?`` or ``#``, so distinct entries cannot collide."""
    return concat(host, lit("?"), path)
