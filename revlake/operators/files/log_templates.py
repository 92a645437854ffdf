"""Extract message templates from committed log files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from revlake.functions.paths import extension
from revlake.functions.text import (
    PADDING_CHARS,
    digest,
    split_lines,
    strip_byte_order_mark,
)
from revlake.model import FILE_KEY, get_latest_captures
from revlake.plans.salting import look_up, with_group_totals
from revlake.session import materialize

WILDCARD = "<*>"

_NODE_KEY = ["n_tokens", "route"]


def log_templates(
    captures: DataFrame, depth: int = 3, most_branches: int = 100
) -> DataFrame:
    """Extract line templates from all current ``.log`` files using a prefix tree, as in Drain (He et al., 2017).

    Lines are tokenized on padding characters, and tokens containing an ASCII digit are masked as :data:`WILDCARD`. Lines
    are grouped by token count, then by each of their first ``depth`` tokens. A token gets its own branch if it occurs in
    at least two of the node's lines and at least ``1 / most_branches`` of them; other lines take the wildcard branch. A
    leaf's ``template`` keeps the tokens that match across all its lines and has wildcards elsewhere. Unlike in Drain,
    the result is independent of line order.

    ``n_lines`` counts a template's lines and ``n_variants`` its distinct masked lines. ``repo_id``, ``path`` and
    ``line_no`` locate its first occurrence in sort order. Every step pre-aggregates before the shuffle, so no task
    has to collect all of a node's lines.
    """
    if min(depth, most_branches) < 1:
        raise ValueError(
            f"depth and most_branches must be positive, not {depth} and {most_branches}"
        )
    variants = materialize(_aggregate_distinct_lines(captures))
    variants = variants.withColumns(
        {"n_tokens": array_size("tokens"), "head": F.slice("tokens", 1, depth)}
    )
    prefixes = variants.groupBy("n_tokens", "head").agg(
        F.sum("n_lines").alias("n_lines")
    )
    leaf_id = digest(concat_ws(" ", *_NODE_KEY)).alias("leaf")
    leaves = _assign_routes(prefixes, depth, most_branches).select(
        "n_tokens", "head", leaf_id
    )
    clustered = materialize(
        look_up(variants, leaves, ["n_tokens", "head"], spread_by=["tokens"])
    )

    template_token = when(F.min("token") == F.max("token"), F.min("token")).otherwise(
        WILDCARD
    )
    template = array_join(
        sort_array(collect_list(struct("position", "token")))["token"], " "
    )
    templates = (
        clustered.select("leaf", posexplode("tokens").alias("position", "token"))
        .groupBy("leaf", "position")
        .agg(template_token.alias("token"))
        .groupBy("leaf")
        .agg(template.alias("template"))
    )
    totals = clustered.groupBy("leaf").agg(
        F.sum("n_lines").alias("n_lines"),
        count("*").alias("n_variants"),
        F.min("example").alias("example"),
    )
    return templates.join(totals, "leaf").select(
        "template", "n_lines", "n_variants", "example.*"
    )


def _aggregate_distinct_lines(captures: DataFrame) -> DataFrame:
    """Return one row per distinct ``tokens`` array, with its ``n_lines`` count and an ``example`` location."""

    def mask_token(token: Column) -> Column:
        return when(token.rlike("[0-9]"), WILDCARD).otherwise(token)

    logs = get_latest_captures(
        captures.filter(extension(col("path")) == "log"), content=col("content")
    )
    lines = logs.select(
        *FILE_KEY,
        posexplode(split_lines(strip_byte_order_mark(col("content")))).alias(
            "no", "line"
        ),
    )
    tokens = transform(
        regexp_extract_all("line", lit(f"[^{PADDING_CHARS}]+"), 0), mask_token
    )
    location = struct(*FILE_KEY, (col("no") + 1).cast("long").alias("line_no"))
    non_blank_lines = lines.filter(col("line").rlike(f"[^{PADDING_CHARS}]")).withColumn(
        "tokens", tokens
    )
    return non_blank_lines.groupBy("tokens").agg(
        count("*").alias("n_lines"), F.min(location).alias("example")
    )


def _assign_routes(prefixes: DataFrame, depth: int, most_branches: int) -> DataFrame:
    """Assign each distinct line prefix a ``route``, its path through the prefix tree."""
    prefixes = prefixes.withColumn("route", array().cast("array<string>"))
    sum_lines = (F.sum, "n_lines")
    has_branch = (col("with_token") >= 2) & (
        col("with_token") * most_branches >= col("in_node")
    )
    for level in range(depth):
        prefixes = materialize(prefixes.withColumn("token", get("head", level)))
        token_counts = prefixes.groupBy(*_NODE_KEY, "token").agg(
            F.sum("n_lines").alias("n_lines")
        )
        with_totals = with_group_totals(
            token_counts, _NODE_KEY, ["token"], in_node=sum_lines
        ).withColumnRenamed("n_lines", "with_token")
        branches = with_totals.filter(has_branch).select(
            *_NODE_KEY, "token", col("token").alias("branch")
        )
        with_branches = look_up(
            prefixes, branches, [*_NODE_KEY, "token"], spread_by=["head"], how="left"
        )
        route = array_append("route", coalesce("branch", lit(WILDCARD)))
        prefixes = with_branches.withColumn("route", route).drop("branch")
    return prefixes
