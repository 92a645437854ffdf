"""Track files across renames, which appear in the change feed only as a delete and an add with identical content.

Both reports deduplicate well-formed changes, keeping the highest change ID per path and commit. Commits are
ordered by commit time, then push time. Content is reduced to digests before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from revlake.functions.text import digest
from revlake.model import COMMIT_KEY, FILE_KEY, is_well_formed
from revlake.plans.components import connected_components
from revlake.plans.latest import get_latest_by_key
from revlake.plans.salting import look_up
from revlake.plans.timeline import (
    along_timelines,
    first_row,
    last_row,
    previous_row,
    row_number,
    running_max,
)
from revlake.session import materialize

_COMMIT_ORDER = ("committed_at", "pushed_at")


def file_renames(changes: DataFrame) -> DataFrame:
    """Return one row per delete/add pair with identical content in the same commit.

    A delete's content comes from the previous change to its path. Empty content can match, but null cannot. If a commit
    deletes or adds the same content at several paths, they are paired in byte order of path and any extras stay unpaired.
    """
    return _match_renames(_annotate_changes(changes))


def file_lineage(changes: DataFrame) -> DataFrame:
    """Return each change with the change that created its file, the file's latest path, and its rename count so far.

    An edit or delete continues the previous change to its path unless that was a delete, and a rename's add continues
    its delete. A continuous run of changes at one path is a *segment* (the ``stay`` column). Segments are assigned with
    a window, so only the renames between them need a graph search, regardless of history length.
    """
    annotated = _annotate_changes(changes)
    segment_start = when(~col("continues"), struct(*_COMMIT_ORDER, "change_id"))
    with_start = along_timelines(
        annotated.withColumn("opens", segment_start),
        FILE_KEY,
        _COMMIT_ORDER,
        opened=running_max("opens"),
    )
    segmented = materialize(
        with_start.select(
            "change_id",
            *FILE_KEY,
            *_COMMIT_ORDER,
            col("opened.change_id").alias("stay"),
        )
    )

    renames = _match_renames(annotated).select(
        col("delete_change_id").alias("change_id"), col("add_change_id").alias("b")
    )
    lineages = connected_components(
        renames.join(segmented, "change_id").withColumnRenamed("stay", "a")
    )
    # A segment can only be renamed after its first commit, so no two segments of a lineage start in the same commit.
    segments = materialize(
        lineages.toDF("change_id", "lineage").join(segmented, "change_id")
    )
    segment_lineage = along_timelines(
        segments,
        ["lineage"],
        _COMMIT_ORDER,
        first=first_row("stay"),
        last=last_row("path"),
        stay_no=row_number(),
    )
    return look_up(
        segmented,
        segment_lineage.select("stay", "first", "last", "stay_no"),
        ["stay"],
        ["change_id"],
        "left",
    ).select(
        "change_id",
        *FILE_KEY,
        coalesce("first.stay", "stay").alias("origin_change_id"),
        coalesce("last.path", "path").alias("latest_path"),
        coalesce(col("stay_no") - 1, lit(0)).alias("n_renames"),
    )


def get_unpaired_changes(changes: DataFrame, **content_exprs: Column) -> DataFrame:
    """Return text deletes and adds not matched as renames, evaluating ``content_exprs`` on that text as ``content``."""
    annotated = _annotate_changes(changes, **content_exprs)
    paired_ids = _match_renames(annotated.drop(*content_exprs)).select(
        explode(array("delete_change_id", "add_change_id"))
    )
    return annotated.dropna(subset="moved").join(
        paired_ids.toDF("change_id"), "change_id", "left_anti"
    )


def _annotate_changes(changes: DataFrame, **content_exprs: Column) -> DataFrame:
    """Flag whether each change ``continues`` the previous one, and set ``moved`` to the digest it adds or deletes."""
    change_type, content_exprs = col("change_type"), {
        "moved": digest(col("content")),
        **content_exprs,
    }
    written_cols = {
        name: when(change_type != "delete", expr)
        for name, expr in content_exprs.items()
    }
    valid_changes = (
        changes.filter(is_well_formed()).withColumns(written_cols).drop("content")
    )
    deduplicated = along_timelines(
        valid_changes,
        FILE_KEY,
        _COMMIT_ORDER,
        merge=lambda df, keys: get_latest_by_key(df, keys, ["change_id"]),
        before=previous_row("change_type", *content_exprs),
    )
    is_continuation = (change_type != "add") & (
        coalesce("before.change_type", lit("delete")) != "delete"
    )
    is_add = change_type == "add"
    is_delete = change_type == "delete"
    moved_cols = {
        name: when(is_add, col(name)).when(is_delete, col("before")[name])
        for name in content_exprs
    }
    return materialize(
        deduplicated.withColumns({"continues": is_continuation, **moved_cols}).drop(
            "before"
        )
    )


def _match_renames(annotated: DataFrame) -> DataFrame:
    """Match deletes to adds by row number, so duplicate content does not produce extra pairs."""
    match_keys = [*COMMIT_KEY, "moved"]
    numbered = along_timelines(
        annotated.dropna(subset="moved"),
        [*match_keys, "change_type"],
        ["path"],
        place=row_number(),
    )
    change = struct("change_id", "path")
    old, new = (
        F.max(when(col("change_type") == change_type, change))
        for change_type in ("delete", "add")
    )
    pairs = numbered.groupBy(*match_keys, "place").agg(
        old.alias("old"), new.alias("new")
    )
    return pairs.dropna(subset=["old", "new"]).select(
        "repo_id",
        "committed_at",
        col("old.change_id").alias("delete_change_id"),
        col("new.change_id").alias("add_change_id"),
        col("old.path").alias("old_path"),
        col("new.path").alias("new_path"),
    )
