"""Detect line ranges duplicated across files in the same repository."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count_if,
    dense_rank,
    element_at,
    lag,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from revlake.functions.text import (
    digest,
    split_lines,
    strip_padding,
    strip_byte_order_mark,
)
from revlake.model import (
    FILE_KEY,
    changes_to_revisions,
    get_existing_files,
    is_well_formed,
)
from revlake.plans.joins import KeyFilter
from revlake.plans.salting import look_up
from revlake.session import materialize

_RUN_KEY = ["repo_id", "digest"]
_DIGEST_BYTES = 16


def cloned_blocks(changes: DataFrame, run_lines: int = 5) -> DataFrame:
    """Find blocks of lines shared between files in the same repository after applying ``changes``.

    Lines are trimmed and empty lines are skipped. A *run* is ``run_lines`` consecutive lines, and a *block* is a maximal
    sequence of overlapping shared runs. It spans ``first_line_no`` to ``last_line_no`` and has ``n_lines`` non-empty
    lines. ``other_path`` is the first other file, by path, containing the block's first run, at ``other_line_no``.

    Runs are shuffled as digests and files are never compared pairwise. Only the first two files per run are needed, and
    each task selects them before the shuffle, so a license header in every file costs no more than any other lines.
    """
    if run_lines < 1:
        raise ValueError(f"run_lines must be positive, not {run_lines}")
    files = get_existing_files(changes_to_revisions(changes.filter(is_well_formed())))
    runs = materialize(_extract_line_runs(files, run_lines)).select(
        *FILE_KEY, posexplode("runs").alias("place", "run")
    )
    runs = runs.select(*FILE_KEY, "place", "run.*")
    first_files = materialize(_find_first_two_files_per_run(runs))
    shared_runs = look_up(
        KeyFilter(first_files, _RUN_KEY).passed(runs),
        first_files,
        _RUN_KEY,
        spread_by=["path"],
    )

    file_window = Window.partitionBy(*FILE_KEY).orderBy("place")
    position = col("place")
    other_location = min_by(
        when(col("path") == col("least.path"), col("second")).otherwise(col("least")),
        position,
    )
    return (
        shared_runs.withColumn(
            "is_apart", position - lag(position).over(file_window) >= run_lines
        )
        .withColumn("block", count_if("is_apart").over(file_window))
        .groupBy(*FILE_KEY, "block")
        .agg(
            F.min("first_line_no").alias("first_line_no"),
            F.max("last_line_no").alias("last_line_no"),
            (F.max(position) - F.min(position) + run_lines)
            .cast("long")
            .alias("n_lines"),
            other_location["path"].alias("other_path"),
            other_location["line_no"].alias("other_line_no"),
        )
        .drop("block")
    )


def _extract_line_runs(files: DataFrame, run_lines: int) -> DataFrame:
    def to_numbered_line(line: Column, index: Column) -> Column:
        return struct(
            strip_padding(line).alias("text"), (index + 1).cast("long").alias("no")
        )

    def build_run(start: Column) -> Column:
        lines = F.slice("lines", start, run_lines)
        run_digest = substring(
            digest(array_join(lines["text"], "\n")), 1, _DIGEST_BYTES
        )
        first, last = (element_at(lines, index)["no"] for index in (1, -1))
        return struct(
            run_digest.alias("digest"),
            first.alias("first_line_no"),
            last.alias("last_line_no"),
        )

    lines = transform(
        split_lines(strip_byte_order_mark(col("content"))), to_numbered_line
    )
    n_runs = array_size("lines") - run_lines + 1
    runs = when(n_runs > 0, transform(sequence(lit(1), n_runs), build_run))
    return files.withColumn(
        "lines", F.filter(lines, lambda line: line["text"] != "")
    ).select(*FILE_KEY, runs.alias("runs"))


def _find_first_two_files_per_run(runs: DataFrame) -> DataFrame:
    """Return each shared run's earliest location in its first two files by path, as ``least`` and ``second``."""
    location = struct("path", "line_no")
    return (
        runs.withColumn(
            "rank", dense_rank().over(Window.partitionBy(*_RUN_KEY).orderBy("path"))
        )
        .filter(col("rank") <= 2)
        .groupBy(*_RUN_KEY, "path")
        .agg(F.min("first_line_no").alias("line_no"))
        .groupBy(*_RUN_KEY)
        .agg(F.min(location).alias("least"), F.max(location).alias("second"))
        .filter(col("least") != col("second"))
    )
