"""Tests for content-based file kind classification."""

from __future__ import annotations

from revlake import queries
from revlake.operators.files.file_kind_guess import EXTENSIONS
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.tables import Capture, Tables


def test_every_non_empty_file_gets_extension_label_and_prediction(spark, data_dir):
    def get_kind_from_extension(path):
        kinds = (
            kind
            for kind, exts in EXTENSIONS.items()
            for ext in exts
            if path.lower().endswith(f".{ext}")
        )
        return next(kinds, None)

    files = [
        file_key
        for file_key, text in brute_force.get_latest_contents(
            Tables.read(data_dir)
        ).items()
        if text
    ]
    result = queries.file_kind_guess(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in result],
        [(repo_id, path, get_kind_from_extension(path)) for repo_id, path in files],
    )
    assert {row.guessed_kind for row in result} <= EXTENSIONS.keys()


def test_recall_per_kind_exceeds_90_percent_on_held_out_repos(spark, sample_root):
    predictions = queries.file_kind_guess(spark, str(sample_root / "sf0.1")).toPandas()
    recall = (
        (predictions.guessed_kind == predictions.named_kind)
        .groupby(predictions.named_kind)
        .mean()
    )
    assert len(recall) == 4 and recall.min() > 0.9


def test_repo_labels_do_not_leak_into_its_own_predictions(run):
    other_repo_captures = [
        Capture(n, "a.INI", "size = 4", repo_id=n) for n in range(2, 20)
    ]
    mislabeled = [Capture(100 + n, f"{n}.csv", "depth = 7") for n in range(200)]
    predictions = run(
        queries.file_kind_guess, captures=other_repo_captures + mislabeled
    )
    assert {row[2:] for row in predictions if row[0] == 1} == {("data", "settings")}
