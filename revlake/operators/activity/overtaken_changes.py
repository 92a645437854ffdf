"""Detect out-of-order changes, whose push order differs from their commit order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.model import FILE_KEY, is_well_formed
from revlake.plans.inversions import with_inversion_counts

_COMMIT_ORDER = ("committed_at", "change_id")
_PUSH_ORDER = ("pushed_at", *_COMMIT_ORDER)


def overtaken_changes(changes: DataFrame) -> DataFrame:
    """Return one row per well-formed change pushed out of order relative to another change to the same file.

    ``n_overtaking`` counts changes committed after it but pushed before it. A mirror applying pushes in arrival order
    would overwrite them with this change, and a stored history has to renumber them. ``n_overtaken`` counts changes
    committed before it but pushed after it, which its author may not have seen. Commit time ties are broken by change
    ID, changes pushed together are treated as in order, and duplicate deliveries count once.

    The inversion counts are exact and computed without generating pairs, so a file history that arrives in reverse
    costs the same as one that arrives in order.
    """
    pushes = changes.filter(is_well_formed()).select(
        "change_id", *FILE_KEY, "committed_at", "pushed_at"
    )
    return with_inversion_counts(pushes, FILE_KEY, _COMMIT_ORDER, _PUSH_ORDER).filter(
        "n_overtaking > 0 OR n_overtaken > 0"
    )
