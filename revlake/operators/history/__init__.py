"""Reports on how file content changes across revisions."""

from revlake.operators.history.change_dependencies import change_dependencies
from revlake.operators.history.change_line_diff import change_line_diff
from revlake.operators.history.chunk_savings import chunk_savings
from revlake.operators.history.edited_moves import edited_moves
from revlake.operators.history.files_as_of import files_as_of
from revlake.operators.history.history_gaps import history_gaps
from revlake.operators.history.line_blame import line_blame
from revlake.operators.history.line_survival import line_survival
from revlake.operators.history.monthly_repo_growth import monthly_repo_growth
from revlake.operators.history.release_lead_times import release_lead_times
from revlake.operators.history.renames import file_lineage, file_renames
from revlake.operators.history.restored_revisions import restored_revisions
from revlake.operators.history.revert_preview import revert_preview
from revlake.operators.history.snapshot_diff import snapshot_diff
from revlake.operators.history.version_bumps import version_bumps
from revlake.operators.history.word_history import word_history

__all__ = [
    "change_dependencies",
    "change_line_diff",
    "chunk_savings",
    "edited_moves",
    "file_lineage",
    "file_renames",
    "files_as_of",
    "history_gaps",
    "line_blame",
    "line_survival",
    "monthly_repo_growth",
    "release_lead_times",
    "restored_revisions",
    "revert_preview",
    "snapshot_diff",
    "version_bumps",
    "word_history",
]
