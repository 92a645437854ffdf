"""Reports on activity over time and across files and repositories. They read the change feed without file content."""

from revlake.operators.activity.activity_shifts import activity_shifts
from revlake.operators.activity.cache_hit_curve import cache_hit_curve, reuse_distances
from revlake.operators.activity.co_change import co_change_groups, co_changed_files
from revlake.operators.activity.commit_log import commit_log
from revlake.operators.activity.edit_sequences import edit_sequences
from revlake.operators.activity.feed_completeness import feed_completeness
from revlake.operators.activity.file_centrality import file_centrality
from revlake.operators.activity.file_hotspots import file_hotspots
from revlake.operators.activity.overtaken_changes import overtaken_changes
from revlake.operators.activity.owner_activity_totals import owner_activity_totals
from revlake.operators.activity.repo_activity_forecast import repo_activity_forecast
from revlake.operators.activity.rolling_active_estimate import rolling_active_estimate

__all__ = [
    "activity_shifts",
    "cache_hit_curve",
    "co_change_groups",
    "co_changed_files",
    "commit_log",
    "edit_sequences",
    "feed_completeness",
    "file_centrality",
    "file_hotspots",
    "overtaken_changes",
    "owner_activity_totals",
    "repo_activity_forecast",
    "reuse_distances",
    "rolling_active_estimate",
]
