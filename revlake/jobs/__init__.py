"""Batch jobs that maintain stored tables. Each can be interrupted at any point and safely rerun."""

from revlake.jobs.branch_merge import BranchMerge
from revlake.jobs.change_feed_load import FeedLoad
from revlake.jobs.current_files_merge import CurrentFiles
from revlake.jobs.file_history_merge import FileHistory
from revlake.jobs.file_manifest_load import FileLoad
from revlake.jobs.history_prune import TextStore
from revlake.jobs.history_rewrite import HistoryRewrite
from revlake.jobs.revision_pack import RevisionPack
from revlake.jobs.search_index_merge import SearchIndex

__all__ = [
    "BranchMerge",
    "CurrentFiles",
    "FeedLoad",
    "FileHistory",
    "FileLoad",
    "HistoryRewrite",
    "RevisionPack",
    "SearchIndex",
    "TextStore",
]
