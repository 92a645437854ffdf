"""Reports on repository contents, based on the latest version of each file."""

from revlake.operators.files.cloned_blocks import cloned_blocks
from revlake.operators.files.code_search import code_search
from revlake.operators.files.file_kind_guess import file_kind_guess
from revlake.operators.files.file_size_percentiles import file_size_percentiles
from revlake.operators.files.file_version_summary import file_version_summary
from revlake.operators.files.folder_checksums import folder_checksums
from revlake.operators.files.folder_inventory import folder_inventory
from revlake.operators.files.line_ending_audit import line_ending_audit
from revlake.operators.files.log_templates import log_templates
from revlake.operators.files.path_collisions import path_collisions
from revlake.operators.files.readme_catalog import readme_catalog
from revlake.operators.files.repo_inventory import repo_inventory
from revlake.operators.files.text_inventory import text_inventory
from revlake.operators.files.version_labels import version_labels

__all__ = [
    "cloned_blocks",
    "code_search",
    "file_kind_guess",
    "file_size_percentiles",
    "file_version_summary",
    "folder_checksums",
    "folder_inventory",
    "line_ending_audit",
    "log_templates",
    "path_collisions",
    "readme_catalog",
    "repo_inventory",
    "text_inventory",
    "version_labels",
]
