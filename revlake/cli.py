"""Command-line interface with one subcommand per function in :mod:`revlake.queries`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date
from types import ModuleType

from revlake import queries
from revlake.session import build_session

_OPTION_HELP = {
    "at": "the moment, in UTC",
    "caution": "what a shift must explain, as a multiple of the logarithm of the number of days",
    "chunk_bytes": "the usual size of a chunk",
    "cutoff": "the first day that is forecast",
    "end": "the moment at which observation ends, in UTC",
    "files_per_batch": "the most files of the feed in one micro-batch",
    "horizon_days": "how many days are forecast",
    "keep_from": "the earliest moment that can still be checked out afterwards, in UTC",
    "least_similarity": "the least share of their lines that two texts have in common",
    "least_support": "how often a sequence must occur",
    "longest_delay_days": "how late a commit may be pushed before its date is taken for a wrong clock",
    "n_batches": "how many batches the pending push days are merged in",
    "new_at": "the later moment, in UTC",
    "old_at": "the earlier moment, in UTC",
    "places": "how many files are listed per repository",
    "run_lines": "the fewest lines that count as a copy",
    "store": "the folder in which the job keeps its tables from run to run (default: a new one in the shared folder)",
    "window_days": "how many days a window holds",
    "word": "the word to look for",
}


def main(
    argv: Sequence[str] | None = None,
    module: ModuleType = queries,
    option_help: Mapping[str, str] = _OPTION_HELP,
) -> None:
    """Run a query from ``module``. ``option_help`` maps the queries' keyword arguments to their help text."""
    options = vars(_build_parser(module, option_help).parse_args(argv))
    query = options.pop("query")
    data_dir = options.pop("data_dir")
    output = options.pop("output")
    result = query(build_session(f"revlake {query.__name__}"), data_dir, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _build_parser(
    module: ModuleType, option_help: Mapping[str, str]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=module.__package__, description="Run a query over a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(module, inspect.isfunction):
        if query.__module__ != module.__name__:
            continue
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; by default a preview is shown",
        )
        for option, default in (query.__kwdefaults__ or {}).items():
            parse = (
                type(default).fromisoformat
                if isinstance(default, date)
                else type(default)
            )
            help_text = (
                f"{option_help[option]} (default: {default})"
                if default
                else option_help[option]
            )
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                type=parse,
                default=default,
                help=help_text,
            )
    return parser
