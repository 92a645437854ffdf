"""Run queries in a simulated cluster deployment where the package is installed only on the driver."""

from __future__ import annotations

import os
import subprocess
import sys
from collections.abc import Sequence
from pathlib import Path
from types import ModuleType

import revlake

_JOB_SCRIPT = """
import importlib, importlib.util, sys
package_root, module, folder, *names = sys.argv[1:]
sys.path.insert(0, package_root)
from revlake.session import build_session
{setup}

spark = build_session("job", {{"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}})
assert not spark.sparkContext.range(1).map(lambda _: importlib.util.find_spec("revlake") is not None).first()
for name in names:
    assert getattr(importlib.import_module(module), name)(spark, folder).collect(), name
"""


def run_without_the_package_on_workers(
    module: ModuleType,
    query_names: Sequence[str],
    data_dir: str,
    working_dir: Path,
    setup: str = "",
) -> None:
    """Run the queries in a subprocess and assert that each returns rows. ``setup`` is a statement to run first."""
    arguments = [
        Path(revlake.__file__).parents[1],
        module.__name__,
        data_dir,
        *query_names,
    ]
    command = [sys.executable, "-c", _JOB_SCRIPT.format(setup=setup), *arguments]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    job = subprocess.run(
        command,
        cwd=working_dir,
        env=environment,
        capture_output=True,
        text=True,
        timeout=900,
    )
    assert job.returncode == 0, job.stderr[-3_000:]
