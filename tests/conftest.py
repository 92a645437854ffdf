from __future__ import annotations

import os
from pathlib import Path

import pytest

from revlake.session import CHECKPOINT_DIR_CONF, HOT_GROUP_ROWS_CONF, build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "revlake tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            # Thousands of tiny tasks run faster without large memory pages.
            "spark.buffer.pageSize": "1m",
            CHECKPOINT_DIR_CONF: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Force large-table code paths on small tables: hot keys, many tasks and batches, no automatic broadcast joins."""
    configure(
        {
            HOT_GROUP_ROWS_CONF: "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )


@pytest.fixture(params=["whole groups", "split groups"])
def either_plan(request):
    if request.param == "split groups":
        request.getfixturevalue("as_on_a_cluster")


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> Tables:
    return make_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    return awkward.write(tmp_path_factory.mktemp("awkward"), files_per_table=3)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return Tables().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    params=[
        "sample",
        "awkward",
        "awkward, split groups",
        "awkward, other settings",
        "empty",
    ]
)
def data_dir(request, configure) -> str:
    """Parametrize over the test dataset directories, configuring the session for each."""
    dataset, _, variant = request.param.partition(", ")
    if variant == "split groups":
        request.getfixturevalue("as_on_a_cluster")
    elif variant == "other settings":
        configure(
            {
                "spark.sql.session.timeZone": "America/Los_Angeles",
                "spark.sql.ansi.enabled": "false",
                "spark.sql.adaptive.enabled": "false",
            }
        )
    return request.getfixturevalue(f"{dataset}_dir")


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a query over the given rows and return its result as sorted tuples."""

    def run_query(
        query,
        *,
        repos=(),
        captures=(),
        changes=(),
        documents=(),
        branch_changes=(),
        **options,
    ):
        input_dir = Tables(repos, captures, changes, documents, branch_changes).write(
            tmp_path_factory.mktemp("tables")
        )
        rows = map(tuple, query(spark, input_dir, **options).collect())
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_query
