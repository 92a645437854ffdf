"""Collect scan and shuffle row counts from Spark's SQL execution metrics."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

_ROW_METRIC_BY_OPERATOR = {
    "Scan parquet": "number of output rows",
    "Exchange": "shuffle records written",
}


class PlanNode(NamedTuple):
    kind: str
    description: str
    n_rows: int


@contextmanager
def recorded_steps(spark: SparkSession) -> Iterator[list[PlanNode]]:
    """Record the scans and shuffles of all queries, checkpoints and writes in the block.

    The yielded list is only populated after the block exits.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    plan_nodes = []
    baseline_id = get_last_execution_id()
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        yield plan_nodes
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for execution_id in range(baseline_id + 1, get_last_execution_id() + 1):
        metric_values = dict(
            re.findall(
                r"(?m)^(\d+) -> ([\d,]+)$",
                status_store.executionMetrics(execution_id).mkString("\n"),
            )
        )
        for node in as_list(status_store.planGraph(execution_id).allNodes()):
            if (operator := node.name().strip()) in _ROW_METRIC_BY_OPERATOR:
                [metric] = (
                    metric
                    for metric in as_list(node.metrics())
                    if metric.name() == _ROW_METRIC_BY_OPERATOR[operator]
                )
                n_rows = int(
                    metric_values.get(str(metric.accumulatorId()), "0").replace(",", "")
                )
                plan_nodes.append(PlanNode(operator, node.desc(), n_rows))


def rows_scanned(plan_nodes: list[PlanNode], *substrings: str) -> int:
    """Return the total rows read by scans whose description (location and columns) contains all ``substrings``."""
    return sum(
        node.n_rows
        for node in plan_nodes
        if node.kind != "Exchange" and all(s in node.description for s in substrings)
    )
