"""Inspect Spark's SQL execution history, since materialized intermediate steps do not appear in a job's final plan."""

from contextlib import contextmanager
from typing import NamedTuple


class PlanNode(NamedTuple):
    """A physical plan node and the number of shuffle records it wrote."""

    text: str
    shuffled: int


@contextmanager
def steps_run(spark):
    """Yield a list that is populated on exit with the nodes of every plan executed inside the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plan_nodes = []
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_last_execution_id()
    yield plan_nodes
    for execution_id in range(previous_id + 1, get_last_execution_id() + 1):
        metric_values = {
            pair._1(): pair._2()
            for pair in as_java(status_store.executionMetrics(execution_id).toList())
        }
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            metrics = {
                metric.name(): metric_values.get(metric.accumulatorId())
                for metric in as_java(node.metrics())
            }
            plan_nodes.append(
                PlanNode(
                    node.desc(),
                    int(
                        (metrics.get("shuffle records written") or "0").replace(",", "")
                    ),
                )
            )
