"""Helpers for collecting machine-independent performance metrics."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_executed_plan_nodes(df: DataFrame) -> list:
    """Collect the DataFrame and return the nodes of its executed physical plan."""
    df.collect()
    nodes = []
    unvisited = [df._jdf.queryExecution().executedPlan()]
    while unvisited:
        nodes.append(node := unvisited.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            unvisited.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            unvisited.append(node.plan())
        else:
            unvisited += (
                node.children().apply(i) for i in range(node.children().size())
            )
    return nodes


def counts(nodes: list, metric: str) -> list[int]:
    """Return the value of `metric` for each plan node that reports it."""
    node_metrics = (node.metrics() for node in nodes if node.metrics().contains(metric))
    return [metrics.apply(metric).value() for metrics in node_metrics]


@contextmanager
def jvm_calls(spark: SparkSession, monkeypatch) -> Iterator[list[str]]:
    """Record the Py4J commands sent to the JVM, excluding those that release objects."""
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    original_send = client.send_command

    def record_and_send(command: str, *args, **kwargs):
        if not command.startswith("m\n"):
            commands.append(command)
        return original_send(command, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(client, "send_command", record_and_send)
        yield commands
