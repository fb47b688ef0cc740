"""Helpers for reading physical plan metrics from a DataFrame's most recent execution."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def nodes(df: DataFrame, class_prefix: str) -> list:
    """Return the executed plan nodes whose class name starts with ``class_prefix``."""
    return find_subtree_nodes(df._jdf.queryExecution().executedPlan(), class_prefix)


def find_subtree_nodes(root, class_prefix: str) -> list:
    """Like :func:`nodes`, but search only ``root`` and its descendants."""
    return [
        node
        for node in _walk(root)
        if node.getClass().getSimpleName().startswith(class_prefix)
    ]


def get_metric(node, name: str) -> int:
    return node.metrics().apply(name).value()


def has_column(node, name: str) -> bool:
    return name in list(node.schema().fieldNames())


def _walk(node) -> Iterator:
    yield node
    class_name = node.getClass().getSimpleName()
    children = node.children()
    if class_name == "AdaptiveSparkPlanExec":
        yield from _walk(node.executedPlan())
    elif class_name.endswith("QueryStageExec"):
        yield from _walk(node.plan())
    for i in range(children.size()):
        yield from _walk(children.apply(i))


def count_shuffled_rows(dfs: list[DataFrame]) -> int:
    """Return the total number of shuffle records written across the DataFrames."""
    return sum(
        get_metric(node, "shuffleRecordsWritten")
        for df in dfs
        for node in nodes(df, "ShuffleExchange")
    )


def get_max_shuffle_partitions(dfs: list[DataFrame], column: str) -> int:
    """Return the largest partition count among the DataFrames' shuffles whose schema contains ``column``."""
    shuffles = (node for df in dfs for node in nodes(df, "ShuffleExchange"))
    return max(
        (node.numPartitions() for node in shuffles if has_column(node, column)),
        default=0,
    )
