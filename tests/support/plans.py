"""Helpers for reading runtime metrics from a query's executed plan."""


def count_scanned_rows(df):
    """Return the number of rows read from Parquet. The DataFrame must already be collected."""
    return _total(
        df._jdf.queryExecution().executedPlan(), "Scan parquet", "numOutputRows"
    )


def rows_shuffled(df):
    """Return the number of shuffle records written. The DataFrame must already be collected."""
    return _total(
        df._jdf.queryExecution().executedPlan(), "Exchange", "shuffleRecordsWritten"
    )


def _total(node, node_prefix, metric):
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif name.endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [node.children().apply(i) for i in range(node.children().size())]
    node_value = (
        node.metrics().apply(metric).value() if name.startswith(node_prefix) else 0
    )
    return node_value + sum(_total(child, node_prefix, metric) for child in children)
