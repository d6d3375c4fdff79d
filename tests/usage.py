"""Capture Spark execution metrics for a block of code."""

from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4


@dataclass
class ExecutionMetrics:
    """Peak task memory in bytes, physical plans and plan node row counts, populated on block exit.

    `rows_sent` and `rows_fetched` hold each task's shuffle write and shuffle read record counts.
    """

    task_memory: int = 0
    rows_sent: list[int] = field(default_factory=list)
    rows_fetched: list[int] = field(default_factory=list)
    plans: list[str] = field(default_factory=list)
    node_rows: list[int] = field(default_factory=list)


def _items(scala_seq):
    return (scala_seq.apply(index) for index in range(scala_seq.size()))


def _get_node_row_counts(sql_store, execution_id: int, node_filter: str):
    metric_values = sql_store.executionMetrics(execution_id).mkString("\t").split("\t")
    metric_values = dict(entry.split(" -> ", 1) for entry in metric_values if entry)
    for node in _items(sql_store.planGraph(execution_id).allNodes()):
        for metric in _items(node.metrics()) if node_filter in node.desc() else ():
            if metric.name() == "number of output rows":
                yield int(
                    metric_values.get(str(metric.accumulatorId()), "0").replace(",", "")
                )


def _get_latest_job_and_execution_ids(spark) -> tuple[int, int]:
    """Run a trivial marker query and return its job ID and SQL execution ID."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    spark.range(1).collect()
    sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    sql_store = spark._jsparkSession.sharedState().statusStore()
    job_id = max(sc._jsc.sc().statusTracker().getJobIdsForTag(tag))
    return job_id, sql_store.executionsList().last().executionId()


@contextmanager
def recorded(spark, nodes: str | None = None):
    """Yield the block's `ExecutionMetrics`, with row counts for plan nodes that mention `nodes`."""
    metrics, (start_job_id, start_execution_id) = (
        ExecutionMetrics(),
        _get_latest_job_and_execution_ids(spark),
    )
    yield metrics
    end_job_id, end_execution_id = _get_latest_job_and_execution_ids(spark)
    app_store = spark.sparkContext._jsc.sc().statusStore()
    tracker = spark.sparkContext.statusTracker()
    for job_id in range(start_job_id + 1, end_job_id):
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            for task in _items(app_store.taskList(stage_id, 0, 1_000)):
                if task.taskMetrics().isDefined():
                    task_metrics = task.taskMetrics().get()
                    metrics.task_memory = max(
                        metrics.task_memory, task_metrics.peakExecutionMemory()
                    )
                    metrics.rows_sent.append(
                        task_metrics.shuffleWriteMetrics().recordsWritten()
                    )
                    metrics.rows_fetched.append(
                        task_metrics.shuffleReadMetrics().recordsRead()
                    )
    sql_store = spark._jsparkSession.sharedState().statusStore()
    for execution_id in range(start_execution_id + 1, end_execution_id):
        metrics.plans.append(
            sql_store.execution(execution_id).get().physicalPlanDescription()
        )
        metrics.node_rows += (
            _get_node_row_counts(sql_store, execution_id, nodes) if nodes else ()
        )
