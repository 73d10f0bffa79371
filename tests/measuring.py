"""Collect input, shuffle and memory metrics for the Spark jobs run inside a ``with`` block."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    """Total rows read and shuffled across all stages, and the peak execution memory of any task in bytes."""

    read_rows: int = 0
    shuffled_rows: int = 0
    task_memory: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield a ``JobMetrics`` that is populated from the driver's status store when the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    job_metrics = JobMetrics()
    first_job_id = jvm_context.dagScheduler().nextJobId()
    yield job_metrics
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    store = jvm_context.statusStore()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in range(first_job_id, jvm_context.dagScheduler().nextJobId())
    ]
    stages = filter(
        None,
        map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        ),
    )
    for stage in stages:
        tasks = store.taskList(
            stage.stageId, stage.currentAttemptId, max(stage.numTasks, 1)
        )
        for task_metrics in (
            tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
        ):
            job_metrics.read_rows += task_metrics.inputMetrics().recordsRead()
            job_metrics.shuffled_rows += (
                task_metrics.shuffleWriteMetrics().recordsWritten()
            )
            job_metrics.task_memory = max(
                job_metrics.task_memory, task_metrics.peakExecutionMemory()
            )
