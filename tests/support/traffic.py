"""Collect shuffle, result size and memory metrics for Spark jobs from the status store."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

TASK_METRICS = ("shuffleWriteBytes", "resultSize", "peakExecutionMemory")


@contextmanager
def traffic(spark) -> Iterator[Counter]:
    """Sum ``TASK_METRICS`` over the stages run in the block. The counter is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage_data = jvm_sc.statusStore().lastStageAttempt(stage_id)
        totals.update({name: getattr(stage_data, name)() for name in TASK_METRICS})
