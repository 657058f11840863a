"""Helpers for measuring the input and shuffle write metrics of the Spark jobs an action triggers."""

import uuid

from py4j.protocol import Py4JJavaError


def measure_shuffle(spark, action) -> tuple[object, int, int]:
    """Run ``action`` and return its result, shuffle bytes written and shuffle records written."""
    result, stages = _run_and_collect_stages(spark, action)
    return (
        result,
        sum(s.shuffleWriteBytes() for s in stages),
        sum(s.shuffleWriteRecords() for s in stages),
    )


def measure_rows_read(spark, action) -> tuple[object, int]:
    """Run ``action`` and return its result and the number of input rows read."""
    result, stages = _run_and_collect_stages(spark, action)
    return result, sum(s.inputRecords() for s in stages)


def _run_and_collect_stages(spark, action) -> tuple[object, list]:
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = []
    for stage_id in {n for job in jobs for n in job.stageIds}:
        try:
            stages.append(jvm_sc.statusStore().lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            # In long sessions the status store evicts skipped stages first. They wrote nothing, so ignoring them is safe.
            if (
                error.java_exception.getClass().getSimpleName()
                != "NoSuchElementException"
            ):
                raise
    return result, stages
