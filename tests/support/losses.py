"""Imitating the loss of executors, by dropping all shuffle output again and again."""

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import SparkSession

from tests.support.sql import assert_same_rows, run_sql

MAX_EXECUTOR_LOSSES = 90


def assert_recovers_from_executor_loss(
    spark: SparkSession, data_dir: str, plans: Mapping[Callable, str]
) -> None:
    """Each plan must return what its SQL does, and some stage must really have been run again."""
    context = spark.sparkContext
    group = uuid.uuid4().hex
    shuffle_outputs = context._jsc.sc().env().mapOutputTracker()
    executor = context._jsc.sc().env().executorId()

    def run(plan: Callable):
        context.setJobGroup(group, plan.__name__)
        return plan(spark, data_dir).toArrow()

    with ThreadPoolExecutor(len(plans)) as pool:
        results = {
            pool.submit(run, plan): statement for plan, statement in plans.items()
        }
        for _ in range(MAX_EXECUTOR_LOSSES):
            if not wait(results, timeout=0.5).not_done:
                break
            shuffle_outputs.removeOutputsOnExecutor(executor)

    for result, statement in results.items():
        assert_same_rows(result.result(), run_sql(data_dir, statement))
    status = context.statusTracker()
    stages = [
        stage
        for job in status.getJobIdsForGroup(group)
        for stage in status.getJobInfo(job).stageIds
    ]
    assert any(
        info and info.currentAttemptId > 0 for info in map(status.getStageInfo, stages)
    )
