"""Input, shuffle and output row counts, collected from Spark's stage metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class WorkMetrics:
    read: int = 0
    shuffled: int = 0
    written: int = 0
    tasks_per_stage: list[int] = field(default_factory=list)
    # Maximum across stages of the mean shuffle-read rows per task.
    rows_per_task: float = 0


@contextmanager
def metered(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Yield metrics for all stages run inside the block. They are populated on exit."""
    scala_context = spark.sparkContext._jsc.sc()

    def iter_stages_newest_first():
        scala_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            scala_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    spark.range(1).collect()
    metrics = WorkMetrics()
    baseline_stage_id = iter_stages_newest_first().next().stageId()
    yield metrics
    stages = iter_stages_newest_first()
    while (stage := stages.next()).stageId() > baseline_stage_id:
        metrics.read += stage.inputRecords()
        metrics.shuffled += stage.shuffleWriteRecords()
        metrics.written += stage.outputRecords()
        metrics.tasks_per_stage.append(stage.numCompleteTasks())
        mean_shuffle_rows = stage.shuffleReadRecords() / max(
            stage.numCompleteTasks(), 1
        )
        metrics.rows_per_task = max(metrics.rows_per_task, mean_shuffle_rows)
