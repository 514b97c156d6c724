"""Building blocks for operators that take several passes over a corpus."""

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.frames import literal_frame
from tillmart.storage.scratch import materialize, materialize_result

_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def run_steps(spark: SparkSession, steps: Callable[[], DataFrame]) -> DataFrame:
    """Run steps that materialize their output in the shared checkpoint directory, keeping only the final result.

    A materialized step is never recomputed, even after executor loss, so its shuffle files are cleaned up
    immediately rather than at a later garbage collection. Texts are sent to Python in small batches, because each
    batch is buffered several times off-heap.
    """

    def apply_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            spark.conf.set(name, value)

    original_conf = {name: spark.conf.get(name) for name in _STEP_SPARK_CONF}
    apply_conf(_STEP_SPARK_CONF)
    try:
        return materialize_result(spark, steps)
    finally:
        apply_conf(original_conf)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **value_cols: Column
) -> DataFrame:
    """Add an inclusive running total column for each keyword argument. Values must be non-negative integers.

    Each sorted partition is summed by its own task, then offset by the totals of the preceding partitions.
    """
    names = list(value_cols)

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prev_totals = dict.fromkeys(names, 0)
        for batch in filter(len, batches):
            for name in names:
                totals = prev_totals[name] + batch[name].to_numpy().cumsum()
                prev_totals[name] = totals[-1]
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, pa.array(totals)
                )
            yield batch

    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = sorted_df.withColumns(
        {name: col.cast("bigint") for name, col in value_cols.items()}
    )
    local_totals = materialize(
        sorted_df.mapInArrow(accumulate_partition, sorted_df.schema).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_totals = sorted(
        local_totals.groupBy("_slice")
        .agg(F.array(*map(F.max, names)).alias("totals"))
        .collect()
    )
    prefix_sums = [
        [0, *accumulate(row.totals[index] for row in partition_totals)]
        for index in range(len(names))
    ]
    offsets = [
        (row["_slice"], [totals[i] for totals in prefix_sums])
        for i, row in enumerate(partition_totals)
    ]
    offsets_df = F.broadcast(
        literal_frame(df.sparkSession, offsets, "_slice int, _shifts array<bigint>")
    )
    total_cols = [
        (F.col(name) + F.col("_shifts")[index]).alias(name)
        for index, name in enumerate(names)
    ]
    return local_totals.join(offsets_df, "_slice").select(*df.columns, *total_cols)
