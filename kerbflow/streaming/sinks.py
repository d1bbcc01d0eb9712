"""Streaming sinks that apply each micro-batch to a Parquet table exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from kerbflow.session import cached
from kerbflow.sources.warehouse import SUCCESS_MARKER_OPTIONS, Layout, Warehouse

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]
AggregateFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def run_stateful_available_now(
    spark: SparkSession, writer: DataStreamWriter, max_state_stores: int
) -> None:
    """Like :func:`run_available_now`, but cap the state stores of a low-cardinality aggregation.

    A query gets one state store per shuffle partition, fixed at its first start, and each store
    writes files in every micro-batch. The cluster setting, sized for trip shuffles, is far too high.
    """
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(
        _SHUFFLE_PARTITIONS_KEY, min(int(original_partitions), max_state_stores)
    )
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        # Safe to restore: a started query has its own copy of the session configuration.
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
    query.awaitTermination()


def create_checkpointed_writer(
    stream: DataFrame, warehouse: Warehouse, table: str
) -> DataStreamWriter:
    """Create a stream writer that checkpoints to the same warehouse as its target table."""
    return stream.writeStream.option(
        "checkpointLocation", warehouse.path(_get_checkpoint_path(table))
    )


def upsert(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of ``updates_df`` plus the existing rows that have no match on ``keys``."""
    return existing_df.join(updates_df, list(keys), "left_anti").unionByName(updates_df)


@dataclass(frozen=True)
class MergedTable:
    """A table in which each micro-batch rewrites only the affected partitions.

    Plain Parquet has no transactions, so the merged partitions are fully staged under the batch ID
    before the table is modified. This makes replays idempotent: after a failure, the staged rows
    are written again instead of being merged a second time.
    """

    name: str
    schema: StructType
    partition: str

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read_or_empty(self.name, self.schema)

    def maintain(
        self,
        stream: DataFrame,
        warehouse: Warehouse,
        merge: MergeFn,
        summary: AggregateFn | None = None,
    ) -> DataStreamWriter:
        """Return a writer that overwrites affected partitions with ``merge(existing, updates)``.

        Each micro-batch is cached, so pass ``summary`` to pre-aggregate trip-level input first.
        """
        staging_table = f"{_get_checkpoint_path(self.name)}/staged"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(summary(batch_df) if summary else batch_df) as updates_df:
                # Even a replayed batch must be consumed, because doing so commits the state store.
                partitions = [
                    row[0]
                    for row in updates_df.select(self.partition).distinct().collect()
                ]
                if not _is_staged(warehouse, staging_table, batch_id):
                    existing_df = self.read(warehouse).filter(
                        F.col(self.partition).isin(partitions)
                    )
                    _stage_batch(
                        warehouse,
                        staging_table,
                        batch_id,
                        merge(existing_df, updates_df),
                    )
            staged_df = warehouse.read(staging_table, self.schema)
            warehouse.replace_partitions(self.name, staged_df, Layout([self.partition]))

        return (
            create_checkpointed_writer(stream, warehouse, self.name)
            .outputMode("update")
            .foreachBatch(process_batch)
        )


def _stage_batch(
    warehouse: Warehouse, staging_table: str, batch_id: int, df: DataFrame
) -> None:
    """Write this batch's rows to the staging table, overwriting the previous batch."""
    writer = df.withColumn("batch", F.lit(batch_id)).write.partitionBy("batch")
    writer.options(partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS)
    writer.parquet(warehouse.path(staging_table), mode="overwrite")


def _is_staged(warehouse: Warehouse, staging_table: str, batch_id: int) -> bool:
    return warehouse.has(f"{staging_table}/batch={batch_id}") and warehouse.is_complete(
        staging_table
    )


def _get_checkpoint_path(table: str) -> str:
    return f"checkpoints/{table}"
