"""Streaming jobs that update the fact table and its data quality counters as trip files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kerbflow.functions.labels import count_by_condition
from kerbflow.operators.cleaning import is_rejected
from kerbflow.plans.fact_table import FACT_LAYOUT, build_facts_by_date, require_origin
from kerbflow.quality.audits import place_and_time_defects
from kerbflow.schema import DEFAULT_YEAR, FACT_TABLE
from kerbflow.sources.stored_facts import Origin
from kerbflow.sources.warehouse import Warehouse
from kerbflow.streaming.sinks import create_checkpointed_writer

COUNTER_TABLE = "file_quality_counters"


def append_facts(
    trips: DataFrame, zones: DataFrame, warehouse: Warehouse, year: int = DEFAULT_YEAR
) -> DataStreamWriter:
    """Clean and enrich a stream of unified trips, and append it to the date-partitioned fact table.

    Spark's file sink records committed files in a metadata log, so readers never see files from an
    interrupted batch. This job must be the only writer; batch loads need a separate warehouse.
    """
    require_origin(warehouse, Origin.STREAM)
    return (
        create_checkpointed_writer(
            build_facts_by_date(trips, zones, year), warehouse, FACT_TABLE
        )
        .format("parquet")
        .partitionBy(*FACT_LAYOUT.partition_by)
        .option("path", warehouse.path(FACT_TABLE))
    )


def compute_file_quality_counters(
    trips: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count defective and rejected unified trips per feed and ``file_month`` to find bad files."""
    defect_conditions = {
        **place_and_time_defects(year),
        "rejected_rows": is_rejected(year),
    }
    return trips.groupBy("trip_type", "file_month").agg(
        F.count("*").alias("rows_total"), *count_by_condition(defect_conditions)
    )


def write_quality_counters(
    counters: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Write the streaming output of :func:`compute_file_quality_counters`.

    The table has one row per file and is fully overwritten after every micro-batch.
    """
    return (
        create_checkpointed_writer(counters, warehouse, COUNTER_TABLE)
        .outputMode("complete")
        .foreachBatch(lambda batch_df, _: warehouse.replace(COUNTER_TABLE, batch_df))
    )
