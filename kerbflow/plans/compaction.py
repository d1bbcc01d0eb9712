"""Compact the small files that repeated loads leave in the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.plans.fact_table import FACT_LAYOUT, require_origin
from kerbflow.schema import FACT_SCHEMA, FACT_TABLE
from kerbflow.sources.scratch import materialize
from kerbflow.sources.stored_facts import Origin, read_facts
from kerbflow.sources.warehouse import FILE_GROUP, Warehouse, merged_groups

TARGET_FILE_BYTES = 128 * 2**20
# Small date partitions share a task up to this size. Sorting takes about 20 times as much memory.
_SHARED_TASK_BYTES = 16 * 2**20


def compact_facts(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES, close: bool = False
) -> DataFrame:
    """Compact partitions with too many files for their size; return trip and file stats per date.

    Rewritten files are sorted by service and pickup location. Rows are unchanged, no feed is read,
    and other partitions keep their files. Rerun an interrupted compaction to complete it.

    The monthly load and the streaming job track their own files, so their tables can be compacted
    only once loading has ended. With ``close``, such a table is republished, partitioned by date
    only, and those jobs then refuse to append to it.
    """
    origin = require_origin(warehouse, *(Origin if close else [Origin.FULL_BUILD]))
    is_date_partitioned = origin in (None, Origin.FULL_BUILD)
    if is_date_partitioned:
        warehouse.finish_rewrite(FACT_TABLE, FACT_LAYOUT)
    facts = read_facts(warehouse)
    stats_before = materialize(
        facts.select("pickup_date", "_metadata.file_path", "_metadata.file_size")
        .distinct()
        .groupBy("pickup_date")
        .agg(
            F.count("*").alias("files_before"),
            F.sum("file_size").alias("size"),
            F.ceil(F.sum("file_size") / target_bytes).alias("allowance"),
        )
    )
    fragmented = stats_before.filter(F.col("files_before") > F.col("allowance"))
    if not is_date_partitioned:
        with merged_groups(facts, _plan_compaction_groups(stats_before)) as compacted:
            warehouse.publish(FACT_TABLE, compacted.drop(FILE_GROUP), FACT_LAYOUT)
    elif groups := _plan_compaction_groups(fragmented):
        with merged_groups(facts, groups) as compacted:
            warehouse.rewrite_partitions(FACT_TABLE, compacted, FACT_LAYOUT)

    stats_after = _partition_stats(read_facts(warehouse))
    return stats_after.join(stats_before, "pickup_date").select(
        "pickup_date",
        "trips",
        "located_trips",
        "total_sum",
        "files_before",
        "files_after",
    )


def _plan_compaction_groups(stats: DataFrame) -> list[tuple[Column, int]]:
    """Bin-pack date partitions into groups, returning a date filter and task count for each.

    Each task writes one file per date. Rows are already stored by date, so no shuffle is needed.
    """
    partitions = sorted(
        stats.dropna().select("pickup_date", "size", "allowance").collect()
    )
    cores = stats.sparkSession.sparkContext.defaultParallelism
    max_group_bytes = min(
        sum(size for _, size, _ in partitions) // (2 * cores), _SHARED_TASK_BYTES
    )
    groups, remaining_bytes = [], 0
    for pickup_date, size, target_file_count in partitions:
        if target_file_count > 1 or size > remaining_bytes:
            groups.append(([], target_file_count))
            remaining_bytes = max_group_bytes if target_file_count == 1 else 0
        groups[-1][0].append(pickup_date)
        remaining_bytes -= size
    return [
        (F.col("pickup_date").isin(dates), num_tasks) for dates, num_tasks in groups
    ]


def _partition_stats(facts: DataFrame) -> DataFrame:
    metrics = {
        "trips": F.count("*"),
        "located_trips": F.count("pickup_borough"),
        "total_sum": F.sum("total_amount"),
    }
    return (
        facts.groupBy("pickup_date", F.col("_metadata.file_path"))
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
        .groupBy("pickup_date")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.count("*").alias("files_after"),
        )
    )
