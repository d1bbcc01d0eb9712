"""Load the fact table incrementally by source file, and replace republished files.

A monthly file also contains late and early rows, so it touches dates across the year. Trips have no
primary key to identify those rows later. This layout therefore stores each file's rows in a
separate partition, ``source_file=<feed>_<month>/pickup_date=<date>``. Partition pruning by date
still works, and a file can be loaded or replaced without reading or rewriting other files' rows.
"""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, TimestampType

from kerbflow.dataset import TripData
from kerbflow.operators.cleaning import clean
from kerbflow.plans.fact_table import FACT_LAYOUT, build_facts_by_date, require_origin
from kerbflow.schema import (
    DEFAULT_YEAR,
    FACT_SCHEMA,
    FACT_TABLE,
    LONG,
    TEXT,
    extend_schema,
    struct_of,
)
from kerbflow.session import in_order
from kerbflow.sources.scratch import materialize, release
from kerbflow.sources.stored_facts import FILE_PARTITION, Origin
from kerbflow.sources.warehouse import Layout, Warehouse

LEDGER_TABLE = "loaded_files"
BY_FILE_SCHEMA = extend_schema(FACT_SCHEMA, file_month=TEXT, **{FILE_PARTITION: TEXT})
BY_FILE_LAYOUT = Layout(
    [FILE_PARTITION, "pickup_date"], FACT_LAYOUT.cluster_by, gathered=True
)
_FILE_KEY = struct_of(file_month=TEXT, trip_type=TEXT)
_LEDGER_SCHEMA = extend_schema(
    _FILE_KEY, republished=BooleanType(), edition=LONG, loaded_at=TimestampType()
)


class SourceFile(NamedTuple):
    """A feed's source file for one month, with the ``name`` of its fact table partition."""

    file_month: str
    trip_type: str
    name: str

    @property
    def partition(self) -> str:
        return f"{FACT_TABLE}/{FILE_PARTITION}={self.name}"


def list_source_files(rows: DataFrame) -> list[SourceFile]:
    """Collect the source files of ``rows`` in publication order. A full year has only 36."""
    file_keys = (
        rows.select(*_FILE_KEY.names).distinct().withColumn("name", _partition_name())
    )
    return sorted(SourceFile(*row) for row in file_keys.collect())


def list_loaded_files(warehouse: Warehouse) -> list[SourceFile]:
    """Return the files in the ledger whose partitions are complete."""
    if not warehouse.has(LEDGER_TABLE):
        return []
    recorded = list_source_files(warehouse.read(LEDGER_TABLE, _LEDGER_SCHEMA))
    return [file for file in recorded if warehouse.is_complete(file.partition)]


def record_loaded_files(
    files: list[SourceFile], warehouse: Warehouse, republished: bool
) -> None:
    """Record in the ledger which delivery of these files the current fact table contains."""
    if not files:
        return
    entries = pa.Table.from_pylist([file._asdict() for file in files])
    table_version = F.lit(warehouse.edition(FACT_TABLE)).cast(LONG)
    ledger = warehouse.spark.createDataFrame(entries).withColumns(
        {
            "republished": F.lit(republished),
            "edition": table_version,
            "loaded_at": F.now(),
        }
    )
    warehouse.append(LEDGER_TABLE, ledger.coalesce(1))


def read_loaded_deliveries(data: TripData, warehouse: Warehouse) -> DataFrame:
    """Read unified trips, using the delivery of each file that is in the current fact table."""
    latest = (
        warehouse.read_or_empty(LEDGER_TABLE, _LEDGER_SCHEMA)
        .filter(F.col("edition") == warehouse.edition(FACT_TABLE))
        .groupBy(*_FILE_KEY.names)
        .agg(F.max_by("republished", "loaded_at").alias("republished"))
    )
    return read_with_redeliveries(data, list_source_files(latest.filter("republished")))


def read_with_redeliveries(
    data: TripData, files: list[SourceFile] | None = None
) -> DataFrame:
    """Read unified trips, using the redeliveries of ``files`` (default: all republished files)."""
    if files == []:
        return data.unified()
    redelivered = data.redelivered()
    is_replaced = _from_files(
        list_source_files(redelivered) if files is None else files
    )
    return (
        data.delivered()
        .filter(~is_replaced)
        .unionByName(redelivered.filter(is_replaced))
        .drop("file_month")
    )


def read_loaded_facts(warehouse: Warehouse) -> DataFrame:
    """Read the 40 fact columns, plus the month and partition name of each row's source file."""
    return warehouse.read_or_empty(FACT_TABLE, BY_FILE_SCHEMA)


def load_new_files(
    unified: DataFrame,
    zones: DataFrame,
    warehouse: Warehouse,
    year: int = DEFAULT_YEAR,
    merged: bool = True,
) -> list[SourceFile]:
    """Clean, enrich and load the files in ``unified`` that are not loaded yet, and return them.

    A month's files are recorded in the ledger only after their rows are written. An interrupted
    load keeps the recorded months and rewrites the others when it is rerun.

    If the source files are ``merged``, the input is first staged by file, in one scan for all
    months. Otherwise a ``file_month`` filter must prune the other files, as it does for published
    files.
    """
    loaded = set(list_loaded_files(warehouse))
    pending = [file for file in list_source_files(unified) if file not in loaded]
    _load_files(
        pending, unified, zones, warehouse, year, merged=merged, republished=False
    )
    return pending


def replace_files(
    unified: DataFrame, zones: DataFrame, warehouse: Warehouse, year: int = DEFAULT_YEAR
) -> list[SourceFile]:
    """Overwrite the partition of each source file in ``unified`` with its newly delivered rows.

    Files are identified before cleaning, so a file's old rows are removed even if all its new rows
    are rejected. The operation is idempotent and safe to rerun after an interruption.
    """
    files = list_source_files(unified)
    _load_files(files, unified, zones, warehouse, year, merged=True, republished=True)
    return files


def _load_files(
    files: list[SourceFile],
    unified: DataFrame,
    zones: DataFrame,
    warehouse: Warehouse,
    year: int,
    *,
    merged: bool,
    republished: bool,
) -> None:
    """Overwrite each file's partition, and record the files in the ledger month by month.

    Partitions are independent, so they are written concurrently.
    """
    require_origin(warehouse, Origin.MONTHLY_LOAD)
    warehouse.finish_rewrite(FACT_TABLE, BY_FILE_LAYOUT)
    # Each partition is written like a table, but must not be registered in the catalog.
    path_warehouse = Warehouse(warehouse.spark, warehouse.root)
    use_staging = merged and len({file.file_month for file in files}) > 1

    def write_partition(file: SourceFile) -> SourceFile:
        file_filter = (F.col("file_month") == file.file_month) & (
            F.col("trip_type") == file.trip_type
        )
        file_rows = rows.filter(
            F.col(FILE_PARTITION) == file.name if use_staging else file_filter
        )
        facts = build_facts_by_date(file_rows.drop(FILE_PARTITION), zones, year)
        path_warehouse.replace(file.partition, facts, FACT_LAYOUT)
        return file

    with (
        (
            _stage_by_file(clean(unified, year), files)
            if use_staging
            else nullcontext(unified)
        ) as rows,
        in_order(warehouse.spark, write_partition, files) as written_files,
    ):
        for _, month_files in groupby(written_files, key=lambda file: file.file_month):
            record_loaded_files(list(month_files), warehouse, republished)


@contextmanager
def _stage_by_file(rows: DataFrame, files: list[SourceFile]) -> Iterator[DataFrame]:
    """Stage the rows of ``files`` in a scratch table partitioned by source file."""
    file_filter = F.col("file_month").isin(
        [file.file_month for file in files]
    ) & _from_files(files)
    file_rows = rows.filter(file_filter).withColumn(FILE_PARTITION, _partition_name())
    staged = materialize(file_rows, partition_by=[FILE_PARTITION])
    try:
        yield staged
    finally:
        release(staged)


def _from_files(files: list[SourceFile]) -> Column:
    file_keys = [f"{file.trip_type}/{file.file_month}" for file in files]
    return F.concat_ws("/", "trip_type", "file_month").isin(file_keys)


def _partition_name() -> Column:
    month = F.col("file_month")
    # Hash any month that is not in YYYY-MM format so it is safe to use in a path.
    label = F.when(month.rlike(r"\A\d{4}-\d\d\z"), month).otherwise(F.md5(month))
    return F.concat_ws("_", "trip_type", label)
