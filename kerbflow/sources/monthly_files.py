"""Readers for the monthly feed files at ``<root>/<feed>/<feed>_tripdata_<yyyy-MM>.parquet``.

A monthly file is either a single Parquet file or a directory of part files from one write. It may
contain trips outside the month in its name: a year's last trips arrive in January's file.
"""

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.functions.labels import count_by_condition
from kerbflow.functions.numeric import zero_if_null
from kerbflow.operators.cleaning import is_rejected
from kerbflow.operators.conform import (
    declared_schema_exprs,
    conform,
    require_columns,
    union_all,
)
from kerbflow.schema import DEFAULT_YEAR, FEEDS, Feed
from kerbflow.session import run_concurrently
from kerbflow.sources import filesystem
from kerbflow.sources.catalog import create_namespace, define_view, register_files
from kerbflow.sources.filesystem import literal

# Captures the month from the path of a monthly file or one of its part files.
MONTH_IN_PATH = r".*_tripdata_([^/]*)\.parquet"
_NULL_CHECK_COLUMNS = {
    "null_pickups": "pickup_datetime",
    "null_fares": "fare_amount",
    "null_passengers": "passenger_count",
    "null_airport_fees": "airport_fee",
}


def monthly_path(root: str, feed: Feed, month: str) -> str:
    return f"{root}/{feed.name}/{feed.name}_tripdata_{month}.parquet"


def file_pattern(root: str, feed: Feed, year: int | None = None) -> str:
    """Return a glob pattern for a feed's files, optionally limited to those named for ``year``."""
    return monthly_path(root, feed, f"{year}-*" if year else "*")


def register_feeds(
    spark: SparkSession,
    namespace: str,
    root: str,
    year: int | None = DEFAULT_YEAR,
    feeds: Sequence[Feed] = FEEDS,
) -> dict[Feed, DataFrame]:
    """Register each feed's files for ``year`` (all if ``None``) as ``<namespace>.ext_<feed>``.

    Files that share a schema become one external table. If the schemas differ, each gets its own
    table, and ``ext_<feed>`` is a view that casts them to the declared types and unions them.
    No data is copied. Register again when a file with new column types arrives.
    """
    create_namespace(spark, namespace)
    feed_dfs = {}
    for feed in feeds:
        table = f"{namespace}.ext_{feed.name}"
        pattern = file_pattern(root, feed, year)
        paths_by_schema = _group_by_schema(
            spark, feed, _list_feed_files(spark, root, feed, year)
        )
        if len(paths_by_schema) == 1:
            register_files(spark, table, pattern, "parquet", *paths_by_schema)
        else:
            selects = []
            for index, (schema, paths) in enumerate(paths_by_schema.items()):
                months = (literal(_parse_month(path)) for path in paths)
                group_pattern = monthly_path(root, feed, f"{{{','.join(months)}}}")
                register_files(
                    spark, f"{table}_{index}", group_pattern, "parquet", schema
                )
                columns = ", ".join(declared_schema_exprs(feed, schema))
                selects.append(f"SELECT {columns} FROM {table}_{index}")
            define_view(spark, table, " UNION ALL ".join(selects))
        feed_dfs[feed] = spark.table(table)
    return feed_dfs


def file_inventory(feed_dfs: dict[Feed, DataFrame]) -> DataFrame:
    """Return the row count and pickup time range of each non-empty monthly file."""
    return union_all(
        _aggregate_by_file(raw_df, feed, {}).select(F.lit(feed.name).alias("src"), "*")
        for feed, raw_df in feed_dfs.items()
    )


def conversion_report(
    raw_df: DataFrame, feed: Feed, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return a registered feed's file inventory with null counts and post-cleaning totals.

    Values that cannot be cast to the declared type become null, so high null counts expose files
    with severe schema drift.
    """
    is_valid = ~is_rejected(year)
    null_checks = {
        name: F.isnull(column) for name, column in _NULL_CHECK_COLUMNS.items()
    }
    conditions = {**null_checks, "kept_rows": is_valid}
    fare_sum = zero_if_null(F.sum(F.when(is_valid, F.col("fare_amount"))))
    metrics = {
        **dict(zip(conditions, count_by_condition(conditions))),
        "kept_fare_sum": fare_sum,
    }
    return _aggregate_by_file(raw_df, feed, metrics)


def read_feed_files(
    spark: SparkSession,
    feed: Feed,
    paths: Sequence[str],
    keep: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Read a feed's files into the unified schema, tolerating drift in column types and name case.

    Spark's reader fails when a column is an integer in one file and a float or string in another,
    so casting after the read does not work. Instead, files are grouped by their Parquet footer
    schema, and each group is scanned and cast separately.
    """
    raw_dfs = (
        spark.read.options(**options).schema(schema).parquet(*map(literal, group_paths))
        for schema, group_paths in _group_by_schema(
            spark, feed, paths, **options
        ).items()
    )
    return union_all(conform(raw_df, feed, keep) for raw_df in raw_dfs)


def read_feed_table(
    spark: SparkSession, feed: Feed, path: str, keep: Sequence[str]
) -> DataFrame:
    """Read a single file, or every file in a table directory, using :func:`read_feed_files`."""
    files = filesystem.list_data_files(spark, path)
    if len(files) <= 1:
        return read_feed_files(spark, feed, [path], keep)
    return read_feed_files(spark, feed, files, keep, basePath=path)


def read_feeds(
    spark: SparkSession, root: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Read all monthly files of the given feeds into the unified trip schema."""
    return union_all(
        read_feed_files(spark, feed, _list_feed_files(spark, root, feed))
        for feed in feeds
    )


def read_months(
    spark: SparkSession, root: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Like :func:`read_feeds`, but add a ``file_month`` column that lets filters prune files."""

    def read_monthly_file(feed_file: tuple[Feed, str]) -> DataFrame:
        feed, path = feed_file
        return read_feed_files(spark, feed, [path]).withColumn(
            "file_month", F.lit(_parse_month(path))
        )

    feed_files = [
        (feed, path) for feed in feeds for path in _list_feed_files(spark, root, feed)
    ]
    return union_all(run_concurrently(spark, read_monthly_file, feed_files))


def _list_feed_files(
    spark: SparkSession, root: str, feed: Feed, year: int | None = None
) -> list[str]:
    pattern = file_pattern(root, feed, year)
    paths = filesystem.glob_paths(spark, pattern)
    if not paths:
        raise FileNotFoundError(f"no {feed.name} files match {pattern}")
    return paths


def _group_by_schema(
    spark: SparkSession, feed: Feed, paths: Sequence[str], **options: str
) -> dict[StructType, list[str]]:
    """Group ``paths`` by file schema, failing if any file is missing a required column."""

    def read_schema(path: str) -> StructType:
        return spark.read.options(**options).parquet(literal(path)).schema

    paths_by_schema = defaultdict(list)
    for path, schema in zip(paths, run_concurrently(spark, read_schema, paths)):
        require_columns(f"{feed.name} ({path})", schema, list(feed.sources.values()))
        paths_by_schema[schema].append(path)
    return paths_by_schema


def _aggregate_by_file(
    raw_df: DataFrame, feed: Feed, metrics: dict[str, Column]
) -> DataFrame:
    """Compute the row count, pickup time range and additive ``metrics`` per monthly file.

    Rows are pre-aggregated by part file so that the file name is parsed only once per part.
    """
    trips = conform(raw_df.withColumn("part", F.input_file_name()), feed, keep=["part"])
    part_stats = trips.groupBy("part").agg(
        F.count("*").alias("num_rows"),
        F.min("pickup_datetime").alias("min_pickup"),
        F.max("pickup_datetime").alias("max_pickup"),
        *(expr.alias(name) for name, expr in metrics.items()),
    )
    return part_stats.groupBy(_file_name(F.col("part")).alias("file_name")).agg(
        F.sum("num_rows").alias("num_rows"),
        F.min("min_pickup").alias("min_pickup"),
        F.max("max_pickup").alias("max_pickup"),
        *(F.sum(name).alias(name) for name in metrics),
    )


def _parse_month(path: str) -> str:
    return re.match(MONTH_IN_PATH, path)[1]


def _file_name(uri: Column) -> Column:
    """Extract the monthly file name from the URI of the file or one of its part files."""
    encoded_name = F.regexp_extract(uri, r".*/([^/]+_tripdata_[^/]*\.parquet)", 1)
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
