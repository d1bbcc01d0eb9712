"""Builders for small input datasets. All trips, locations and base numbers are synthetic."""

import csv
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kerbflow.schema import (
    FEEDS,
    REPLY_LOG_SCHEMA,
    TEXT,
    YELLOW,
    ZONE_FILE,
    ZONE_SCHEMA,
    extend_schema,
)
from kerbflow.sources.monthly_files import monthly_path

MONDAY = datetime(2025, 6, 2, 10)

_SCHEMA_DRIFT_TYPES = {
    "tpep_pickup_datetime": pa.string(),
    "tpep_dropoff_datetime": pa.string(),
    "passenger_count": pa.float64(),
    "RatecodeID": pa.float64(),
    "payment_type": pa.int32(),
    "fare_amount": pa.string(),
    "improvement_surcharge": pa.int64(),
}

SCHEMAS = {
    **{
        feed.table: to_arrow_schema(extend_schema(feed.schema, file_month=TEXT))
        for feed in FEEDS
    },
    "taxi_zones": to_arrow_schema(ZONE_SCHEMA),
    "zone_csv_lines": pa.schema({"line_no": pa.int64(), "line_text": pa.string()}),
    "holiday_calendar": pa.schema(
        {"holiday_date": pa.date32(), "holiday_name": pa.string()}
    ),
    "model_replies": to_arrow_schema(REPLY_LOG_SCHEMA),
    "submitted_queries": pa.schema(
        {
            "query_id": pa.int64(),
            "submitted_at": pa.timestamp("us"),
            "sql_text": pa.string(),
        }
    ),
    "saved_questions": pa.schema(
        {"question_id": pa.int64(), "question": pa.string(), "reply": pa.string()}
    ),
}
SCHEMAS["yellow_redelivered"] = pa.schema(
    (
        field.name.replace("Airport", "airport"),
        _SCHEMA_DRIFT_TYPES.get(field.name, field.type),
    )
    for field in SCHEMAS[YELLOW.table]
)
_FEED_BY_TABLE = {**{feed.table: feed for feed in FEEDS}, "yellow_redelivered": YELLOW}

ZONES = [
    (1, "North", "Harbour", "Core"),
    (2, "South", "Market", "Outer"),
    (3, "South", "Park", None),
]


def make_trip(start=MONDAY, seconds=900, **overrides):
    """Build a valid card-paid trip from zone 1 to zone 2, using the unified column names."""
    has_dropoff = start is not None and seconds is not None
    return {
        "vendor_id": 1,
        "pickup_datetime": start,
        "dropoff_datetime": start + timedelta(seconds=seconds) if has_dropoff else None,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "pu_location_id": 1,
        "do_location_id": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 13.0,
        "dispatching_base_num": "B1",
        "file_month": f"{start or MONDAY:%Y-%m}",
        **overrides,
    }


def make_route_trip(origin, destination, **overrides):
    return make_trip(pu_location_id=origin, do_location_id=destination, **overrides)


def make_input_table(table_name, rows):
    """Build an Arrow input table from :func:`make_trip` dicts for feeds, or tuples otherwise."""
    schema = SCHEMAS[table_name]
    if table_name in _FEED_BY_TABLE:
        unified_names = {
            source.lower(): column
            for column, source in _FEED_BY_TABLE[table_name].sources.items()
        }
        rows = [
            [
                _coerce_value(
                    row.get(unified_names.get(f.name.lower(), f.name)), f.type
                )
                for f in schema
            ]
            for row in rows
        ]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir, **tables):
    """Write all input tables. By default the zone lookup has three rows and the rest are empty."""
    tables = {"taxi_zones": ZONES, **tables}
    for table_name in SCHEMAS:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def add_file(data_dir, table_name, rows, typed_like=None):
    """Add a Parquet part file to a table's directory and return its path."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_input_table(typed_like or table_name, rows), path)
    return path


def publish(root, feed, month, rows, typed_like=None):
    """Write one monthly source file in the publisher's layout and return its path."""
    path = Path(monthly_path(root, feed, month))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_input_table(typed_like or feed.table, rows).drop_columns("file_month"),
        path,
    )
    return path


def write_source_files(root, zones=ZONES):
    """Populate a source directory with the zone CSV and one June trip per feed."""
    for feed in FEEDS:
        publish(root, feed, "2025-06", [make_trip()])
    with open(root / ZONE_FILE, "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([ZONE_SCHEMA.names, *zones])
    return str(root)


def _coerce_value(value, data_type):
    return str(value) if value is not None and data_type == pa.string() else value
