"""Readers for the zone lookup CSV: a header, then ``LocationID,Borough,Zone,service_zone`` rows."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.conform import require_columns
from kerbflow.schema import TEXT, ZONE_SCHEMA, struct_of
from kerbflow.sources.catalog import register_files
from kerbflow.sources.warehouse import Warehouse

MALFORMED_LINES_TABLE = "malformed_zone_lines"

# Quotes inside a quoted field are escaped by doubling them.
CSV_DIALECT = {"quote": '"', "escape": '"'}
_FILE_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "multiLine": "true",
    "mode": "FAILFAST",
}
_LINES_TO_LOG = 20

log = logging.getLogger(__name__)


class ParsedZones(NamedTuple):
    zones: DataFrame
    malformed: DataFrame


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup CSV, failing on a malformed record rather than dropping a zone."""
    _validate_required_columns(spark, path)
    return spark.read.options(**_FILE_OPTIONS).csv(path, ZONE_SCHEMA)


def register_zone_file(spark: SparkSession, namespace: str, path: str) -> DataFrame:
    """Like :func:`read_zone_file`, but register the external table ``<namespace>.ext_zones``."""
    _validate_required_columns(spark, path)
    table = f"{namespace}.ext_zones"
    return register_files(spark, table, path, "csv", ZONE_SCHEMA, **_FILE_OPTIONS)


def parse_zone_lines(lines: DataFrame) -> ParsedZones:
    """Parse numbered CSV lines (``line_no``, ``line_text``) into zones and malformed lines.

    The first line is always skipped as the header. A valid line has exactly four fields, the first
    of which is a 64-bit integer. Empty fields become null, and duplicate IDs are kept.
    """
    id_col, *attribute_cols = ZONE_SCHEMA.names
    string_schema = struct_of(**dict.fromkeys(ZONE_SCHEMA.names, TEXT), unparsed=TEXT)
    options = {**CSV_DIALECT, "columnNameOfCorruptRecord": "unparsed"}
    header_line_no = lines.select(F.min("line_no")).scalar()
    location_id = F.when(
        F.col(id_col).rlike(r"\A[+-]?\d+\z"), F.col(id_col).try_cast("long")
    )
    records = (
        lines.filter(F.col("line_no") > header_line_no)
        .withColumn(
            "fields", F.from_csv("line_text", string_schema.simpleString(), options)
        )
        .select("line_no", "line_text", "fields.*")
        .withColumn(id_col, location_id)
    )
    is_valid = F.col("unparsed").isNull() & F.col(id_col).isNotNull()
    return ParsedZones(
        zones=records.filter(is_valid).select("line_no", id_col, *attribute_cols),
        malformed=records.filter(~is_valid).select("line_no", "line_text"),
    )


def load_zone_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the valid zones in ``lines``. Malformed lines are quarantined with a warning."""
    parsed = parse_zone_lines(lines)
    malformed = warehouse.store(MALFORMED_LINES_TABLE, parsed.malformed)
    line_numbers = [
        row.line_no
        for row in malformed.select("line_no").sort("line_no").take(_LINES_TO_LOG)
    ]
    if line_numbers:
        log.warning(
            "skipped malformed zone lines, starting with %s; all are listed in %s",
            line_numbers,
            warehouse.path(MALFORMED_LINES_TABLE),
        )
    return parsed.zones


def _validate_required_columns(spark: SparkSession, path: str) -> None:
    """Fail if the CSV header has too few columns.

    Columns are read by position, so header names are only used to report which ones are missing.
    """
    header_schema = spark.read.options(**_FILE_OPTIONS).csv(path).schema
    if len(header_schema) < len(ZONE_SCHEMA):
        require_columns(f"zones ({path})", header_schema, ZONE_SCHEMA.names)
