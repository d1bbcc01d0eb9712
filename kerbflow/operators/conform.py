"""Conform feeds with different schemas to the unified trip schema."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from kerbflow.functions.casts import coerce
from kerbflow.schema import UNIFIED_SCHEMA, UNIFIED_VIEW, Feed


class MissingColumnError(ValueError):
    """Raised when a source is missing a column that the build requires."""


def require_columns(
    source: str, schema: StructType, required: Sequence[str]
) -> list[StructField]:
    """Return the field for each required column (case-insensitive), raising if any is missing."""
    fields_by_name = {field.name.lower(): field for field in schema}
    missing = [name for name in required if name.lower() not in fields_by_name]
    if missing:
        raise MissingColumnError(f"source {source} lacks column {', '.join(missing)}")
    return [fields_by_name[name.lower()] for name in required]


def conform(raw_df: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Project a feed onto the 25 unified columns, followed by the columns in ``keep``.

    No rows are dropped. Columns that the feed does not provide are null. Only columns whose stored
    type has drifted are cast, which preserves predicate pushdown for the others.
    """
    fields = require_columns(feed.name, raw_df.schema, [*feed.sources.values(), *keep])
    source_fields = dict(zip([*feed.sources, *keep], fields))
    exprs = {
        **{
            field.name: f"NULL::{field.dataType.simpleString()}"
            for field in UNIFIED_SCHEMA
        },
        **{
            name: cast_field_expr(source_fields[name], UNIFIED_SCHEMA[name])
            for name in feed.sources
        },
        **{name: f"`{source_fields[name].name}`" for name in keep},
        "trip_type": f"'{feed.name}'",
    }
    return raw_df.selectExpr(*(f"{expr} AS `{name}`" for name, expr in exprs.items()))


def declared_schema_exprs(feed: Feed, source_schema: StructType) -> list[str]:
    """Build SQL expressions that map ``source_schema`` to the feed's declared columns and types."""
    fields_by_name = {field.name.lower(): field for field in source_schema}

    def build_expr(declared: StructField) -> str:
        source_field = fields_by_name.get(declared.name.lower())
        return (
            cast_field_expr(source_field, declared)
            if source_field
            else f"NULL::{declared.dataType.simpleString()}"
        )

    return [f"{build_expr(declared)} AS `{declared.name}`" for declared in feed.schema]


def cast_field_expr(source_field: StructField, target_field: StructField) -> str:
    return coerce(
        f"`{source_field.name}`", source_field.dataType, target_field.dataType
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union by name without deduplicating: trips have no key, so equal rows are distinct trips."""
    return reduce(DataFrame.unionByName, dfs)


def register_unified_view(unified: DataFrame) -> DataFrame:
    """Create or replace a temporary view of the unified trips without materializing them."""
    unified.createOrReplaceTempView(UNIFIED_VIEW)
    return unified.sparkSession.table(UNIFIED_VIEW)
