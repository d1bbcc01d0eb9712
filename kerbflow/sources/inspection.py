"""Schema inspection and row previews for the raw sources."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.conform import require_columns, union_all
from kerbflow.schema import FEEDS, ZONE_SCHEMA

_REQUIRED_COLUMNS = {
    **{feed.name: list(feed.sources.values()) for feed in FEEDS},
    "zones": ZONE_SCHEMA.names,
}
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def describe(spark: SparkSession, sources: Mapping[str, DataFrame]) -> DataFrame:
    """List each source's columns and data types as stored.

    Fails if a feed or the zone lookup is missing a required column.
    """
    columns = []
    for name, source_df in sources.items():
        require_columns(name, source_df.schema, _REQUIRED_COLUMNS.get(name, ()))
        columns += [
            {
                "src": name,
                "ordinal_position": position,
                "column_name": field.name,
                "data_type": field.dataType.simpleString(),
            }
            for position, field in enumerate(source_df.schema, start=1)
        ]
    return spark.createDataFrame(pa.Table.from_pylist(columns))


def preview(sources: Mapping[str, DataFrame], num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary raw rows from each source.

    Rows are serialized as JSON so that sources with different schemas can be unioned.
    """
    row_json = F.to_json(F.struct("*"), _JSON_OPTIONS)
    return union_all(
        source_df.limit(num_rows).select(
            F.lit(name).alias("src"), row_json.alias("row_json")
        )
        for name, source_df in sources.items()
    )
