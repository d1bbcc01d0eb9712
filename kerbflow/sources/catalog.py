"""Register external tables and views in the catalog so files can be queried in place."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbflow.sources.filesystem import qualify_path


def create_namespace(spark: SparkSession, namespace: str) -> None:
    """Create a catalog namespace if it does not exist."""
    spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", {"name": namespace})


def register_files(
    spark: SparkSession,
    table: str,
    path: str,
    file_format: str,
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Register a path or glob pattern as an external table, replacing any existing registration.

    No data is copied. If a managed table has the same name, the call fails instead of dropping it.
    """
    unregister(spark, table)
    return spark.catalog.createTable(
        table, qualify_path(spark, path), file_format, schema, **options
    )


def define_view(spark: SparkSession, name: str, statement: str) -> None:
    """Create or replace a catalog view. An existing view is updated atomically."""
    if _get_table_type(spark, name) == "VIEW":
        spark.sql(f"ALTER VIEW {name} AS {statement}")
    else:
        unregister(spark, name)
        spark.sql(f"CREATE VIEW {name} AS {statement}")


def unregister(spark: SparkSession, name: str) -> None:
    """Drop a view or external table from the catalog without deleting any files."""
    if object_type := {"VIEW": "VIEW", "EXTERNAL": "TABLE"}.get(
        _get_table_type(spark, name)
    ):
        spark.sql(f"DROP {object_type} IDENTIFIER(:name)", {"name": name})


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )
