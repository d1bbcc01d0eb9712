"""Entry points for running individual build stages on a data directory to inspect their output."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.dataset import open_trips
from kerbflow.operators.conform import register_unified_view
from kerbflow.schema import FHV, GREEN, YELLOW


def conform_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the yellow feed to the unified schema."""
    return open_trips(spark, data_dir).unified([YELLOW])


def conform_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the green feed to the unified schema."""
    return open_trips(spark, data_dir).unified([GREEN])


def conform_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the for-hire feed to the unified schema."""
    return open_trips(spark, data_dir).unified([FHV])


def unify_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all three feeds in the unified schema and register the ``unified_trips`` view."""
    return register_unified_view(open_trips(spark, data_dir).unified())


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unified trips that pass the cleaning rules, before enrichment."""
    return open_trips(spark, data_dir).cleaned()
