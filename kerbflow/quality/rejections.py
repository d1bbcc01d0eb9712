"""Quarantine and count the rows rejected by cleaning, so the rules can be audited."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.labels import first_matching_label
from kerbflow.functions.numeric import percent
from kerbflow.operators.cleaning import rule_violations, is_rejected
from kerbflow.operators.counting import count_trips, count_trips_where
from kerbflow.schema import DEFAULT_YEAR
from kerbflow.sources.warehouse import Layout, Warehouse

QUARANTINE_TABLE = "rejected_trips"


def rejected_trips(unified: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return rejected rows with a ``bad_<rule>`` flag for each of the four cleaning rules."""
    flags = {f"bad_{rule}": failed for rule, failed in rule_violations(year).items()}
    return unified.filter(is_rejected(year)).withColumns(flags)


def quarantine(
    unified: DataFrame, warehouse: Warehouse, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Overwrite the quarantine table with the rejected trips and return it."""
    layout = Layout(partition_by=["trip_type"])
    return warehouse.store(QUARANTINE_TABLE, rejected_trips(unified, year), layout)


def count_rejections_by_rule(unified: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Count raw and kept rows per feed, attributing each rejection to its first failed rule."""
    violations = {
        f"lost_{rule}": failed for rule, failed in rule_violations(year).items()
    }
    outcomes = count_trips(
        unified,
        "trip_type",
        first_matching_label(violations, "kept_rows").alias("fate"),
    )
    raw_rows = F.col("raw_rows")
    return (
        outcomes.groupBy("trip_type")
        .agg(
            F.sum("trips").alias("raw_rows"),
            *(
                count_trips_where(F.col("fate") == label).alias(label)
                for label in [*violations, "kept_rows"]
            ),
        )
        .withColumn("lost_pct", percent(raw_rows - F.col("kept_rows"), raw_rows))
    )
