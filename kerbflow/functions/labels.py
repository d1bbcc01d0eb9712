"""Build label and count expressions from a mapping of named conditions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first true condition; later conditions are not evaluated."""
    return F.coalesce(
        *(F.when(cond, name) for name, cond in conditions.items()), F.lit(default)
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of all true conditions."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def count_by_condition(conditions: Mapping[str, Column]) -> list[Column]:
    """Return one ``count_if`` aggregate per condition, aliased to the condition's name."""
    return [F.count_if(cond).alias(name) for name, cond in conditions.items()]
