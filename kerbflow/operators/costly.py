"""Helpers for compute-heavy transformations whose cost the planner underestimates from size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism so that a small input does not run as one task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap named columns for a ``select`` so that later filters are not pushed below them.

    Spark pushes a filter below a projection by recursively inlining the definition of every column
    it references. For layered text parsing, this multiplies the work hundreds of times. Filters on
    a generator's output are not pushed down.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
