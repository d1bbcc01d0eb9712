"""Scratch storage under ``spark.checkpoint.dir`` that survives executor loss.

Each application creates its own subdirectory, which is deleted when the application exits.
"""

import tempfile
from collections.abc import Sequence
from functools import cache
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from kerbflow.sources.filesystem import resolve

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_get_app_scratch_dir(spark, _get_scratch_root(spark))}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _table_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`materialize`. They must not be read again."""
    for df in dfs:
        fs, hadoop_path = resolve(df.sparkSession, _table_paths.pop(df))
        fs.delete(hadoop_path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _get_app_scratch_dir(spark: SparkSession, shared: str) -> str:
    app_dir = f"{shared}/kerbflow-{uuid4().hex}"
    fs, hadoop_path = resolve(spark, app_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return app_dir
