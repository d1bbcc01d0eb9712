"""Lookup joins that broadcast small lookups and salt skewed keys for large ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.sources.scratch import materialize, release

# Applies to compressed file size; the in-memory size is several times larger.
MAX_BROADCAST_BYTES = 8 * 2**20
# Target rows per salt bucket. A key with at least twice this many rows is treated as hot.
ROWS_PER_SALT = 2**15

_SAMPLED_PER_SALT = 16
# Caps the hot key broadcast. Any omitted key holds less than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 2**15
# Salts are hash partitioned, so each partition needs several for an even distribution.
_SALTS_PER_PARTITION = 4


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate from the source files, or a very large value if unknown."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(rows: DataFrame) -> bool:
    return estimated_bytes(rows) <= MAX_BROADCAST_BYTES


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint only if ``lookup`` is known to be small.

    A larger lookup is returned unchanged and gets a shuffle join. If it grows with the data and
    the join keys may be skewed, use `join_lookup`.
    """
    return F.broadcast(lookup) if is_broadcastable(lookup) else lookup


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join without sending all of a hot key's rows to one task."""
    rows, lookup, salt_cols = prepare_skew_join(rows, lookup, keys)
    return rows.join(lookup, [*keys, *salt_cols], how).drop(*salt_cols)


def prepare_skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a `join_lookup` and any salt columns to add to the join ``keys``.

    A small lookup is broadcast. For a large one, an extra scan of the join keys in ``rows`` finds
    the hot keys. Their rows are spread across several salts, and the matching lookup rows are
    replicated for each salt. Salts come from a row hash, so task retries are deterministic. Exact
    duplicate rows share a salt; that skew is left to adaptive query execution.
    """
    if is_broadcastable(lookup):
        return rows, F.broadcast(lookup), []
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    hot_keys = _find_hot_keys(rows, key_hash)
    if hot_keys.isEmpty():
        release(hot_keys)
        return rows, lookup, []

    hash_col, num_salts_col, salt_col = (
        unique_column_name(name, rows, lookup) for name in ("hash", "salts", "salt")
    )

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(hot_keys.toDF(hash_col, num_salts_col)),
            key_hash == F.col(hash_col),
            "left",
        )
        return joined.withColumn(salt_col, salt_expr).drop(hash_col, num_salts_col)

    row_salt = F.when(F.col(num_salts_col).isNull(), 0).otherwise(
        F.pmod(_row_hash(rows), num_salts_col)
    )
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.coalesce(num_salts_col, F.lit(1)) - 1)
    )
    return add_salt(rows, row_salt), add_salt(lookup, exploded_salts), [salt_col]


def unique_column_name(name: str, *tables: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``tables``."""
    existing_names = {column.lower() for table in tables for column in table.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Return hot key hashes and salt counts, materialized so both join sides see the same set."""
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows)
    return materialize(
        rows.select(key_hash.alias("hash"))
        .sample(_SAMPLED_PER_SALT / ROWS_PER_SALT, seed=0)
        .groupBy("hash")
        .agg(F.floor(F.count("*") / _SAMPLED_PER_SALT).alias("salts"))
        .filter("salts > 1")
        .orderBy(F.desc("salts"))
        .limit(_MAX_HOT_KEYS)
        .withColumn("salts", F.least("salts", F.lit(max_salts)))
    )


def _row_hash(rows: DataFrame) -> Column:
    """Hash all columns except those containing maps or variants, which Spark cannot hash."""
    names = (
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return F.xxhash64(*(f"`{name.replace('`', '``')}`" for name in names))
