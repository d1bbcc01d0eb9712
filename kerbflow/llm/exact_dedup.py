"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972).

Texts are split into blocks, which are sorted and dictionary-encoded as integer IDs (``name``).
Adjacent IDs are paired and encoded again until one ID represents the whole text. Hashes are used
to partition blocks, never to compare them, so different texts cannot share an ID.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.grouping import look_up
from kerbflow.operators.joins import get_shuffle_partitions
from kerbflow.sources.scratch import materialize, release

# Composite row key: the document ID plus a text checksum to disambiguate duplicate IDs.
_ROW_KEY = ("doc_id", "variant")

_BUCKET_BITS = 32
# Sampling detects hot keys that would fill a quarter of a shuffle partition, up to this limit.
_MAX_HOT_KEYS = 8192
_MIN_HOT_COUNT = 16
_SAMPLED_PER_PARTITION = 64


def exact_duplicate_groups(
    documents: DataFrame, block_bytes: int = 2048, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Return ``doc_id``, the ``carry`` columns and the exact-duplicate group of each input row.

    ``keep_id`` is the group's largest ID, ``group_size`` is its row count, and ``kept`` flags rows
    with that ID. Null and empty texts form one group. Repeated rows are each counted and get the
    same result. ``block_bytes`` only affects performance.
    """
    passthrough_cols = [
        F.col(name).alias(f"carried_{index}") for index, name in enumerate(carry)
    ]
    encoded_df = _assign_text_ids(
        documents.select("doc_id", "text", *passthrough_cols), block_bytes
    )
    groups = encoded_df.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicate_groups = materialize(groups.filter("group_size > 1"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return look_up(encoded_df, duplicate_groups, ["level", "name"]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        *(F.col(f"carried_{index}").alias(name) for index, name in enumerate(carry)),
    )


def _assign_text_ids(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Replace ``text`` with a (``level``, ``name``) pair that uniquely identifies its content."""
    sample_size = _SAMPLED_PER_PARTITION * get_shuffle_partitions(documents)
    fraction = min(1.0, sample_size / max(documents.count(), 1))
    sample_df = _split_into_blocks(documents.sample(fraction, seed=0), block_bytes)
    levels = [
        _dictionary_encode_keys(_split_into_blocks(documents, block_bytes), sample_df)
    ]
    [[max_block_index]] = levels[0].agg(F.max("last")).collect()
    for _ in range((max_block_index or 0).bit_length()):
        pending_df = levels[-1].filter("last > 0")
        is_sampled = F.pmod(F.xxhash64(*_ROW_KEY), round(1 / fraction)) == 0
        levels.append(
            _dictionary_encode_keys(
                _pair_adjacent_ids(pending_df),
                _pair_adjacent_ids(pending_df.filter(is_sampled)),
            )
        )

    completed_dfs = (
        level_df.filter("last = 0").select(
            *_ROW_KEY, F.lit(level).alias("level"), "name"
        )
        for level, level_df in enumerate(levels)
    )
    text_ids = reduce(DataFrame.union, completed_dfs).distinct().alias("identities")
    doc_rows = levels[0].filter("place = 0").drop("place", "last", "name").alias("rows")
    join_condition = [
        F.col(f"rows.{key}").eqNullSafe(F.col(f"identities.{key}")) for key in _ROW_KEY
    ]
    encoded_df = doc_rows.join(text_ids, join_condition).select(
        "rows.*", "level", "name"
    )
    encoded_df = materialize(encoded_df.drop("variant"))
    release(*levels)
    return encoded_df


def _split_into_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into blocks (``key``), indexed by ``place`` from 0 to ``last``.

    Passthrough columns are populated only on the first block.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    last_index = (F.greatest(F.length("bytes") - 1, F.lit(0)) / block_bytes).cast("int")
    block = F.substring("bytes", F.col("place") * block_bytes + 1, block_bytes)
    passthrough_cols = documents.drop("doc_id", "text").columns
    return (
        documents.withColumn("bytes", text_bytes)
        .withColumns({"variant": F.xxhash64("bytes"), "last": last_index})
        .withColumn("place", F.explode(F.sequence(F.lit(0), "last")))
        .withColumns(
            {
                name: F.when(F.col("place") == 0, F.col(name))
                for name in passthrough_cols
            }
        )
        .select(*_ROW_KEY, "place", "last", block.alias("key"), *passthrough_cols)
    )


def _pair_adjacent_ids(level_df: DataFrame) -> DataFrame:
    """Pair adjacent IDs into the next level's keys, padding an unpaired last ID with null."""
    pair_ids = (
        F.max(F.when(F.col("place") % 2 == parity, F.col("name"))) for parity in (0, 1)
    )
    parent_indices = (
        F.shiftright(column, 1).alias(column) for column in ("place", "last")
    )
    return level_df.groupBy(*_ROW_KEY, *parent_indices).agg(
        F.struct(*pair_ids).alias("key")
    )


def _dictionary_encode_keys(df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Materialize ``df`` with each distinct ``key`` replaced by a unique integer ID in ``name``.

    An ID combines the key's hash bucket and its dense rank within that bucket. Hot keys found in
    ``sample_df`` would cause skew, so they are assigned negative IDs separately, and their rows
    are salted across all buckets with the key set to null.
    """
    hot_keys = materialize(
        sample_df.groupBy("key")
        .count()
        .filter(F.col("count") >= _MIN_HOT_COUNT)
        .orderBy(F.desc("count"), "key")
        .limit(_MAX_HOT_KEYS)
        .select("key", (-F.row_number().over(Window.orderBy("key"))).alias("hot_name"))
    )
    num_buckets = 2**_BUCKET_BITS
    is_cold = F.col("hot_name").isNull()
    bucket_hash = F.when(is_cold, F.xxhash64("key")).otherwise(
        F.xxhash64(*_ROW_KEY, "place")
    )
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("key")).cast("long")
    encoded_df = materialize(
        df.join(F.broadcast(hot_keys), "key", "left")
        .withColumns(
            {
                "bucket": F.pmod(bucket_hash, num_buckets),
                "key": F.when(is_cold, F.col("key")),
            }
        )
        .withColumn(
            "name", F.coalesce("hot_name", rank * num_buckets + F.col("bucket"))
        )
        .drop("key", "hot_name", "bucket")
    )
    release(hot_keys)
    return encoded_df
