"""Mix sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.grouping import look_up, with_running_total
from kerbflow.sources.scratch import materialize, release

Weights = Mapping[str | None, float] | Sequence[float]

_DRAW_BITS = 53


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def build_mixing_plan(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` in words, `compute_source_rates` output and ``copies``.

    Each document gets floor(rate) copies, plus one more with probability equal to the fractional
    part of the rate. Sampling uses a hash of ``seed`` and ``doc_id``, so it is deterministic and
    duplicate rows get the same number of copies.
    """
    sizes_df = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    rates_df = compute_source_rates(sizes_df, weights, budget, max_repeats)
    return look_up(sizes_df, rates_df, ["source"]).withColumn(
        "copies", _sample_copy_count(seed)
    )


def mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, replicating input rows unchanged as in `build_mixing_plan`."""
    sizes_df = documents.select("source", word_count("text").alias("size"))
    rates_df = compute_source_rates(sizes_df, weights, budget, max_repeats)
    nested_df = documents.select("doc_id", "source", F.struct("*").alias("document"))
    exploded_copies = F.explode(
        F.array_repeat(F.lit(0), _sample_copy_count(seed).cast("int"))
    )
    return (
        look_up(nested_df, rates_df, ["source"])
        .select("document", exploded_copies)
        .select("document.*")
    )


def compute_source_rates(
    sizes_df: DataFrame, weights: Weights, budget: float = 1.0, max_repeats: float = 3
) -> DataFrame:
    """Compute ``source_size``, ``target`` and the sampling ``rate`` for each ``source``.

    ``source_size`` is the sum of the ``size`` column, and ``rate`` is ``target / source_size``.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence
    cycled over the sources in code-point order, nulls last. The sources share ``budget`` times the
    total size. Each target is capped at ``max_repeats`` times its source's size, and the excess is
    redistributed by weight. Sources with no words get a target and rate of 0.
    """
    totals_df = materialize(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    weighted_df = materialize(_with_weights(totals_df, weights))
    size_cap = F.col("source_size") * float(max_repeats)
    target = F.least(
        size_cap,
        F.col("weight") * _solve_share_per_weight(weighted_df, size_cap, budget),
    )
    rate = F.least(
        F.coalesce(F.try_divide(target, "source_size"), F.lit(0)), F.lit(max_repeats)
    )
    rates_df = materialize(
        weighted_df.select(
            "source", "source_size", target.alias("target"), rate.alias("rate")
        )
    )
    release(totals_df, weighted_df)
    return rates_df


def _with_weights(totals_df: DataFrame, weights: Weights) -> DataFrame:
    source = F.col("source")
    if isinstance(weights, Mapping):
        map_args = [
            F.lit(item)
            for entry in weights.items()
            if entry[0] is not None
            for item in entry
        ]
        mapped_weight = F.create_map(*map_args).cast("map<string,double>")[source]
        weight = F.when(source.isNull(), weights.get(None)).otherwise(mapped_weight)
        return totals_df.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked_df = with_running_total(
        totals_df, [source.isNull(), source], F.lit(1), totals_df.count()
    )
    index = ((F.col("running") - 1) % len(weights)).cast("int")
    return ranked_df.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[index]
    )


def _solve_share_per_weight(
    weighted_df: DataFrame, size_cap: Column, budget: float
) -> float:
    """Find the share per unit weight by water-filling until no more sources reach their cap."""
    share = 0.0
    while True:
        is_capped = F.col("weight") * share >= size_cap
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, size_cap).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        [[next_share]] = weighted_df.agg(
            F.try_divide(remaining_budget, uncapped_weight)
        ).collect()
        if next_share is None or next_share <= share:
            return share
        share = next_share


def _sample_copy_count(seed: int) -> Column:
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - _DRAW_BITS)
    base_copies = F.floor("rate")
    return base_copies + (
        hash_bits / 2**_DRAW_BITS < F.col("rate") - base_copies
    ).cast("long")
