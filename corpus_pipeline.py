"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last preserve the input schema, including any extra columns. Null text is
treated as an empty string, and empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm.exact_dedup import exact_duplicate_groups
from kerbflow.llm.grouping import look_up
from kerbflow.llm.mixing import mix
from kerbflow.llm.queries import (
    SOURCE_WEIGHTS,
    classify_toxicity,
    pack_documents,
    read_table,
)
from kerbflow.llm.selection import filter_documents
from kerbflow.llm.simhash import near_duplicate_groups
from kerbflow.session import start_session
from kerbflow.sources.scratch import materialize, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    Rows with the same ID are classified independently, based on their text and language.
    """
    join_keys = ("doc_id", "lang", "variant")
    text_hash = F.xxhash64("text").alias("variant")
    doc_struct = F.struct("*").alias("document")
    keyed_docs = docs.select("doc_id", "lang", text_hash, "text", doc_struct)
    classified = classify_toxicity(spark, keyed_docs.drop("document"), sf_dir)
    toxic_keys = materialize(
        classified.filter("rejected").select(*join_keys).distinct()
    )
    return look_up(keyed_docs.drop("text"), toxic_keys, join_keys, "left_anti").select(
        "document.*"
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest ID. Identical rows are reduced to one."""
    return filter_documents(docs, exact_duplicate_groups(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each group."""
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return filter_documents(docs, groups.withColumn("kept", is_canonical))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep the same ID."""
    return mix(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks, including those of duplicate rows, into 4,096-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    materialized = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*materialized)
        materialized = [docs]
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(start_session(), arguments.tables).write.parquet(arguments.output)
