"""Filter documents using keep/drop verdicts keyed by ``doc_id``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.grouping import look_up
from kerbflow.sources.scratch import materialize


def filter_documents(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` marked ``kept`` in ``verdicts`` (one per row), unchanged.

    Rows that share a ``doc_id`` are retained if any of them is kept, then deduplicated by text.
    Only rejected and duplicate ids are joined, so texts are not shuffled while that set is small.
    """
    verdicts_by_id = verdicts.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    rejected_or_duplicate = materialize(verdicts_by_id.filter("NOT kept OR rows > 1"))
    unique_documents = look_up(
        documents, rejected_or_duplicate.select("doc_id"), ["doc_id"], "left_anti"
    )
    duplicate_ids = rejected_or_duplicate.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_documents
    dedup_window = Window.partitionBy("doc_id", F.coalesce("text", F.lit(""))).orderBy(
        "text"
    )
    return unique_documents.union(
        look_up(documents, duplicate_ids, ["doc_id"], "left_semi")
        .select(
            F.struct("*").alias("document"),
            F.row_number().over(dedup_window).alias("copy"),
        )
        .filter("copy = 1")
        .select("document.*")
    )
