"""Answer natural-language questions with metrics from the stored fact table."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kerbflow.operators.conform import union_all
from kerbflow.questions.adhoc import FactSession
from kerbflow.questions.screening import screen
from kerbflow.questions.translation import RANK_COLUMN, translate
from kerbflow.schema import DOUBLE, FACT_SCHEMA, LONG, TEXT, struct_of
from kerbflow.session import run_concurrently
from kerbflow.sources.scratch import materialize
from kerbflow.sources.stored_facts import read_zones
from kerbflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_METRICS_SCHEMA = struct_of(question_no=LONG, label=TEXT, measure_no=LONG, value=DOUBLE)


class Answers(NamedTuple):
    """Each question's ``sql``, ``explanation`` and ``declined`` flag, plus the computed metrics."""

    statements: DataFrame
    figures: DataFrame


def compute_answers(questions: Sequence[str], warehouse: Warehouse) -> Answers:
    """Translate each question to SQL, validate it and run it. ``question_no`` starts at 1.

    The metrics have one row per question, group and measure. ``label`` is the group key as a
    string, or null for ungrouped results. Rows with null group keys or values are dropped. Declined
    questions are not run, and their ``explanation`` gives the reason.
    """
    spark = warehouse.spark
    questions_df = (
        spark.range(1, numPartitions=1)
        .select(
            F.posexplode(F.lit(list(questions)).cast("array<string>")).alias(
                "at", "question"
            )
        )
        .select((F.col("at") + 1).cast("long").alias("question_no"), "question")
    )
    decline_reason = (
        F.when(F.col("declined"), F.col("explanation"))
        .when(
            ~F.col("is_valid"),
            F.concat(F.lit("The screen refuses its statement: "), "reason"),
        )
        .when(
            ~F.col("sql").contains(" AS "),
            "The question asks for trips, not for a figure.",
        )
    )
    statements = materialize(
        screen(translate(questions_df, zones=read_zones(warehouse)), "sql").select(
            *questions_df.columns,
            F.when(decline_reason.isNull(), F.col("sql")).otherwise("").alias("sql"),
            F.coalesce(decline_reason, "explanation").alias("explanation"),
            decline_reason.isNotNull().alias("declined"),
        )
    )
    queries = statements.collect()
    for query in queries:
        level = logging.WARNING if query.declined else logging.INFO
        log.log(
            level, "question %d: %s %s", query.question_no, query.explanation, query.sql
        )

    session = FactSession(warehouse)

    def run_query(query: Row) -> DataFrame:
        metrics = _unpivot_metrics(session.run(query.sql))
        return metrics.withColumn("question_no", F.lit(query.question_no)).to(
            _METRICS_SCHEMA
        )

    results = run_concurrently(
        spark, run_query, [query for query in queries if not query.declined]
    )
    return Answers(
        statements, union_all([spark.range(0).to(_METRICS_SCHEMA), *results])
    )


def _unpivot_metrics(result: DataFrame) -> DataFrame:
    group_keys = [name for name in result.columns if name in FACT_SCHEMA.names]
    measures = [
        name for name in result.columns if name not in (*group_keys, RANK_COLUMN)
    ]
    label = (
        F.concat_ws(" / ", *group_keys) if group_keys else F.lit(None).cast("string")
    )
    values = F.posexplode(F.array(*(F.col(name).cast("double") for name in measures)))
    return (
        result.dropna(subset=group_keys)
        .select(label.alias("label"), values.alias("at", "value"))
        .filter(F.col("value").isNotNull())
        .withColumn("measure_no", F.col("at") + 1)
    )
