"""Run a saved set of questions as the service's acceptance test, from reply to result."""

import logging
from collections import defaultdict

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.conform import union_all
from kerbflow.questions.adhoc import FactSession, StatementRefused
from kerbflow.questions.replies import DECLINED, assess
from kerbflow.questions.screening import OK, statement_body
from kerbflow.session import run_concurrently
from kerbflow.sources.scratch import materialize
from kerbflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def answer_questions(questions_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Validate each question's ``reply`` and run the accepted SQL against the stored fact table.

    An ``answered`` question produces one row per result row, with the values as strings in
    ``cells``. Any other question produces a single row with status ``declined``, ``refused`` (with
    a ``reason``), ``failed`` or ``empty``.

    Each distinct accepted statement runs as a separate Spark job, so use this for a curated set
    rather than a full log. Each result is materialized as it is computed, so results can be of any
    size and a late failure in one statement does not affect the others.
    """
    spark = warehouse.spark
    session = FactSession(warehouse)
    outcome = F.col("outcome")
    body = statement_body(F.col("sql")).alias("statement")
    assessed_df = materialize(assess(questions_df).select("question_id", outcome, body))
    skipped_df = assessed_df.filter(outcome != OK).select(
        "question_id",
        F.when(outcome == DECLINED, DECLINED).otherwise("refused").alias("status"),
        F.when(outcome != DECLINED, outcome).alias("reason"),
        F.lit(None).cast("array<string>").alias("cells"),
    )
    ids_by_statement = defaultdict(list)
    for row in assessed_df.filter(outcome == OK).collect():
        ids_by_statement[row.statement].append(row.question_id)

    def execute(statement: str) -> DataFrame:
        question_id = F.explode(F.lit(ids_by_statement[statement]).cast("array<long>"))
        result_df = _run_statement(spark, session, statement)
        return result_df.withColumn("question_id", question_id).to(skipped_df.schema)

    return union_all([skipped_df, *run_concurrently(spark, execute, ids_by_statement)])


def _run_statement(
    spark: SparkSession, session: FactSession, statement: str
) -> DataFrame:
    """Run a statement and return its ``status``, plus ``cells`` if it produced any rows."""
    single_row_df = spark.range(1, numPartitions=1)
    try:
        result_df = materialize(_to_cells(session.run(statement)))
    except (PySparkException, Py4JJavaError, StatementRefused) as error:
        log.warning(
            "statement failed: %s: %s", statement, str(error).strip().partition("\n")[0]
        )
        return single_row_df.select(F.lit("failed").alias("status"))
    if result_df.isEmpty():
        return single_row_df.select(F.lit("empty").alias("status"))
    return result_df.withColumn("status", F.lit("answered"))


def _to_cells(df: DataFrame) -> DataFrame:
    # Rename by position because result column names may be duplicated or need quoting.
    names = [f"cell_{index}" for index in range(len(df.columns))]
    cells = F.array(*(F.col(name).cast("string") for name in names))
    return df.toDF(*names).select(cells.alias("cells"))
