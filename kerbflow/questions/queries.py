"""Entry points for running the question service's jobs on a data directory.

``target`` is the warehouse to query. Its fact table is built if it does not exist.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from kerbflow.dataset import open_trips
from kerbflow.plans.fact_table import ensure_fact_table
from kerbflow.questions import (
    adhoc,
    answers,
    saved,
    translation,
    workload,
)
from kerbflow.schema import METERED

EXAMPLE_STATEMENT = (
    "SELECT pickup_borough, day_type, COUNT(*) AS trips, AVG(tip_amount) AS avg_tip "
    "FROM trips_analytics WHERE trip_type IN ('yellow','green') AND payment_type = 1 "
    "AND pickup_borough IS NOT NULL GROUP BY pickup_borough, day_type;"
)
EXAMPLE_CONDITION = "total_amount >= 100 AND NOT isnan(total_amount)"
EXAMPLE_QUESTIONS = (
    "How many trips from Corvane to Eastmarrow?",
    "What share of trips is green?",
    "Average trips per day on weekends",
    "Average fare and tip per borough",
    "Average airport fee per month",
    "Trips per dispatch base",
    "How many trips have no pickup zone?",
    "How many trips under 1 mile or over 20 miles?",
    "Highest fare per month",
    "Which service has the most passengers?",
)
STATEMENT_TABLE = "question_statements"


def frequent_statement_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequently submitted statement fingerprints."""
    submitted = open_trips(spark, data_dir).table("submitted_queries")
    return workload.top_statement_fingerprints(submitted, "sql_text")


def question_to_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each logged question to SQL with an explanation, or report why it was declined."""
    data = open_trips(spark, data_dir)
    return translation.translate_log(data.reply_log(), data.zones)


def list_matching_trips(
    spark: SparkSession, data_dir: str, condition: Column | str = EXAMPLE_CONDITION
) -> DataFrame:
    """Return up to 100 metered trips matching ``condition`` (default: billed $100 or more)."""
    return adhoc.list_trips(open_trips(spark, data_dir).facts(METERED), condition)


def run_adhoc_select(
    spark: SparkSession,
    data_dir: str,
    statement: str = EXAMPLE_STATEMENT,
    target: str | None = None,
) -> DataFrame:
    """Run a single read-only statement against the stored fact table."""
    # Validate here as well so that a rejected statement does not trigger a fact table build.
    adhoc.require_read_only(spark, statement)
    return adhoc.run_select(
        ensure_fact_table(open_trips(spark, data_dir), target), statement
    )


def answer_saved_questions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Answer each saved question, or report why it could not be answered."""
    data = open_trips(spark, data_dir)
    return saved.answer_questions(
        data.table("saved_questions"), ensure_fact_table(data, target)
    )


def answer_plain_questions(
    spark: SparkSession,
    data_dir: str,
    questions: Sequence[str] = EXAMPLE_QUESTIONS,
    target: str | None = None,
) -> DataFrame:
    """Answer natural-language questions with metrics from the stored fact table.

    Each question's SQL and explanation, or the reason it was declined, is written to the
    ``question_statements`` table in the same warehouse.
    """
    warehouse = ensure_fact_table(open_trips(spark, data_dir), target)
    statements, metrics = answers.compute_answers(questions, warehouse)
    warehouse.replace(STATEMENT_TABLE, statements)
    return metrics
