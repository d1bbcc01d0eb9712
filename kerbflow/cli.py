"""Command-line interface: ``python -m kerbflow COMMAND``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kerbflow.dataset import YEAR_CONF_KEY
from kerbflow.operators.conform import MissingColumnError
from kerbflow.plans.fact_table import TableConflictError
from kerbflow.plans.repair import UnknownDatesError
from kerbflow.plans.reports import refresh_reports
from kerbflow.plans.year import DEFAULT_NAMESPACE, run_year
from kerbflow.quality.build_reports import row_share
from kerbflow.questions.adhoc import StatementRefused, run_select
from kerbflow.questions.translation import translate_one
from kerbflow.registry import all_queries
from kerbflow.schema import DEFAULT_YEAR
from kerbflow.session import start_session
from kerbflow.sources.stored_facts import IncompleteTableError, read_zones
from kerbflow.sources.warehouse import Warehouse

# Errors caused by invalid input or usage, reported as a message without a stack trace.
_USER_ERRORS = (
    AnalysisException,
    argparse.ArgumentError,
    FileNotFoundError,
    IncompleteTableError,
    MissingColumnError,
    StatementRefused,
    TableConflictError,
    UnknownDatesError,
)
# Options of the query command that only some queries accept.
_QUERY_OPTIONS = ("target", "month", "day", "condition", "close", "questions")


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        spark = start_session(options.master, {"spark.log.level": options.log_level})
        result = options.run(spark, options)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(options.rows, truncate=False)
    except _USER_ERRORS as error:
        print(f"kerbflow: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return 1
    return 0


def _handle_year(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_year(
        spark, options.source, options.target, options.year, options.namespace
    )


def _handle_reports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return row_share(refresh_reports(Warehouse(spark, options.target)))


def _handle_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = all_queries()[options.name]
    query_kwargs = {
        name: value for name in _QUERY_OPTIONS if (value := getattr(options, name))
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters:
        raise argparse.ArgumentError(
            None, f"{options.name} takes no --{min(unsupported)}"
        )
    if options.year:
        spark.conf.set(YEAR_CONF_KEY, options.year)
    return query(spark, options.data, **query_kwargs)


def _handle_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_select(Warehouse(spark, options.target), options.statement)


def _handle_ask(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.target)
    translation = translate_one(spark, options.question, read_zones(warehouse))
    if translation.declined:
        raise StatementRefused(translation.explanation)
    print(translation.explanation, translation.sql, sep="\n")
    return run_select(warehouse, translation.sql)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbflow", description="Trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the ready-made queries")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--master", help="Spark master, if Spark's own settings name none"
        )
        subparser.add_argument(
            "--log-level", default="ERROR", help="Spark's log level (default: ERROR)"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="rows to print (default: 50)"
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        return subparser

    year_cmd = add_command(
        "year", _handle_year, "build the fact table and all reports from monthly files"
    )
    year_cmd.add_argument(
        "--source", required=True, help="folder of monthly files and the zone CSV"
    )
    year_cmd.add_argument("--target", required=True, help="warehouse folder to write")
    year_cmd.add_argument("--year", type=int, default=DEFAULT_YEAR)
    year_cmd.add_argument(
        "--namespace", default=DEFAULT_NAMESPACE, help="catalog namespace"
    )

    reports_cmd = add_command(
        "reports",
        _handle_reports,
        "bring a warehouse's reports up to date after a load",
    )
    reports_cmd.add_argument(
        "--target", required=True, help="warehouse folder with a fact table"
    )

    query_cmd = add_command(
        "query", _handle_query, "run a ready-made query on a data folder"
    )
    query_cmd.add_argument("name", choices=all_queries(), metavar="NAME")
    query_cmd.add_argument(
        "--data", required=True, help="published files, input tables or a warehouse"
    )
    query_cmd.add_argument(
        "--year", type=int, help=f"year of the trips (default: {DEFAULT_YEAR})"
    )
    query_cmd.add_argument(
        "--target", help="warehouse folder, for queries that store tables"
    )
    query_cmd.add_argument(
        "--month", type=int, choices=range(1, 13), help="for audit_one_month"
    )
    query_cmd.add_argument("--day", type=date.fromisoformat, help="for day_drilldown")
    query_cmd.add_argument("--condition", help="SQL condition, for list_matching_trips")
    query_cmd.add_argument("--questions", nargs="+", help="for answer_plain_questions")
    query_cmd.add_argument(
        "--close",
        action="store_true",
        help="for compact_stored_facts: end a table's loading",
    )

    sql_cmd = add_command(
        "sql", _handle_sql, "run one read-only statement on the stored fact table"
    )
    sql_cmd.add_argument("statement")
    ask_cmd = add_command(
        "ask",
        _handle_ask,
        "answer a plain-language question from the stored fact table",
    )
    ask_cmd.add_argument("question")
    for read_cmd in (sql_cmd, ask_cmd):
        read_cmd.add_argument(
            "--target", required=True, help="warehouse folder to read"
        )
    return parser
