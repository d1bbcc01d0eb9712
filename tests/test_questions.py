"""Tests for SQL validation, extraction and execution. All responses and SQL are synthetic."""

import json
from collections import Counter
from math import nan

import pytest
from pyspark.errors import AnalysisException

from kerbflow.questions import adhoc, queries, workload
from kerbflow.schema import FACT_TABLE
from kerbflow.sources.catalog import register_files
from tests.builders import MONDAY, make_route_trip, make_trip, write_tables
from tests.comparing import collect_rows

SQL_VALIDATION_CASES = {
    "select 1;;": "ok",
    " WITH a AS (SELECT 1) SELECT * FROM a ": "ok",
    "SELECT dropoff_zone, last_update, édrop FROM t": "ok",
    "SELECT " + "x, " * 20_000 + "1": "ok",
    None: "empty",
    "": "empty",
    "SELECT 1; SELECT 2": "multiple_statements",
    "SELECT 1; ;": "multiple_statements",
    "SELECT 'a;b'": "multiple_statements",
    "   ": "not_select",
    "DROP TABLE t": "not_select",
    "/* c */ SELECT 1": "not_select",
    "selector": "not_select",
    "WITH a AS (SELECT 1) INSERT INTO t SELECT * FROM a": "forbidden:INSERT",
    "SELECT 'drop', 'insert'": "forbidden:INSERT",
    "SELECT " + "x, " * 20_000 + "revoke": "forbidden:REVOKE",
}

SQL_EXTRACTION_CASES = {
    '{"sql":"SELECT 1","explanation":" one "}': ("SELECT 1", "one"),
    '```json\n{"sql":"SELECT 1"}\n```': ("SELECT 1", ""),
    '{"sql":"```sql\\nSELECT 1\\n```"}': ("SELECT 1", ""),
    '{"sql":"","explanation":"no"}': ("", "no"),
    '{"sql":null}': ("", ""),
    None: ("", ""),
    "```sql\nSELECT 2": ("SELECT 2", ""),
    **{
        text: (text, "")
        for text in (
            "[1,2]",
            '{"sql":',
            "{'sql':'SELECT 1'}",
            '{"sql":"a",}',
            '{"sql":"a"} ok',
        )
    },
}


def texts(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def test_statement_fingerprint_ignores_literals_and_whitespace(spark):
    statements = [
        "SELECT p90 FROM t WHERE id IN (1, 2.5) AND day = 'it''s';",
        "select p90\n  from t where id in (7) and day = ''",
        "DELETE FROM t",
    ]
    assert collect_rows(
        workload.top_statement_fingerprints(texts(spark, statements), "text")
    ) == [("select p90 from t where id in (?) and day = ?", 2)]


def test_rejected_statement_raises_before_building_fact_table(
    spark, small_dir, warehouse
):
    with pytest.raises(adhoc.StatementRefused) as exc_info:
        queries.run_adhoc_select(
            spark, small_dir, "DROP TABLE trips_analytics", warehouse.root
        )
    assert exc_info.value.reason == "not_select"
    assert not warehouse.has(FACT_TABLE)


def test_statement_can_read_fact_table_but_not_raw_sources(spark, tmp_path, warehouse):
    input_dir = write_tables(tmp_path / "data", green_trips=[make_trip()])
    select_all_sql = "SELECT * FROM trips_analytics;"
    result = queries.run_adhoc_select(spark, input_dir, select_all_sql, warehouse.root)
    assert result.count() == 1
    assert all(warehouse.root in file for file in result.inputFiles())

    raw_path = f"{input_dir}/green_trips.parquet"
    spark.read.parquet(raw_path).createOrReplaceTempView("raw_green")
    for unknown_table in ("raw_green", "trips_${x}analytics"):
        with pytest.raises(AnalysisException):
            adhoc.run_select(warehouse, f"SELECT * FROM {unknown_table}")
    register_files(spark, "registered_green", raw_path, "parquet")
    for relation in (
        f"parquet.`{raw_path}`",
        "trips_analytics JOIN registered_green USING (extra)",
    ):
        with pytest.raises(adhoc.StatementRefused, match="other_table"):
            adhoc.run_select(warehouse, f"SELECT * FROM {relation}")


def test_statement_runs_verbatim_without_variable_substitution(
    spark, tmp_path, warehouse
):
    input_dir = write_tables(tmp_path / "data", green_trips=[make_trip()])
    statement = """
        WITH counted AS (SELECT count(*) AS trips FROM trips_analytics)
        SELECT '${env:HOME}', 'a${nope}b', (SELECT trips FROM counted), n
        FROM VALUES (7) AS given(n)
        WHERE EXISTS (SELECT 1 FROM trips_analytics a JOIN trips_analytics b USING (trip_type))"""
    result = queries.run_adhoc_select(spark, input_dir, statement, warehouse.root)
    assert collect_rows(result) == [("${env:HOME}", "a${nope}b", 1, 7)]


def test_subqueries_cannot_read_other_tables(spark, tmp_path, warehouse):
    raw_path = f"{tmp_path}/data/green_trips.parquet"
    statements = [
        template.format(relation)
        for relation in (f"parquet.`{raw_path}`", "green_in_catalog")
        for template in (
            "SELECT (SELECT count(*) FROM {})",
            "SELECT 1 FROM trips_analytics WHERE extra IN (SELECT extra FROM {})",
            "SELECT 1 WHERE EXISTS (SELECT 1 WHERE NOT EXISTS (SELECT 1 FROM {}))",
        )
    ]
    questions = [(n, "?", statement) for n, statement in enumerate(statements)]
    input_dir = write_tables(
        tmp_path / "data", green_trips=[make_trip()], saved_questions=questions
    )
    register_files(spark, "green_in_catalog", raw_path, "parquet")

    answers = queries.answer_saved_questions(spark, input_dir, warehouse.root)

    assert [row.status for row in answers.collect()] == ["failed"] * len(statements)
    for statement in statements:
        with pytest.raises(adhoc.StatementRefused, match="other_table"):
            adhoc.run_select(warehouse, statement)


def test_saved_questions_run_independently(spark, tmp_path):
    valid_sql = "SELECT pickup_date, pickup_zone, 1 AS a, 2 AS a FROM trips_analytics;;"
    statements = [
        valid_sql,
        "SELECT 1 / (pu_location_id - 1) FROM trips_analytics",
        "SELECT nothing FROM trips_analytics",
        "SELECT count(* FROM",
        "SELECT * FROM trips_analytics WHERE pickup_year = 2019",
        "",
        "SELECT 1; SELECT 2",
        valid_sql,
    ]
    questions = [
        (n, "?", json.dumps({"sql": statement}))
        for n, statement in enumerate(statements)
    ]
    trips = [make_route_trip(1, 2), make_route_trip(1, 2), make_route_trip(99, 2)]
    input_dir = write_tables(tmp_path, yellow_trips=trips, saved_questions=questions)
    expected_rows = [
        ["2025-06-02", zone, "1", "2"] for zone in ("Harbour", "Harbour", None)
    ]

    result = collect_rows(queries.answer_saved_questions(spark, input_dir))

    assert sorted(result, key=str) == [
        *((0, "answered", None, cells) for cells in expected_rows),
        *((n, "failed", None, None) for n in (1, 2, 3)),
        (4, "empty", None, None),
        (5, "declined", None, None),
        (6, "refused", "multiple_statements", None),
        *((7, "answered", None, cells) for cells in expected_rows),
    ]


def test_empty_saved_questions_table_returns_no_rows(spark, empty_dir):
    assert queries.answer_saved_questions(spark, empty_dir).isEmpty()


def test_list_matching_trips_returns_at_most_100_rows(spark, tmp_path):
    expensive_trips = [make_trip(total_amount=100.0)] * 120
    input_dir = write_tables(
        tmp_path,
        yellow_trips=[make_trip(total_amount=nan), make_trip(), *expensive_trips],
    )
    result = queries.list_matching_trips(spark, input_dir).drop("dropoff_datetime")
    assert Counter(collect_rows(result)) == {
        ("yellow", MONDAY, "Harbour", "Market", 2.0, 100.0): 100
    }
    assert (
        queries.list_matching_trips(spark, input_dir, "total_amount < 20").count() == 1
    )
