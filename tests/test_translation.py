"""Tests for natural-language-to-SQL translation, using synthetic questions."""

from datetime import datetime

import pytest

from kerbflow import TripData
from kerbflow.questions import queries
from kerbflow.questions.translation import translate
from kerbflow.schema import FACT_TABLE, ZONE_SCHEMA
from tests.builders import ZONES, make_route_trip, write_tables
from tests.comparing import collect_rows

SATURDAY = datetime(2025, 5, 3, 22)

EXPECTED_ANSWERS = {
    "Which borough has the highest number of trips?": [("North", 4)],
    "Which boroughs have the most trips?": [("North", 4), ("South", 2)],
    "What are the top 1 busiest pickup zones?": [("Harbour", 4)],
    "How does trip volume change by hour of day?": [(10, 11), (22, 2)],
    "Show me the two most travelled routes, please": [
        ("Harbour", "Market", 3),
        ("Market", "Park", 2),
    ],
    "the quietest dropoff zones for green taxis": [("Park", 1)],
    "top 1 routes for each service": [
        ("green", "Harbour", "Park", 1, 1),
        ("yellow", "Harbour", "Market", 3, 1),
    ],
    "I need the mean tips per hour": [(10, 2.0)],
    "What are the mean fares on weekends?": [(30.0,)],
    "total fares in May and June": [(100.0,)],
    "How many rides from 2025-05-01 to 2025-05-31 on weekdays": [(0,)],
    "How many for-hire trips on Mondays in 2025?": [(7,)],
    'How many trips from "Harbour" to "South"?': [(4,)],
    "tipped rides over 1.5 miles and under 20 minutes": [(3,)],
    "rides over 1 mile and under 2 miles": [(0,)],
    "maximum fare per service": [("green", 10.0), ("yellow", 30.0)],
    "What is the median fare?": [(10.0,)],
    "typical fares by payment type": [(1, 10.0), (2, 30.0)],
    "mean passenger count per vendor": [(1, 1.0)],
    "average number of passengers": [(1.0,)],
    "Which hour of the day has the fewest trips?": [(22, 2)],
    "the busiest day of the week": [("Monday", 11)],
    "the busiest days of the week": [("Monday", 11), ("Saturday", 2)],
    "top 1 months for each of yellow and green": [
        ("green", 6, 1, 1),
        ("yellow", 6, 3, 1),
    ],
    "Which service has the most rides?": [("fhv", 7)],
    "Which services have the most rides?": [("fhv", 7), ("yellow", 5), ("green", 1)],
    "top 1 borough pairs": [("North", "South", 4)],
    "trip counts by borough": [("North", 4), ("South", 2)],
    "number of trips by borough": [("North", 4), ("South", 2)],
    "top 1000 dropoff zones": [("Market", 3), ("Park", 3)],
    "top 2000 dropoff zones in 2025": [("Market", 3), ("Park", 3)],
    "the busiest dropoff zone per borough": [
        ("North", "Market", 3, 1),
        ("South", "Park", 2, 1),
    ],
    "How many trips under 1 mile or over 20 miles?": [(3,)],
    "yellow trips shorter than one mile or longer than 20 miles": [(2,)],
    "How many trips were yellow or paid in cash?": [(5,)],
    "How many trips were green or paid in cash?": [(3,)],
    "rides in June or over 20 miles": [(13,)],
    "yellow or green trips paid by card": [(4,)],
    "What is the highest fare per month?": [(5, 30.0), (6, 10.0)],
    "lowest fare per service": [("green", 10.0), ("yellow", 10.0)],
    "the lowest and highest distance": [(0.5, 25.0)],
    "Which service has the most passengers?": [("yellow", 5)],
    "Which service has the highest average fare?": [("yellow", 18.0)],
    "How many trips from Harbour to South?": [(4,)],
    "How many rides went from market to PARK?": [(2,)],
    "What share of trips is green?": [(1 / 13,)],
    "the fraction of green trips": [(1 / 13,)],
    "What percentage of yellow trips are on weekends?": [(40.0,)],
    "average trips per day on weekends": [(2.0,)],
    "mean daily trips": [(6.5,)],
    "average fare and tip per borough": [("North", 10.0, 2.0)],
    "mean fare and total distance of yellow trips": [(18.0, 56.0)],
    "average airport fee per month": [(5, 1.75), (6, None)],
    "How many passengers in May?": [(2,)],
    "Which service has the highest number of passengers?": [("yellow", 5)],
    "What was the largest fare in each month?": [(5, 30.0), (6, 10.0)],
    "minimum and maximum trip distance": [(0.5, 25.0)],
    "What fraction of all rides are paid with cash?": [(2 / 6,)],
    "On weekends, how many trips per day on average?": [(2.0,)],
    "Count the trips that are missing a pickup zone": [(7,)],
    "trips per dispatch base": [("B1", 7)],
    "How many trips have no pickup zone?": [(7,)],
}

REJECTED_QUESTIONS = {
    "Remove the cash trips": "read",
    "Which cyclist earned most": "match nothing",
    "明日の料金を教えて": "match nothing",
    "mean fares not in May": "match nothing",
    "rides in May'; DROP TABLE t": "read",
    "rides from 2025-02-30 to 2025-03-05": "does not exist",
    "mean fares of for-hire trips": "not recorded",
    "mean tips paid in cash": "not recorded",
    "fares per month": "more than one way",
    "top 3 zones by fare": "more than one way",
    "mean fares or tips": "more than one way",
    "yellow trips in May or green trips in June": "more than one way",
    "the share of green weekend trips": "more than one way",
    "number of trips and mean fare": "more than one way",
    "mean fare per dispatch base": "not recorded",
    "rides in Northwood": "match nothing",
    "How many tips in May?": "more than one way",
    "the highest number of passengers": "more than one way",
    "minimum and maximum fare and tip": "more than one way",
    "total trips and mean fare": "more than one way",
    "mean fare and trips per month": "more than one way",
    "rides from \"x' OR 'a' = 'a\"": "match nothing",
    "How many zones are there?": "Only trips",
    "the number of days with green trips": "Only trips",
    "please": "no figure",
    "": "no figure",
    None: "no figure",
}


def translate_questions(spark, questions, zones=ZONES):
    questions_df = spark.createDataFrame(
        [(question,) for question in questions], "question string"
    )
    return translate(
        questions_df, zones=spark.createDataFrame(zones, ZONE_SCHEMA)
    ).collect()


@pytest.fixture
def session(spark, tmp_path):
    """Return a new Spark session with a 13-trip fact table registered as a temp view."""
    cash_trip = make_route_trip(
        2, 3, start=SATURDAY, payment_type=2, tip_amount=0.0, fare_amount=30.0
    )
    cash_trip.update(trip_distance=25.0, airport_fee=1.75)
    data_dir = write_tables(
        tmp_path,
        yellow_trips=[make_route_trip(1, 2)] * 3 + [cash_trip] * 2,
        green_trips=[make_route_trip(1, 3, trip_distance=0.5)],
        fhv_trips=[make_route_trip(None, None)] * 7,
    )
    session = spark.newSession()
    TripData(session, data_dir).facts().createTempView(FACT_TABLE)
    return session


def test_generated_sql_returns_expected_answers(spark, session):
    for row in translate_questions(spark, EXPECTED_ANSWERS):
        assert not row.declined, row
        assert collect_rows(session.sql(row.sql)) == EXPECTED_ANSWERS[row.question], row


def test_listing_query_has_limit_and_explanation(spark, session):
    [row] = translate_questions(
        spark, ["Show me some rides that left location 2, 77 in May"]
    )
    assert row.explanation == "Lists up to 100 trips from location 2, 77, in May."
    assert row.sql.endswith("LIMIT 100")
    assert session.sql(row.sql).count() == 2


def test_unsupported_questions_are_rejected_with_reason(spark):
    for row in translate_questions(spark, REJECTED_QUESTIONS):
        assert row.declined and row.sql == "", row
        assert REJECTED_QUESTIONS[row.question] in row.explanation, row


def test_question_to_sql_resolves_place_names(spark, tmp_path, session):
    reply_rows = [(1, SATURDAY, "How many trips from Harbour to South?", None)]
    data_dir = write_tables(tmp_path / "log", model_replies=reply_rows)
    [row] = queries.question_to_sql(spark, data_dir).collect()
    assert collect_rows(session.sql(row.sql)) == [(4,)]


def test_place_name_resolution_prefers_longest_match_and_exact_case(spark):
    zones = [
        (1, "North", "North Park", ""),
        (2, "South", "North", ""),
        (3, None, "St. Anne's (East), $5", ""),
        (4, "South", "Quay", ""),
        (5, "South", "QUAY", ""),
        (6, None, "", ""),
    ]
    expected_predicates = {
        "rides from north park to North?": (
            "pickup_zone IN ('North Park') AND dropoff_borough IN ('North')"
        ),
        "rides to st. anne's (east), $5": r"dropoff_zone IN ('St. Anne\'s (East), $5')",
        "rides in Quay": "pickup_zone IN ('Quay')",
        "rides in quay in May": "pickup_zone IN ('QUAY', 'Quay') AND pickup_month = 5",
    }
    for row in translate_questions(spark, expected_predicates, zones):
        assert row.sql.partition("WHERE ")[2] == expected_predicates[row.question], row


def test_questions_are_answered_or_rejected_independently(spark, tmp_path, warehouse):
    trips = [
        make_route_trip(1, 2),
        make_route_trip(1, 2, fare_amount=20.0, tip_amount=None),
        make_route_trip(99, 2),
    ]
    data_dir = write_tables(tmp_path / "data", yellow_trips=trips)
    questions = [
        "Will it rain?",
        "Mean tip and fare by borough",
        "some rides",
        "mean airport fee",
    ]

    answers_df = queries.answer_plain_questions(
        spark, data_dir, questions, warehouse.root
    )

    assert sorted(collect_rows(answers_df)) == [
        (2, "North", 1, 2.0),
        (2, "North", 2, 15.0),
    ]
    statement_rows = sorted(
        spark.read.parquet(warehouse.path(queries.STATEMENT_TABLE)).collect()
    )
    assert [row.declined for row in statement_rows] == [True, False, True, False]
    assert statement_rows[1].explanation == (
        "Gives the mean tip and mean fare of card trips for each pickup borough."
    )
