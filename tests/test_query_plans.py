"""Tests for the physical plan properties that determine performance at scale."""

import re
from datetime import date

import pytest

from kerbflow import TripData
from kerbflow.analysis import anomalies
from kerbflow.operators.enrich import add_place
from kerbflow.plans.fact_table import build_facts_by_date
from kerbflow.plans.queries import build_trips_analytics
from kerbflow.registry import all_queries
from tests.builders import make_trip, write_tables


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def parse_operators(plan):
    """Return the plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def find_table_scans(table, plan):
    return [
        node for node in plan.split("\n\n") if re.search(rf"Location: .*/{table}", node)
    ]


def test_fact_build_shuffles_once_before_broadcast_joins(spark, small_dir, plan_of):
    data = TripData(spark, small_dir)
    operators = parse_operators(
        plan_of(build_facts_by_date(data.unified(), data.zones))
    )
    shuffles_and_joins = [
        op for op in operators if op == "Exchange" or op.endswith("Join")
    ]
    assert shuffles_and_joins == ["Exchange", "BroadcastHashJoin", "BroadcastHashJoin"]


def test_large_lookup_is_not_broadcast(spark, small_dir, plan_of):
    name_exprs = [
        f"string(id) AS {name}" for name in ("Borough", "Zone", "service_zone")
    ]
    zones = spark.range(10**9).selectExpr("id AS LocationID", *name_exprs)
    enriched = add_place(TripData(spark, small_dir).cleaned(), zones, "pickup")
    assert "BroadcastExchange" not in parse_operators(plan_of(enriched))


@pytest.mark.parametrize(
    "name",
    [
        "volume_by_type",
        "daily_swings",
        "top_routes",
        "zone_imbalance",
        "zone_day_anomalies",
    ],
)
def test_report_uses_single_pruned_scan_and_partial_aggregation(
    spark, small_dir, plan_of, name
):
    plan = plan_of(all_queries()[name](spark, small_dir))

    [scan] = find_table_scans("yellow_trips", plan)
    assert (
        "GreaterThanOrEqual(tpep_pickup_datetime" in scan and "tip_amount" not in scan
    )
    operators = parse_operators(plan)
    before_shuffle = operators[
        operators.index("Union") : operators.index("Exchange", operators.index("Union"))
    ]
    assert before_shuffle[-1] == "HashAggregate"
    assert not re.search("Python|Cartesian|NestedLoop", " ".join(operators))


def test_single_month_audit_pushes_down_date_filter(spark, small_dir, plan_of):
    [scan] = find_table_scans(
        "fhv_trips", plan_of(all_queries()["audit_one_month"](spark, small_dir))
    )
    assert "LessThan(pickup_datetime,2025-02-01" in scan


def test_day_drilldown_prunes_to_one_partition(spark, tmp_path, plan_of):
    facts = build_trips_analytics(
        spark, write_tables(tmp_path, green_trips=[make_trip()])
    )
    plan = plan_of(anomalies.day_drilldown(facts, date(2025, 6, 2)))
    assert re.search(r"PartitionFilters: .*pickup_date#\d+ = 2025-06-02", plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("daily_volume", ""),
        ("volume_by_type", "trip_type:string"),
        ("report_date_coverage", "pickup_month:bigint"),
        ("pickups_by_borough", "pickup_borough:string"),
    ],
)
def test_warehouse_report_prunes_unused_columns(
    spark, tmp_path, warehouse, plan_of, name, columns
):
    input_dir = write_tables(
        tmp_path / "data", green_trips=[make_trip()] * 2, fhv_trips=[make_trip()]
    )
    build_trips_analytics(spark, input_dir, warehouse.root)

    report = all_queries()[name](spark, warehouse.root)

    plan = plan_of(report)
    assert (
        re.findall("ReadSchema: struct<(.*)>", plan) == [columns] and "Join" not in plan
    )
    assert report.collect() == all_queries()[name](spark, input_dir).collect()
