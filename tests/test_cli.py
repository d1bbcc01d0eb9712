"""End-to-end CLI tests, from ingesting monthly files to querying the warehouse."""

from os.path import relpath
from pathlib import Path

from kerbflow.cli import main
from kerbflow.schema import FACT_TABLE, GREEN
from tests.builders import publish, write_source_files, make_trip


def test_builds_and_queries_a_year(spark, tmp_path, capsys):
    target_args = ["--target", relpath(tmp_path / "warehouse")]
    assert (
        main(
            [
                "year",
                "--source",
                relpath(write_source_files(tmp_path / "source")),
                *target_args,
            ]
        )
        == 0
    )
    assert "kept_rows" in capsys.readouterr().out

    assert main(["ask", "Which borough has the most trips?", *target_args]) == 0
    assert "|North         |3    |" in capsys.readouterr().out

    assert main(["ask", "How many trips from Harbour to South?", *target_args]) == 0
    assert "|3    |" in capsys.readouterr().out

    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "sql",
                "SELECT * FROM trips_analytics",
                "--output",
                output_path,
                *target_args,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 3

    assert main(["ask", "Will it rain?", *target_args]) == 1
    assert "match nothing" in capsys.readouterr().err

    assert main(["sql", "DELETE FROM trips_analytics", *target_args]) == 1
    assert "not_select" in capsys.readouterr().err


def test_reports_reflect_each_incremental_load(spark, tmp_path, warehouse):
    source_dir = write_source_files(tmp_path / "source")
    target_args = ["--target", warehouse.root]
    for month, expected_count in (("2025-07", 2), ("2025-08", 3)):
        publish(source_dir, GREEN, month, [make_trip()])
        assert (
            main(
                [
                    "query",
                    "incremental_monthly_load",
                    "--data",
                    source_dir,
                    *target_args,
                ]
            )
            == 0
        )
        assert main(["reports", *target_args]) == 0
        volume_df = spark.read.parquet(warehouse.path("volume_by_type"))
        assert volume_df.filter("trip_type = 'green'").first().trips == expected_count


def test_queries_are_listed_and_run_by_name(spark, small_dir, capsys):
    assert main(["list"]) == 0
    assert "volume_by_type" in capsys.readouterr().out
    assert main(["query", "volume_by_type", "--data", small_dir]) == 0
    assert "yellow" in capsys.readouterr().out


def test_option_is_accepted_only_by_queries_that_support_it(spark, small_dir, capsys):
    options = ["--data", small_dir, "--day", "2025-06-02"]
    assert main(["query", "day_drilldown", *options]) == 0
    assert "|2025-06-02 " in capsys.readouterr().out
    assert main(["query", "daily_volume", *options]) == 1
    assert "daily_volume takes no --day" in capsys.readouterr().err


def test_queries_fail_on_incomplete_build(spark, tmp_path, warehouse, capsys):
    source_dir = write_source_files(tmp_path / "source")
    target_args = ["--target", warehouse.root]
    assert (
        main(["query", "build_trips_analytics", "--data", source_dir, *target_args])
        == 0
    )
    # Simulate a killed build by removing the table's _SUCCESS marker.
    Path(warehouse.path(f"{FACT_TABLE}/_SUCCESS")).unlink()

    assert main(["sql", "SELECT count(*) FROM trips_analytics", *target_args]) == 1
    assert main(["query", "daily_volume", "--data", warehouse.root]) == 1
    assert main(["reports", *target_args]) == 1
    assert capsys.readouterr().err.count("did not finish") == 3
