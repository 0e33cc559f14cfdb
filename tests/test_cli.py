"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from hailgrid import cli
from hailgrid.sources.tables import table_path
from tests.edge_cases import CSV_LINES, RANKING_LINES
from tests.samples import list_data_files, write_lines, read_output_lines

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def edge_csv(tmp_path) -> str:
    return write_lines(tmp_path / "input" / "trips.csv", CSV_LINES)


def test_every_command_prints_help(capsys):
    for command in cli.JOBS | cli.STREAMS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([command, "--help"])
        assert "output" in capsys.readouterr().out


def test_monthly_and_rank_stages_run_in_sequence(edge_csv, output, capsys):
    assert (
        cli.main(["monthly", "fares", edge_csv, f"{output}/monthly", "--files", "2"])
        == 0
    )
    assert (
        cli.main(["rank", "fares", f"{output}/monthly", f"{output}/top", "-k", "2"])
        == 0
    )
    assert len(list_data_files(f"{output}/monthly")) == 2
    assert read_output_lines(f"{output}/top/ranking") == RANKING_LINES["fares"][:2]
    assert "2000.0" in capsys.readouterr().out


def test_splitting_monthly_files_into_parts_is_opt_in(edge_csv, output):
    assert (
        cli.main(["analyse", "routes", edge_csv, output, "--parts-per-file", "2"]) == 0
    )
    assert list_data_files(f"{output}/monthly/file_index=0")
    assert cli.main(["analyse", "routes", edge_csv, output]) == 0
    assert {file.parent.name for file in list_data_files(f"{output}/monthly")} == {
        "monthly"
    }
    rerank_args = [
        f"{output}/totals",
        f"{output}/long",
        "--layout",
        "routes",
        "--merge-parts",
    ]
    assert cli.main(["rerank", *rerank_args]) == 0
    assert (
        read_output_lines(f"{output}/long/file_name=totals") == RANKING_LINES["routes"]
    )


def test_cleaning_rules_are_configurable(edge_csv, output):
    rule_args = [
        "--year",
        "2012",
        "--location-decimals",
        "1",
        "--box",
        "-74",
        "-73",
        "40",
        "41",
    ]
    assert cli.main(["analyse", "nightlife", edge_csv, output, *rule_args]) == 0
    assert read_output_lines(f"{output}/ranking") == ["-74.0,40.7\t1"]


def test_report_on_loaded_table_is_written_as_parquet(spark, edge_csv, output):
    assert cli.main(["load", edge_csv, f"{output}/trips"]) == 0
    assert (
        cli.main(
            ["precisions", f"{output}/trips", f"{output}/report", "--precisions", "1"]
        )
        == 0
    )
    report_df = spark.read.parquet(f"{output}/report")
    # Six trips share the route, but reports exclude the one with an incomplete pickup timestamp.
    assert report_df.select("decimals", "top_trip_count").collect() == [(1, 5)]


def test_stream_processes_available_data_and_exits(spark, small_dir, output):
    feed_path = table_path(small_dir, "trip_feed")
    history_path = table_path(small_dir, "trips")
    assert cli.main(["stream-alerts", feed_path, output, history_path]) == 0
    assert not spark.read.parquet(f"{output}/alerts").isEmpty()


@pytest.mark.parametrize("fault", ["missing input", "no files", "output over input"])
def test_failures_return_nonzero_exit_code(edge_csv, output, fault):
    args_by_fault = {
        "missing input": [f"{edge_csv}.missing", output],
        "no files": [edge_csv, output, "--files", "0"],
        "output over input": [edge_csv, str(Path(edge_csv).parent)],
    }
    assert cli.main(["analyse", "routes", *args_by_fault[fault]]) == 1
    assert not Path(output).exists()
