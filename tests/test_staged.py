"""End-to-end tests for the four core analyses, from CSV input to text output."""

import logging
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException

from hailgrid.layouts import LOCATIONS, NIGHTLIFE, ROUTES
from hailgrid.plans import staged
from hailgrid.plans.analyses import (
    ANALYSES,
    NIGHTLIFE_SPOTS,
    POPULAR_LOCATIONS,
    POPULAR_ROUTES,
)
from hailgrid.plans.ingest import load_csv
from hailgrid.rules import Box, Rules
from hailgrid.sources.tables import read_trips, scan_trips
from tests.brute_force import group_by_key
from tests.comparing import assert_same_rows
from tests.edge_cases import CSV_LINES, RANKING_LINES
from tests.samples import (
    list_data_files,
    trip,
    create_trips_df,
    write_lines,
    read_output_lines,
)
from tests.stopping import SimulatedCrash


@pytest.fixture
def edge_csv(tmp_path) -> str:
    return write_lines(tmp_path / "input" / "trips.csv", CSV_LINES)


@pytest.fixture
def year_csv(tmp_path) -> str:
    """Write a CSV file with three routes per month and return its path."""
    lines = (
        f"t,5,2013-{month:02d}-01 22:00:00 UTC,-73.{digit},40.7,-73.8,40.8,1"
        for month in range(12, 0, -1)
        for digit in (5, 9, 1)
    )
    return write_lines(tmp_path / "input" / "year.csv", lines)


@pytest.mark.parametrize("name", ANALYSES)
def test_each_analysis_applies_its_own_rules(spark, edge_csv, output, name):
    staged.run_analysis(spark, ANALYSES[name], edge_csv, output)
    assert read_output_lines(f"{output}/ranking") == RANKING_LINES[name]
    assert len(list_data_files(f"{output}/ranking")) == 1


@pytest.mark.parametrize("name", ANALYSES)
def test_loaded_table_ranking_matches_csv_ranking(spark, tmp_path, output, name):
    invalid_date_line = "r18,7.0,2013-02-30 22:00:00 UTC,-73.987,40.756,-73.99,40.745,1"
    source = write_lines(tmp_path / "trips.csv", [*CSV_LINES, invalid_date_line])
    load_csv(spark, source, f"{output}/trips")
    ranking_df = ANALYSES[name].ranking(scan_trips(spark, f"{output}/trips"))
    assert_same_rows(
        ranking_df, staged.run_analysis(spark, ANALYSES[name], source, f"{output}/text")
    )


def test_ranking_is_independent_of_line_order_and_file_layout(spark, tmp_path, output):
    write_lines(tmp_path / "input" / "a.csv", CSV_LINES[:8:-1])
    write_lines(tmp_path / "input" / "more trips" / "b.csv", CSV_LINES[8::-1])
    staged.run_analysis(spark, POPULAR_ROUTES, str(tmp_path / "input"), output)
    assert read_output_lines(f"{output}/ranking") == RANKING_LINES["routes"]


@pytest.mark.parametrize("k", [-1, 0, 3])
def test_top_k_truncates_ties_and_is_empty_for_non_positive_k(
    spark, edge_csv, output, k
):
    ranking_df = staged.run_analysis(spark, POPULAR_LOCATIONS, edge_csv, output, k=k)
    lines = RANKING_LINES["locations"]
    expected = lines[:3] + lines[4:] if k > 0 else []
    assert read_output_lines(f"{output}/ranking") == expected
    assert ranking_df.count() == len(expected)


@pytest.mark.parametrize("files", [1, 6, 8, 12, 16])
def test_output_is_partitioned_by_month_and_sorted_within_files(
    spark, year_csv, output, files
):
    staged.run_monthly_stage(spark, POPULAR_ROUTES, year_csv, output, files)
    assert len(list_data_files(output)) == min(files, 12)
    assert len(read_output_lines(output)) == 36
    for file in list_data_files(output):
        lines = file.read_text().splitlines()
        assert lines == sorted(lines)
        assert {(int(line[:2]) - 1) % files for line in lines} == {
            int(file.name.split("-")[1])
        }


def test_parts_per_file_splits_output_and_preserves_order(spark, year_csv, output):
    run_stage = partial(
        staged.run_monthly_stage, spark, POPULAR_ROUTES, year_csv, files=2
    )
    unsplit_df = run_stage(f"{output}/whole")
    split_df = run_stage(f"{output}/parts", parts_per_file=4)
    assert len(list_data_files(f"{output}/parts/file_index=0")) > 1
    assert read_output_lines(f"{output}/parts") == read_output_lines(f"{output}/whole")
    assert_same_rows(split_df, unsplit_df)


def test_rerun_overwrites_all_previous_output(spark, year_csv, edge_csv, output):
    staged.run_analysis(spark, POPULAR_ROUTES, year_csv, output)
    # Simulate a temporary file left by an interrupted run.
    write_lines(
        Path(output, "monthly", "_temporary", "0", "part-00003"), ["04__stale\t99"]
    )
    staged.run_analysis(spark, POPULAR_ROUTES, edge_csv, output, files=2)
    assert len(list_data_files(f"{output}/monthly")) == 2
    assert sorted(read_output_lines(f"{output}/totals")) == sorted(
        RANKING_LINES["routes"]
    )
    assert read_output_lines(f"{output}/ranking") == RANKING_LINES["routes"]


@pytest.mark.parametrize(("files", "parts"), [(12, 1), (12, 8), (5, 1)])
def test_logs_output_size_per_month(spark, edge_csv, output, caplog, files, parts):
    with caplog.at_level(logging.INFO, "hailgrid"):
        staged.run_analysis(
            spark, POPULAR_ROUTES, edge_csv, output, files, parts_per_file=parts
        )
    sizes_by_month = group_by_key(
        (line[:2], len(line) + 1) for line in read_output_lines(f"{output}/monthly")
    )
    assert len(sizes_by_month) == 6
    for month, sizes in sizes_by_month.items():
        assert f"month {month}: {sum(sizes)} bytes" in caplog.text


def test_ranking_stage_tolerates_malformed_lines(spark, tmp_path, output):
    # Synthetic lines, intentionally malformed.
    accepted = [
        "01__spot\t2",
        "\t03__spot  3",
        "03__spot\t5\textra",
        "xx__spot__more\t-1",
    ]
    skipped = ["spot\t7", "04__spot\t1.5", "04__spot", "04__\t1", ""]
    source = write_lines(tmp_path / "monthly.txt", accepted + skipped)
    assert_same_rows(
        staged.run_ranking_stage(spark, NIGHTLIFE, source, output), [(1, "spot", 9)]
    )


def test_unknown_endpoints_are_totalled_but_not_ranked(spark, tmp_path, output):
    source = write_lines(
        tmp_path / "monthly.txt", ["01__PICKUP__a\t1", "01__pickup__b\t9"]
    )
    staged.run_ranking_stage(spark, LOCATIONS, source, output)
    assert sorted(read_output_lines(f"{output}/totals")) == [
        "PICKUP__a\t1",
        "pickup__b\t9",
    ]
    assert read_output_lines(f"{output}/ranking") == ["PICKUP: a\t1"]


def test_intermediate_sum_can_exceed_64_bits(spark, tmp_path, output):
    max_long = 2**63 - 1
    source = write_lines(
        tmp_path / "monthly.txt",
        [f"01__a\t{n}" for n in (max_long, max_long, -max_long)],
    )
    assert_same_rows(
        staged.run_ranking_stage(spark, ROUTES, source, output), [(1, "a", max_long)]
    )


def test_ranking_is_not_written_if_totals_fail(spark, tmp_path, output):
    source = write_lines(tmp_path / "monthly.txt", [f"01__a\t{2**62}"] * 2)
    with pytest.raises(PySparkException, match="CAST_OVERFLOW"):
        staged.run_ranking_stage(spark, ROUTES, source, output)
    assert not Path(output, "ranking").exists()


@pytest.mark.parametrize("failing", ["monthly", "totals", "ranking"])
def test_failed_rerun_leaves_no_stale_output(
    spark, year_csv, edge_csv, output, monkeypatch, failing
):
    def simulate_crash(*args):
        raise SimulatedCrash

    staged.run_analysis(spark, POPULAR_ROUTES, year_csv, output)
    monkeypatch.setattr(staged, f"sink_{failing}", simulate_crash)
    with pytest.raises(SimulatedCrash):
        staged.run_analysis(spark, POPULAR_ROUTES, edge_csv, output)
    stages = ["monthly", "totals", "ranking"]
    completed_stages = set(stages[: stages.index(failing)])
    assert {
        marker.parent.name for marker in Path(output).glob("*/_SUCCESS")
    } == completed_stages
    assert {file.parent.name for file in list_data_files(output)} == completed_stages


def test_totals_failure_removes_previous_ranking(spark, tmp_path, output):
    valid_source = write_lines(tmp_path / "good.txt", ["01__a\t1"])
    staged.run_ranking_stage(spark, ROUTES, valid_source, output)
    overflow_source = write_lines(tmp_path / "bad.txt", [f"01__a\t{2**62}"] * 2)
    with pytest.raises(PySparkException, match="CAST_OVERFLOW"):
        staged.run_ranking_stage(spark, ROUTES, overflow_source, output)
    assert not [*Path(output).glob("*/_SUCCESS"), *Path(output).glob("*/part-*")]


def test_rerun_with_invalid_argument_preserves_previous_output(spark, edge_csv, output):
    staged.run_analysis(spark, POPULAR_ROUTES, edge_csv, output)
    with pytest.raises(ValueError, match="at least 1"):
        staged.run_analysis(spark, POPULAR_ROUTES, edge_csv, output, files=0)
    with pytest.raises(AnalysisException):
        staged.run_analysis(spark, POPULAR_ROUTES, f"{edge_csv}.missing", output)
    assert read_output_lines(f"{output}/ranking") == RANKING_LINES["routes"]


def test_leading_byte_order_mark_in_place_is_preserved(spark, tmp_path, output):
    source = write_lines(tmp_path / "monthly.txt", ["01__\ufeffspot\t2"])
    assert_same_rows(
        staged.run_ranking_stage(spark, ROUTES, source, output), [(1, "\ufeffspot", 2)]
    )


def test_missing_input_fails_without_writing_output(spark, tmp_path, output):
    with pytest.raises(AnalysisException):
        staged.run_analysis(
            spark, POPULAR_ROUTES, str(tmp_path / "missing.csv"), output
        )
    assert not Path(output).exists()


def test_rejects_output_path_containing_input(spark, edge_csv):
    with pytest.raises(ValueError, match="overlaps"):
        staged.run_monthly_stage(
            spark, POPULAR_ROUTES, edge_csv, str(Path(edge_csv).parent)
        )
    assert Path(edge_csv).exists()


def test_custom_rules_override_defaults(spark):
    rules = Rules(
        2020, Box(2, 3, 48, 49), night_start=9, night_end=11, location_decimals=1
    )
    trips = [
        trip(time=f"2020-05-05 {hour:02d}:59", end=(2.35, 48.85)) for hour in range(24)
    ]
    ranking_df = NIGHTLIFE_SPOTS.ranking(
        create_trips_df(spark, [*trips, trip()]), rules=rules
    )
    assert_same_rows(ranking_df, [(1, "2.4,48.9", 3)])


@pytest.mark.parametrize("name", ANALYSES)
def test_duplicating_trips_doubles_counts_and_preserves_maxima(spark, odd_dir, name):
    trips_df = read_trips(spark, odd_dir)
    factor = 1 if name == "fares" else 2
    baseline_rows = ANALYSES[name].monthly(trips_df).collect()
    doubled_df = ANALYSES[name].monthly(trips_df.union(trips_df).repartition(5))
    assert_same_rows(
        doubled_df, [(*row[:-1], row[-1] * factor) for row in baseline_rows]
    )
