"""Tests for run comparison, output file audits and coordinate repair.

All lines and trips are synthetic, and the malformed ones are intentional.
"""

import math
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from hailgrid.layouts import ROUTES
from hailgrid.plans.analyses import POPULAR_LOCATIONS, POPULAR_ROUTES
from hailgrid.plans.audits import audit_files, compare_runs
from hailgrid.plans.repairs import repair_positions
from hailgrid.plans.staged import run_monthly_stage
from hailgrid.schema import PICKUP, TRIP_COLUMNS
from hailgrid.sources.tables import scan_trips
from tests.comparing import assert_same_rows
from tests.edge_cases import CSV_LINES
from tests.samples import list_data_files, trip, create_trips_df, write_lines

# (pickup coordinates, expected status, repaired coordinates or None if unchanged)
PICKUP_REPAIR_CASES = [
    ((-75.0, 42.0), "ok", None),
    ((40.5, -73.5), "swapped", (-73.5, 40.5)),
    ((73.5, 40.5), "sign", (-73.5, 40.5)),
    ((73.5, -40.5), "sign", (-73.5, 40.5)),
    ((-73.5, 405.0), "decimal", (-73.5, 40.5)),
    ((-750.0, 390.0), "decimal", (-75.0, 39.0)),
    ((735.0, 40.5), "outside", None),
    ((-7.35, 40.5), "outside", None),
    ((-0.0, 40.5), "missing", None),
    ((-73.5, math.nan), "missing", None),
    ((-math.inf, 40.5), "missing", None),
    ((None, 40.5), "missing", None),
]


def test_compares_runs_by_value_and_line_count(spark, tmp_path, output):
    large_count = 2**62
    write_lines(
        tmp_path / "old/fares/a", ["01__same\t7.5", "01__lost\t1", "01__unread\tNaN"]
    )
    write_lines(tmp_path / "new/fares/b", [" 01__same 7.50 note", "", "01__unread"])
    write_lines(tmp_path / "old/routes/a", ["01__split\t2", f"01__near\t{large_count}"])
    write_lines(
        tmp_path / "new/routes/a",
        ["01__split\t1", f"01__near\t{large_count + 1}", "01__NEW\t1.5"],
    )
    write_lines(tmp_path / "new/routes/deeper/b", ["01__split\t+1"])
    write_lines(tmp_path / "new/nightlife/a", [""])
    findings_df, report_df = compare_runs(
        spark, str(tmp_path / "old"), str(tmp_path / "new"), output
    )
    assert_same_rows(
        findings_df,
        [
            (0, "fares", "01__lost", "missing", 1, 0, 1.0, None),
            (0, "routes", "01__split", "changed", 1, 2, 2.0, 2.0),
            (
                0,
                "routes",
                "01__near",
                "changed",
                1,
                1,
                float(large_count),
                float(large_count),
            ),
            (0, "routes", "01__NEW", "extra", 0, 1, None, None),
        ],
    )
    expected = [
        (0, "fares", 3, 1, False),
        (0, "routes", 3, 3, False),
        (0, "nightlife", 0, 0, True),
    ]
    assert_same_rows(report_df, expected)


def test_monthly_output_passes_audit_only_with_matching_file_count(
    spark, tmp_path, output
):
    source = write_lines(tmp_path / "trips.csv", CSV_LINES)
    two_file_dir = str(tmp_path / "few")
    twelve_file_dir = str(tmp_path / "twelve")
    run_monthly_stage(spark, POPULAR_ROUTES, source, two_file_dir, files=2)
    run_monthly_stage(spark, POPULAR_ROUTES, source, twelve_file_dir)
    assert (
        compare_runs(spark, two_file_dir, twelve_file_dir, output, ROUTES)
        .report.first()
        .passed
    )
    assert (
        audit_files(spark, two_file_dir, output, files=2, layout=ROUTES)
        .report.first()
        .passed
    )
    assert (
        not audit_files(spark, two_file_dir, output, layout=ROUTES)
        .report.first()
        .passed
    )


def test_audit_counts_violations_per_file(spark, tmp_path, output):
    folder = tmp_path / "run" / "routes"
    write_lines(
        folder / "part-r-00000", ["01__b\t1", "01__a\t1", "01__b\t2", "02__a\t1", ""]
    )
    write_lines(folder / "part-00001-a.txt", ["02__a\t1"])
    write_lines(folder / "part-00001-b.txt", ["02__b\t1"])
    write_lines(folder / "part-00002" / "part-00002", ["03__a\t1"])
    write_lines(folder / "part-00003", ["04__z\t1", "04__é\t1"])
    findings_df, report_df = audit_files(spark, str(tmp_path / "run"), output)
    assert_same_rows(
        findings_df.drop("source_id", "layout"),
        [
            ("part-r-00000", 0, False, 5, 1, 1, 2, 1, False),
            ("part-00001-a.txt", 1, True, 1, 0, 0, 0, 0, False),
            ("part-00001-b.txt", 1, True, 1, 0, 0, 0, 0, False),
            ("part-00002/part-00002", None, False, 1, 0, 1, 0, 0, False),
            ("part-00003", 3, False, 2, 0, 0, 0, 0, True),
        ],
    )
    assert_same_rows(report_df, [(0, "routes", 5, 4, False)])


@pytest.mark.parametrize(("job", "inputs"), [(audit_files, 1), (compare_runs, 2)])
def test_failed_rerun_leaves_no_stale_report(spark, tmp_path, output, job, inputs):
    source = write_lines(tmp_path / "part-00000", ["01__a\t1"])
    assert job(spark, *[source] * inputs, output, layout=ROUTES).report.first().passed
    with pytest.raises(AnalysisException):
        job(spark, *[f"{source}.missing"] * inputs, output, layout=ROUTES)
    assert not [*list_data_files(output), *Path(output).rglob("_SUCCESS")]


def test_audit_rejects_zero_file_count(spark, tmp_path, output):
    with pytest.raises(ValueError, match="at least 1"):
        audit_files(spark, write_lines(tmp_path / "part-00000", []), output, files=0)


def test_applies_first_matching_repair_to_each_endpoint(spark, output):
    trips_df = create_trips_df(
        spark,
        [trip(str(n), start=case[0]) for n, case in enumerate(PICKUP_REPAIR_CASES)],
    )
    result = repair_positions(trips_df, output)
    assert_same_rows(
        result.trips.select("trip_key", *PICKUP, "pickup_status", "dropoff_status"),
        [
            (str(n), *(new or old), status, "ok")
            for n, (old, status, new) in enumerate(PICKUP_REPAIR_CASES)
        ],
    )
    assert (result.inside_before, result.inside_after) == (1, 6)
    originals_df = spark.read.parquet(f"{output}/originals").select(*PICKUP)
    assert_same_rows(originals_df, [old for old, _, new in PICKUP_REPAIR_CASES if new])

    repaired_df = scan_trips(spark, f"{output}/trips")
    assert (
        POPULAR_LOCATIONS.totals(repaired_df).selectExpr("sum(trip_count)").first()[0]
        == 12
    )
    rerun_result = repair_positions(repaired_df, f"{output}-again")
    assert_same_rows(rerun_result.trips.select(*TRIP_COLUMNS), repaired_df)
