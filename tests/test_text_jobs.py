"""Tests for jobs that read or write text files: loading, quarantining, importing and exporting.

All input lines are synthetic, and any malformed lines are intentional.
"""

from pathlib import Path

import pytest

from hailgrid.layouts import ROUTES
from hailgrid.plans import archive, ingest, quality
from hailgrid.rules import Rules
from hailgrid.session import changed_settings
from hailgrid.sources.lines import read_lines
from hailgrid.sources.tables import read_trips
from tests.comparing import assert_same_rows
from tests.edge_cases import CSV_LINES
from tests.samples import (
    list_data_files,
    trip,
    create_trips_df,
    write_lines,
    read_output_lines,
)


@pytest.fixture
def monthly_text(tmp_path) -> str:
    monthly_dir = tmp_path / "monthly"
    write_lines(monthly_dir / "routes" / "run1.txt", ["01__a\t2", "02__a\t3", "01__b"])
    write_lines(monthly_dir / "routes" / "run2.txt", ["01__a\t4", "13__é\t1"])
    write_lines(monthly_dir / "fares" / "run1.txt", ["01__a\t2.5", "02__a\t1e4"])
    write_lines(monthly_dir / "locations" / "run1.txt", ["03__PICKUP__a\t1"])
    write_lines(monthly_dir / "notes" / "todo.txt", ["01__a\t1"])
    return str(monthly_dir)


def folders_with_data(root: str) -> set[str]:
    return {str(file.parent.relative_to(root)) for file in list_data_files(root)}


def test_lines_include_file_name_relative_to_source(spark, tmp_path):
    root = tmp_path / "trip files"
    write_lines(root / "a+b 100%.csv", ["one"])
    nested_file = write_lines(root / "deep" / "c+d.csv", ["two"])
    lines_df = read_lines(spark, str(root)).select("file_name", "line")
    assert_same_rows(lines_df, [("a+b 100%.csv", "one"), ("deep/c+d.csv", "two")])
    assert read_lines(spark, nested_file).first().file_name == "c+d.csv"


def test_load_keeps_undated_trips_and_overwrites_existing_partitions(
    spark, tmp_path, output
):
    ingest.load_csv(spark, write_lines(tmp_path / "first.csv", CSV_LINES), output)
    lines = [
        "a,1,2014-02-01 10:00:00 UTC,1,2,3,4",
        "b,x,2014-99,1,2,3,4",
        "c,1,soon,1,2,3,4",
    ]
    with changed_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        loaded_df = ingest.load_csv(
            spark, write_lines(tmp_path / "second.csv", lines), output
        )
    assert_same_rows(
        loaded_df.select("trip_key", "fare_amount", "year", "month"),
        [("a", 1.0, 2014, 2), ("b", None, 2014, None), ("c", 1.0, None, None)],
    )
    assert "year=2014/month=2" in folders_with_data(output)


def test_gridding_applies_custom_rules(spark, output):
    rules = Rules(
        year=2012, max_fare=5, night_start=22, route_decimals=1, location_decimals=0
    )
    trips_df = create_trips_df(spark, [trip(time="2012-05-05 21:00")])
    (row,) = ingest.store_gridded_trips(trips_df, output, rules).collect()
    assert (row.route, row.pickup_location) == ("-74.0,40.8,-74.0,40.7", "-74,41")
    assert (
        row.in_routes and row.in_locations and not row.in_fares and not row.in_nightlife
    )
    assert folders_with_data(output) == {"year=2012/month=5"}


def test_quarantine_accounts_for_every_line(spark, tmp_path, output):
    result = quality.quarantine_lines(
        spark, write_lines(tmp_path / "in.csv", CSV_LINES * 2), output
    )
    assert (result.header_count, result.faulty_count, result.sound_count) == (4, 18, 12)
    assert result.quarantine.count() == 18
    assert len(folders_with_data(output)) == 6

    quality.quarantine_lines(spark, write_lines(tmp_path / "in.csv", [""]), output)
    assert folders_with_data(output) == {"reason=short"}


def test_quarantined_lines_are_numbered_per_file_across_splits(spark, tmp_path, output):
    valid_line = "t,5,2013-01-01 22:00:00 UTC,-73.9,40.7,-73.8,40.8,1"
    for name in ("a.csv", "b.csv"):
        write_lines(
            tmp_path / "in" / name, (valid_line if n % 70 else n for n in range(1, 301))
        )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        quarantine_df = quality.quarantine_lines(
            spark, str(tmp_path / "in"), output
        ).quarantine
    line_numbers = (70, 140, 210, 280)
    assert_same_rows(
        quarantine_df,
        [(n, f"{name}.csv", str(n), "short") for name in "ab" for n in line_numbers],
    )


def test_totals_are_partitioned_by_layout(spark, monthly_text, output):
    totals_df = archive.store_yearly_totals(spark, monthly_text, output)
    assert sorted(read_output_lines(f"{output}/layout=routes")) == ["a\t9", "é\t1"]
    assert read_output_lines(f"{output}/layout=fares") == ["a\t10000.0"]
    assert read_output_lines(f"{output}/layout=locations") == ["PICKUP__a\t1"]
    assert totals_df.count() == 4


def test_import_quarantines_unparseable_lines(spark, monthly_text, output):
    assert archive.import_monthly(spark, monthly_text, output).count() == 7
    assert "layout=routes/month=1" in folders_with_data(f"{output}/monthly")
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine").select(
            "file_name", "line_id", "line"
        ),
        [("routes/run1.txt", 3, "01__b"), ("notes/todo.txt", 1, "01__a\t1")],
    )


def test_monthly_sizes_sum_to_total_file_size(spark, monthly_text):
    sizes = archive.measure_monthly_text(spark, monthly_text).collect()
    bytes_on_disk = sum(
        file.stat().st_size for file in Path(monthly_text).rglob("*.txt")
    )
    assert sum(row.text_bytes for row in sizes) == bytes_on_disk
    assert ("routes", 1, 3, 22, 2) in sizes


def test_rerank_writes_one_sorted_ranking_per_totals_file(spark, tmp_path, output):
    write_lines(
        tmp_path / "totals" / "routes" / "a", ["x\t1", "y\t10", "y\t10", "z\t9"]
    )
    location_lines = ["PICKUP__p\t5", "PICKUP__p\t5", "DROPOFF__d\t1", "STOP__s\t9"]
    write_lines(tmp_path / "totals" / "locations" / "b", location_lines)
    archive.rerank_totals(spark, str(tmp_path / "totals"), output, k=3)
    assert [file.read_text().splitlines() for file in list_data_files(output)] == [
        ["DROPOFF: d\t1", "PICKUP: p\t5"],
        ["y\t10", "y\t10", "z\t9"],
    ]


def test_merge_parts_reranks_part_files_together(spark, tmp_path, output):
    write_lines(tmp_path / "totals" / "part-00000", ["x\t1", "y\t3"])
    write_lines(tmp_path / "totals" / "part-00001", ["z\t2"])
    per_file_df = archive.rerank_totals(
        spark, str(tmp_path / "totals"), output, k=1, layout=ROUTES
    )
    assert_same_rows(
        per_file_df.select("file_name", "place"),
        [("part-00000", "y"), ("part-00001", "z")],
    )
    archive.rerank_totals(
        spark, str(tmp_path / "totals"), output, 2, ROUTES, merge_parts=True
    )
    assert read_output_lines(f"{output}/file_name=totals") == ["y\t3", "z\t2"]


def test_exported_line_numbers_match_file_order_across_splits(spark, small_dir, output):
    trips_df = read_trips(spark, small_dir)
    archive.export_monthly_routes(trips_df, output, files=12)
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        exported_rows = archive.export_monthly_routes(
            trips_df, output, files=3
        ).collect()
    expected = [
        (file_index, line_number, line)
        for file_index, file in enumerate(list_data_files(output))
        for line_number, line in enumerate(file.read_text().splitlines(), start=1)
    ]
    assert len(list_data_files(output)) == 3
    assert_same_rows(exported_rows, expected)


def test_split_export_preserves_lines_and_line_numbers(spark, small_dir, output):
    trips_df = read_trips(spark, small_dir)
    unsplit_df = archive.export_monthly_routes(trips_df, f"{output}/whole", files=3)
    split_df = archive.export_monthly_routes(
        trips_df, f"{output}/parts", files=3, parts_per_file=4
    )
    assert len(list_data_files(f"{output}/parts")) >= 12
    assert_same_rows(split_df, unsplit_df)


def test_export_rejects_zero_file_count(spark, output):
    with pytest.raises(ValueError, match="at least 1"):
        archive.export_monthly_routes(create_trips_df(spark, [trip()]), output, files=0)
