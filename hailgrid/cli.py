"""Command-line interface with one subcommand per job, generated from the job's signature."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from hailgrid.layouts import LAYOUTS
from hailgrid.models import anomalies, clusters, destinations, forecast, quotes
from hailgrid.plans import (
    archive,
    audits,
    estimates,
    fares,
    hotspots,
    incremental,
    ingest,
    locations,
    network,
    quality,
    rankings,
    repairs,
    routes,
    staged,
    timing,
)
from hailgrid.plans.analyses import ANALYSES, rank_trips
from hailgrid.rules import DEFAULT_RULES, Box, Rules
from hailgrid.session import get_session
from hailgrid.sinks.tables import write_table
from hailgrid.sources.streams import stream_feed, stream_lines
from hailgrid.sources.tables import scan_feed, scan_trips
from hailgrid.sources.trip_csv import scan_trips_csv
from hailgrid.storage import require_disjoint_paths
from hailgrid.streaming import demand, intake, leaderboards, monitoring

log = logging.getLogger(__name__)

JOBS: dict[str, Callable] = {
    "analyse": staged.run_analysis,
    "monthly": staged.run_monthly_stage,
    "rank": staged.run_ranking_stage,
    "top": rank_trips,
    "totals": archive.store_yearly_totals,
    "rerank": archive.rerank_totals,
    "month-sizes": archive.measure_monthly_text,
    "file-balance": archive.compare_file_counts,
    "import-monthly": archive.import_monthly,
    "export-monthly": archive.export_monthly_routes,
    "compare-runs": audits.compare_runs,
    "audit-files": audits.audit_files,
    "load": ingest.load_csv,
    "grid": ingest.store_gridded_trips,
    "quarantine": quality.quarantine_lines,
    "rejections": quality.count_rejections,
    "profile": quality.profile_fields,
    "repeated-keys": quality.find_repeated_keys,
    "repair": repairs.repair_positions,
    "merge-feed": incremental.merge_location_counts,
    "upsert": incremental.apply_deliveries,
    "restate-fares": incremental.restate_fares,
    "yearly-rankings": rankings.store_yearly_rankings,
    "analyse-all": rankings.rank_csv_in_one_pass,
    "ties": rankings.measure_ties_at_cut,
    "monthly-rankings": rankings.rank_routes_per_month,
    "moving-routes": rankings.rank_moving_routes,
    "destinations": rankings.rank_destinations,
    "week-hours": rankings.rank_pickups_per_week_hour,
    "local-nightlife": rankings.rank_nightlife_by_local_clock,
    "same-place": locations.count_same_place_trips,
    "night-share": locations.compare_night_shares,
    "heatmap": locations.store_heatmap,
    "net-flow": locations.measure_net_flow,
    "trend": locations.trace_monthly_trend,
    "persistent-hotspots": locations.find_persistent_hotspots,
    "precisions": routes.compare_precisions,
    "concentration": routes.rank_all_routes,
    "retention": routes.compare_years,
    "direction-balance": routes.balance_directions,
    "record-trips": fares.list_record_route_trips,
    "route-fares": fares.summarise_route_fares,
    "fare-outliers": fares.flag_unusual_fares,
    "fare-by-distance": fares.band_fares_by_distance,
    "tariffs": fares.fit_tariffs,
    "peak-hours": timing.find_peak_spans,
    "unusual-days": timing.find_unusual_days,
    "turnarounds": timing.measure_turnarounds,
    "pooling": timing.count_poolable_trips,
    "smoothed-hotspots": hotspots.rank_smoothed_peaks,
    "districts": hotspots.join_nightlife_districts,
    "basins": hotspots.climb_to_peaks,
    "adaptive-grid": hotspots.split_into_squares,
    "flow-rank": network.score_cells_by_flow,
    "cheapest-paths": network.find_cheapest_paths,
    "service-areas": network.find_service_areas,
    "distinct-routes": estimates.estimate_distinct_routes,
    "heavy-routes": estimates.find_heavy_routes,
    "fare-quantiles": estimates.estimate_fare_quantiles,
    "pickup-sketch": estimates.store_pickup_sketch,
    "pickup-lookups": estimates.look_up_pickups,
    "sample": estimates.store_monthly_sample,
    "predict-fares": quotes.predict_fares,
    "predict-destinations": destinations.predict_destinations,
    "forecast": forecast.forecast_december,
    "place-stands": clusters.place_stands,
    "rhythms": clusters.cluster_daily_rhythms,
    "anomalies": anomalies.find_anomalies,
}

STREAMS: dict[str, Callable] = {
    "stream-load": intake.TripLoader,
    "stream-dedup": intake.Deduplicator,
    "stream-routes": leaderboards.MonthlyRoutes,
    "stream-rankings": leaderboards.LiveRankings,
    "stream-nightlife": leaderboards.NightlifeByEvening,
    "stream-demand": demand.SlidingDemand,
    "stream-sessions": demand.StandSessions,
    "stream-alerts": monitoring.FareAlerts,
    "stream-health": monitoring.FeedHealth,
}

# Parameters that are DataFrames in the library and paths on the command line.
_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "trips": scan_trips,
    "history": scan_trips,
    "feed": scan_feed,
    "raw": scan_trips_csv,
    "sketch": lambda spark, path: spark.read.parquet(path),
}
_CHOICES = {"analysis": ANALYSES, "layout": LAYOUTS}
_HELP = {
    "source": "a text file, a folder of them, or a *.parquet table of lines",
    "old": "stored monthly text: a folder, or a *.parquet table of lines",
    "new": "the monthly text to hold against it",
    "raw": "trip CSV: a file, a folder, or a *.parquet table of lines",
    "trips": "a Parquet table of typed trips",
    "history": "a Parquet table of typed trips",
    "feed": "a Parquet table of deliveries",
    "sketch": "the output of pickup-sketch",
    "output": "the folder to write to",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show the first rows of its result, and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    command = options["command"]
    run = _run_stream if command in STREAMS else _run_job
    try:
        run(get_session(f"hailgrid {command}"), options).show(
            options["show"], truncate=False
        )
    except (ValueError, PySparkException, Py4JError) as error:
        log.error("%s failed: %s", command, error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each batch and streaming job."""
    parser = argparse.ArgumentParser(
        prog="hailgrid", description="Taxi-trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in (JOBS | STREAMS).items():
        description = inspect.getdoc(job).replace("``", "").replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        if name in STREAMS:
            subparser.add_argument("source", help="the landing folder")
            subparser.add_argument(
                "--every", help="batch interval; default: catch up and stop"
            )
            subparser.add_argument("--files-per-batch", type=int)
        parameters = inspect.signature(job).parameters
        for parameter in parameters.values():
            _add_parameter(subparser, parameter)
        if "output" not in parameters:
            subparser.add_argument(
                "output", help="the folder to write the report to, as Parquet"
            )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    if name == "spark":
        return
    if name == "rules":
        group = parser.add_argument_group("cleaning rules")
        settings = dataclasses.asdict(DEFAULT_RULES)
        box = settings.pop("box")
        group.add_argument(
            "--box", type=float, nargs=4, default=box.values(), metavar=tuple(box)
        )
        for setting, value in settings.items():
            group.add_argument(
                _flag(setting), type=type(value), default=value, help=f"[{value}]"
            )
    elif default is inspect.Parameter.empty:
        parser.add_argument(name, choices=_CHOICES.get(name), help=_HELP.get(name))
    elif name in _CHOICES:
        parser.add_argument(_flag(name), choices=_CHOICES[name])
    elif isinstance(default, bool):
        parser.add_argument(
            _flag(name), action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        help_text = f"[{' '.join(map(str, default))}]"
        parser.add_argument(
            _flag(name),
            type=type(default[0]),
            nargs="+",
            default=default,
            help=help_text,
        )
    else:
        parser.add_argument(
            _flag(name), type=type(default), default=default, help=f"[{default}]"
        )


def _flag(name: str) -> str:
    return f"-{name}" if len(name) == 1 else f"--{name.replace('_', '-')}"


def _run_job(spark: SparkSession, options: dict) -> DataFrame:
    """Run a batch job and write its result as Parquet, unless the job writes its own output."""
    job = JOBS[options["command"]]
    kwargs = _build_job_kwargs(spark, job, options)
    result = job(**kwargs)
    result_df = result if isinstance(result, DataFrame) else result[0]
    return (
        result_df if "output" in kwargs else write_table(result_df, options["output"])
    )


def _run_stream(spark: SparkSession, options: dict) -> DataFrame:
    job_class = STREAMS[options["command"]]
    require_disjoint_paths(spark, options["source"], options["output"])
    job = job_class(**_build_job_kwargs(spark, job_class, options))
    read_stream = stream_lines if job_class is intake.TripLoader else stream_feed
    stream_df = read_stream(spark, options["source"], options["files_per_batch"])
    job.start(stream_df, options["every"]).awaitTermination()
    return job.result()


def _build_job_kwargs(spark: SparkSession, job: Callable, options: dict) -> dict:
    """Convert parsed CLI options into a job's keyword arguments."""
    kwargs = {}
    for name in inspect.signature(job).parameters:
        if name == "spark":
            kwargs[name] = spark
        elif name == "rules":
            settings = {
                field.name: options[field.name] for field in dataclasses.fields(Rules)
            }
            kwargs[name] = Rules(**settings | {"box": Box(*settings["box"])})
        elif name in _READERS:
            require_disjoint_paths(spark, options[name], options["output"])
            kwargs[name] = _READERS[name](spark, options[name])
        elif name in _CHOICES:
            kwargs[name] = _CHOICES[name].get(options[name])
        else:
            kwargs[name] = options[name]
    return kwargs
