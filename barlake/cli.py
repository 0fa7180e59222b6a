"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from inspect import Parameter, signature

from pyspark.sql import DataFrame, SparkSession

from barlake.plans import forecast
from barlake.plans.backtests import run_backtests
from barlake.plans.comparison import run_comparison
from barlake.plans.dashboard import run_dashboard
from barlake.plans.datalake import run_datalake, run_sql
from barlake.plans.datalake_refresh import refresh_datalake
from barlake.plans.investment import run_investment
from barlake.plans.refresh import load_quotes, refresh_quotes, refresh_user_activity
from barlake.plans.signal_report import run_signal_report
from barlake.session import build_session
from barlake.streaming.ingest import CsvIngest, LandedCsvIngest, NetworkValidation
from barlake.streaming.job import StreamJob
from barlake.streaming.kpis import HourlyTraffic, PaymentSummary, TopSources
from barlake.streaming.quotes import CrossAlerts, IndicatorState, LatestBar

BATCH_JOBS = {
    "datalake": run_datalake,
    "refresh-datalake": refresh_datalake,
    "sql": run_sql,
    "dashboard": run_dashboard,
    "signal-report": run_signal_report,
    "signal-forecast": forecast.run_signal_forecast,
    "investment": run_investment,
    "comparison": run_comparison,
    "backtests": run_backtests,
    "holdout-test": forecast.run_holdout_test,
    "train": forecast.train_forest,
    "score": forecast.score_latest_bars,
    "train-symbols": forecast.train_symbol_forests,
    "score-history": forecast.score_history,
    "load-quotes": load_quotes,
    "refresh-quotes": refresh_quotes,
    "refresh-user-activity": refresh_user_activity,
}

STREAM_JOBS = {
    "stream-csv-ingest": CsvIngest,
    "stream-csv-folders": LandedCsvIngest,
    "stream-network-validation": NetworkValidation,
    "stream-hourly-traffic": HourlyTraffic,
    "stream-payment-summary": PaymentSummary,
    "stream-top-sources": TopSources,
    "stream-latest-bar": LatestBar,
    "stream-cross-alerts": CrossAlerts,
    "stream-indicator-state": IndicatorState,
}

# argparse settings for each supported job parameter, keyed by parameter name.
OPTIONS = {
    "source": {"help": "file or folder to read"},
    "output": {"help": "folder that holds the job's results"},
    "model": {"help": "folder of the stored forest"},
    "symbols": {"nargs": "+", "help": "only these symbols"},
    "start": {"type": date.fromisoformat, "help": "first trading date, as YYYY-MM-DD"},
    "end": {"type": date.fromisoformat, "help": "first trading date to leave out"},
    "namespace": {"help": "catalog namespace of the tables and views"},
    "multiline": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether quoted CSV values may hold line breaks",
    },
    "buckets": {
        "type": int,
        "help": "hash buckets of each table that is clustered by an id",
    },
    "shards": {
        "type": int,
        "help": "hash shards of a new table; a batch touches only its own",
    },
    "depth": {"type": int, "help": "levels of each tree"},
    "close_bins": {"type": int, "help": "bins between which trees may split the close"},
    "other_bins": {"type": int, "help": "bins of each other feature"},
    "query": {"help": "SQL text"},
    "batch": {
        "help": "name of this delivery; a name that was applied before changes nothing"
    },
    "interval": {"help": "keep running at this interval, such as '1 minute'"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job named on the command line and show the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    job_fn = options.pop("run")
    show_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("barlake").setLevel(logging.INFO)
    result = job_fn(spark or build_session(f"barlake {job_name}"), **options)
    if show_rows and isinstance(result, DataFrame):
        # Job results lead with key or rank columns, so sort them. SQL queries keep their own order.
        (result if job_fn is run_sql else result.sort(result.columns)).show(
            show_rows, truncate=60
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barlake", description="Market and operational analytics"
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)

    def add_subcommand(
        name: str, job_fn: Callable, doc: str, *extra_params: Parameter
    ) -> None:
        summary = doc.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(run=job_fn)
        for param in [*signature(job_fn).parameters.values(), *extra_params]:
            if param.name in OPTIONS:
                flag = f"--{param.name.replace('_', '-')}"
                required = param.default is param.empty
                subparser.add_argument(flag, required=required, **OPTIONS[param.name])
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )

    for name, job_fn in BATCH_JOBS.items():
        add_subcommand(name, job_fn, job_fn.__doc__)
    for name, job_cls in STREAM_JOBS.items():
        _, _, *extra_params = signature(job_cls).parameters.values()
        add_subcommand(
            name, partial(_run_stream, job_cls), job_cls.__doc__, *extra_params
        )
    return parser


def _run_stream(
    kind: type[StreamJob],
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    **settings: int,
) -> DataFrame:
    job = kind(spark, output, **settings)
    if interval is None:
        return job.catch_up(job.follow(source))
    job.start(job.follow(source), interval)
    spark.streams.awaitAnyTermination()
    return job.read()
