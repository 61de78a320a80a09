"""The command line: carry out the production run, list the jobs, or run one of them."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import functions as F

from wattahead.domain import MODEL_SELECTION_REGION, HORIZONS, REGIONS
from wattahead.models.sizes import COMPACT, EIGHTH, FULL, ModelSizes
from wattahead.plans import (
    accuracy,
    audits,
    features,
    forecasting,
    history,
    ingestion,
    pooled,
    prices,
    production,
    publishing,
    scoring,
    series,
    serving,
)
from wattahead.plans.runs import Run
from wattahead.session import build_session
from wattahead.sources.batches import BatchTable
from wattahead.streaming import jobs as streams

PRESETS = {"full": FULL, "eighth": EIGHTH, "compact": COMPACT}
_JOB_MODULES = (
    *(ingestion, audits, series, features, prices),
    *(
        forecasting,
        history,
        pooled,
        production,
        serving,
        scoring,
        accuracy,
        publishing,
        streams,
    ),
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and carry out the command."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wattahead").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.command(args)


def find_jobs() -> dict[str, Callable]:
    """The job modules' functions that need nothing but a session and the input folder."""

    def required(function: Callable) -> list[str]:
        spec = inspect.getfullargspec(function)
        return spec.args[: len(spec.args) - len(spec.defaults or ())]

    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and required(function) == ["spark", "data_dir"]
    }


def _forecast(args: argparse.Namespace) -> None:
    horizons = range(1, args.horizons + 1)
    run = Run(build_session(), args.input_dir, args.output_dir, args.run_at, horizons)
    print(f"Run of {run.run_at.isoformat()}")
    result = production.run_production(
        run, args.deciding_region, _resolve_model_sizes(args), args.warm_start
    )
    (
        result.select("market_id", "model_name", "score", "chosen")
        .distinct()
        .groupBy("model_name")
        .agg(
            F.count_if("chosen").alias("markets_won"),
            F.round(F.avg(F.sqrt("score")), 3).alias("mean_root_score"),
        )
        .orderBy(F.asc_nulls_last("mean_root_score"))
        .show()
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in find_jobs().items():
        print(f"{name:28}{job.__doc__.splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    spark = build_session()
    job = find_jobs()[args.job]
    spec = inspect.getfullargspec(job)
    out_dir = f"{args.output_dir}/{args.job}"
    options = {"out_dir": out_dir} if "out_dir" in spec.args or spec.varkw else {}
    wanted = {
        "sizes": _resolve_model_sizes(args),
        "epochs": args.epochs,
        "until": args.until,
    }
    options |= {
        name: value for name, value in wanted.items() if value and name in spec.args
    }
    rows = job(spark, args.input_dir, **options)
    result = BatchTable(spark, f"{out_dir}/result", rows.schema)
    print(result.folder_of(result.write(rows)))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattahead", description="Electricity price forecasts."
    )
    commands = parser.add_subparsers(required=True)

    def command(name: str, action: Callable, summary: str) -> Callable:
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=action)
        return subparser.add_argument

    def add_sizes(add: Callable) -> None:
        add(
            "--sizes", choices=PRESETS, default="full", help="model sizes to start from"
        )
        add("--trees", type=_positive, help="trees per forest")
        add(
            "--width",
            type=float,
            default=1.0,
            help="factor on the networks' hidden units",
        )
        add("--epochs", type=_positive, help="epochs of every network")

    add = command(
        "forecast", _forecast, "backtest six models and publish the best forecast"
    )
    add("input_dir", help="folder with datasets, market_readings and weather_readings")
    add("output_dir", help="folder for runs and published forecasts")
    add("--deciding-region", choices=REGIONS, default=MODEL_SELECTION_REGION)
    add("--horizons", type=_positive, default=max(HORIZONS), help="hours to forecast")
    add_sizes(add)
    add(
        "--warm-start",
        action="store_true",
        help="start each horizon from the one before",
    )
    add(
        "--run-at",
        type=datetime.fromisoformat,
        help="run time; by default the newest arrival",
    )

    command("jobs", _list_jobs, "list the jobs and what each does")

    add = command("run", _run_job, "run one job and save its result as Parquet")
    add("job", choices=find_jobs(), metavar="job", help="a name from the list of jobs")
    add("input_dir", help="folder of input tables")
    add(
        "output_dir",
        help="the job's tables and result go to a subfolder named after it",
    )
    add_sizes(add)
    add(
        "--until",
        type=date.fromisoformat,
        help="load only the weeks that ended before this day",
    )
    return parser


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _resolve_model_sizes(args: argparse.Namespace) -> ModelSizes:
    return PRESETS[args.sizes].resized(args.trees, args.width, args.epochs)
