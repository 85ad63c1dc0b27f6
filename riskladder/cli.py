"""Command-line interface: ``python -m riskladder [job] [options]``. Runs the quick start job by default."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from riskladder.config import MODELS, load_config, apply_overrides
from riskladder.plans import (
    archive,
    banding,
    evaluation,
    explanation,
    exploration,
    features,
    loading,
    monitoring,
    runs,
    sampling,
    training,
)
from riskladder.session import build_session

_DATA_JOBS = (loading, exploration, banding, features, sampling)
_MODEL_JOBS = (training, explanation, evaluation, archive, monitoring, runs)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_DATA_JOBS, *_MODEL_JOBS)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
    default_job: str = "quick_start_run",
) -> None:
    parser = _build_parser(list(jobs), default_job)
    args = parser.parse_args(argv)
    if args.list:
        print(
            "\n".join(
                f"{name:32}{job.__doc__.splitlines()[0]}" for name, job in jobs.items()
            )
        )
        return
    job = jobs[args.job]
    try:
        job_kwargs = _build_job_kwargs(job, args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    result_df = job(build_session(args.master), args.data, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=60)


def _build_parser(
    job_names: Sequence[str], default_job: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskladder", description="Graded credit risk analytics on Spark."
    )
    parser.add_argument(
        "job", nargs="?", default=default_job, choices=job_names, metavar="job"
    )
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--data", default="data", help="folder of the input tables (default: data)"
    )
    parser.add_argument("--output", help="folder under which the job writes its files")
    parser.add_argument("--run", help="folder of the saved training run to use")
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    parser.add_argument("--rows", type=int, default=20, help="number of rows to show")
    parser.add_argument(
        "--config", help="TOML or JSON file with the settings to change"
    )
    parser.add_argument(
        "--models", nargs="+", choices=MODELS, help="the models to train"
    )
    parser.add_argument(
        "--tune",
        action=argparse.BooleanOptionalAction,
        help="search the models' settings first",
    )
    parser.add_argument("--trials", type=int, help="most trials per search")
    parser.add_argument(
        "--time-limit",
        type=float,
        help="seconds after which a search starts no more trials",
    )
    parser.add_argument(
        "--refresh",
        action="store_true",
        default=None,
        help="redo complete earlier output",
    )
    return parser


def _build_job_kwargs(job: Callable[..., DataFrame], args: argparse.Namespace) -> dict:
    """Convert CLI options to job keyword arguments, applying config overrides on top of the job's defaults."""
    parameters = inspect.signature(job).parameters
    search_overrides = _drop_none_values(
        n_trials=args.trials, time_limit=args.time_limit
    )
    overrides = _drop_none_values(models=args.models, search=search_overrides or None)
    kwargs = _drop_none_values(
        output_dir=args.output, run_dir=args.run, tune=args.tune, refresh=args.refresh
    )
    kwargs |= _drop_none_values(config=args.config or overrides or None)
    if unsupported := sorted(set(kwargs) - set(parameters)):
        raise ValueError(f"{job.__name__} takes no {' or '.join(unsupported)}")
    if "config" in kwargs:
        defaults = parameters["config"].default
        config = load_config(args.config, defaults) if args.config else defaults
        kwargs["config"] = apply_overrides(config, overrides)
    return kwargs


def _drop_none_values(**values: object) -> dict:
    return {name: value for name, value in values.items() if value is not None}
