"""Command-line interface: ``python -m cardsift JOB --data FOLDER``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from cardsift import plans, streaming
from cardsift.inference.hosted import get_configured_model
from cardsift.session import start_session
from cardsift.sources.outputs import Outputs
from cardsift.streaming.runner import Pace

log = logging.getLogger(__name__)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in ``cardsift.plans`` and ``cardsift.streaming``, keyed by name."""
    return find_jobs_in_modules(
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )


def find_jobs_in_modules(
    modules: Iterable[ModuleType],
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions with signature ``(spark, data_dir, ...)`` defined in the modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    arguments: Sequence[str] | None = None,
    available: dict[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run one job, write its result if an output directory is given, and show the first rows."""
    available = available or discover_jobs()
    options = vars(_build_parser(available).parse_args(arguments))
    job_name, data_dir, output_dir, file_format = (
        options.pop(key) for key in ("job", "data", "output", "format")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cardsift").setLevel(logging.INFO)

    spark = start_session(f"cardsift {job_name}", dict(options.pop("conf")))
    parameters = inspect.signature(available[job_name]).parameters
    if "output_dir" in parameters:
        options["output_dir"] = output_dir
    if "pace" in parameters:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    if "model" in parameters:
        if model := get_configured_model(spark):
            options["model"] = model
        else:
            log.warning("No model is configured: the labels come from a stand-in")

    result_df = available[job_name](spark, data_dir, **options)
    if output_dir:
        result_df = Outputs(spark, output_dir).store(
            f"results/{job_name}", result_df, file_format
        )
    result_df.show(truncate=60)


def _build_parser(
    available: dict[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardsift", description="Card-transaction risk jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(available.items()):
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output",
            help="the folder for the job's tables and reports, and for its result",
        )
        subparser.add_argument(
            "--format",
            default="parquet",
            choices=["parquet", "csv", "json"],
            help="of the result",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_setting,
            help="a Spark setting, NAME=VALUE",
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if parameter.kind != parameter.KEYWORD_ONLY or parameter.name == "model":
        return
    if isinstance(default, Pace):
        subparser.add_argument(
            "--files-per-batch", type=int, help="the most input files in one batch"
        )
        subparser.add_argument(
            "--interval",
            help="keep running and look for new files this often, e.g. '1 minute'",
        )
    elif isinstance(default, bool):
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        is_string = default is None or isinstance(default, str)
        subparser.add_argument(
            flag,
            type=str if is_string else json.loads,
            default=default,
            help="default: %(default)s",
        )


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value
