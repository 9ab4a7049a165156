"""Command-line interface: ``python -m planlens <job> --data-dir <folder>``.

Each public function in :mod:`planlens.jobs` becomes a subcommand, with its parameters as options.
"""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from planlens.jobs import analyse, check, collect, flatten, follow, learn, load
from planlens.session import build_session
from planlens.sinks.files import write_csv
from planlens.sources.service import PlanSearchService

# Read the API key from the environment, since CLI arguments show up in process lists and logs.
API_KEY_VARIABLE = "PLANLENS_API_KEY"
SERVICE_OPTIONS = {"concurrency": int, "timeout": float, "retries": int}

Jobs = dict[str, Callable[..., DataFrame]]


def get_all_jobs() -> Jobs:
    """Return all job functions, keyed by name."""
    return {
        name: job
        for module in (collect, flatten, load, check, analyse, follow, learn)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="planlens", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--csv", metavar="FOLDER", help="write the whole result as CSV"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if param_type is PlanSearchService:
        subparser.add_argument(
            "--endpoint", required=True, help=f"needs ${API_KEY_VARIABLE}"
        )
        for name, option_type in SERVICE_OPTIONS.items():
            subparser.add_argument(
                f"--{name}", type=option_type, default=getattr(PlanSearchService, name)
            )
        return
    subparser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=param_type if param_type in (int, float) else str,
        nargs="*" if param_type == Sequence[str] else None,
        required=parameter.default is parameter.empty,
        default=parameter.default,
    )


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run one of ``jobs`` (default: the plan listing jobs) and write or print its result."""
    jobs = jobs or get_all_jobs()
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job = jobs[options.pop("job")]
    csv_dir = options.pop("csv")
    n_rows = options.pop("show")
    if "endpoint" in options:
        if not os.environ.get(API_KEY_VARIABLE):
            parser.error(f"set {API_KEY_VARIABLE} to the service's credential")
        service_config = {
            name: options.pop(name) for name in ("endpoint", *SERVICE_OPTIONS)
        }
        options["service"] = PlanSearchService(
            api_key=os.environ[API_KEY_VARIABLE], **service_config
        )

    result = job(build_session(), **options)
    if csv_dir:
        write_csv(result, csv_dir, compression="none")
    else:
        result.show(n_rows, truncate=50)
