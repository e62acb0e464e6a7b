"""Command-line interface with one subcommand per job and options derived from its parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException

from warnpanel.jobs import FILE_JOBS, JOBS
from warnpanel.session import start_session
from warnpanel.sources.storage import log, store_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    job, result_dir, num_rows = (
        options.pop(name) for name in ("job", "result_dir", "show")
    )
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    try:
        result = job(start_session(f"warnpanel {job.__name__}"), **options)
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from error
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SystemExit(str(error)) from error
    if result_dir:
        result = store_parquet(result, result_dir)
    result.show(num_rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="warnpanel", description="Recession early warning."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (FILE_JOBS | JOBS).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add job options: positional parameters are required paths, keyword-only ones are optional."""
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(option, required=True, metavar="PATH")
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option, type=parameter.annotation, default=parameter.default
            )
    parser.add_argument(
        "--result-dir", metavar="PATH", help="replace it by the returned rows"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print (default: 20)"
    )
    parser.set_defaults(job=job)
