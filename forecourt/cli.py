"""Land, load, build, test and analyse weekly fuel prices."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from forecourt.jobs import JOBS
from forecourt.loads.by_name import SOURCE_NAMES, load_source
from forecourt.loads.landing import land_files
from forecourt.quality.declared import all_passed, run_data_tests
from forecourt.session import session_builder
from forecourt.sources.dataset import open_target

_SOURCES_ARG_OPTIONS = {
    "required": True,
    "help": "folder or dataset with the source tables",
}
_TARGET_HELP = "dataset to write to: a path, or dev or prod"
_OPTION_PARSERS = {date: date.fromisoformat, bool: json.loads, int: int, str: str}


def _get_spark() -> SparkSession:
    return session_builder().getOrCreate()


def _jobs(_: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in JOBS.items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _land(given: argparse.Namespace) -> None:
    """Parse downloaded spreadsheet and CSV files into source tables."""
    land_files(_get_spark(), given.downloads, given.target, given.range_code)


def _load(given: argparse.Namespace) -> None:
    """Overwrite the raw tables of one source."""
    load_source(_get_spark(), given.target, given.source, given.input)


def _test(given: argparse.Namespace) -> int:
    """Run the declared column tests; the exit code is 1 if any fails."""
    results = run_data_tests(_get_spark(), given.sources, given.target)
    results.filter("failing_rows > 0").orderBy("passed", "model").show(
        100, truncate=False
    )
    return 0 if all_passed(results) else 1


def _parse_job_options(job: Callable, raw_options: Sequence[str]) -> dict:
    """Parse `name=value` options into job arguments, inferring each type from the parameter's default."""
    defaults = {
        name: param.default for name, param in inspect.signature(job).parameters.items()
    }
    parsers = {
        name: _OPTION_PARSERS[type(value)]
        for name, value in defaults.items()
        if type(value) in _OPTION_PARSERS
    }
    options = dict(option.partition("=")[::2] for option in raw_options)
    if not options.keys() <= parsers.keys():
        raise SystemExit(
            f"The options of {job.__name__} are: {', '.join(parsers) or 'none'}"
        )
    return {name: parsers[name](text) for name, text in options.items()}


def _run(given: argparse.Namespace) -> None:
    """Run a job and show its first rows. With a target, a report is stored under the job's name."""
    job = JOBS[given.job]
    options = _parse_job_options(job, given.option)
    spark = _get_spark()
    if "target" in inspect.signature(job).parameters:
        result = job(spark, given.sources, target=given.target, **options)
    else:
        result = job(spark, given.sources, **options)
        if given.target:
            result = open_target(spark, given.target).replace(given.job, result)
    result.show(given.show, truncate=False)


def _tables(given: argparse.Namespace) -> None:
    """List a dataset's table directories (including pending corrections) and unused directories."""
    dataset = open_target(_get_spark(), given.target)
    for name, version in sorted(dataset.versions.items()):
        for path in sorted(version.paths()):
            print(f"{name}\t{dataset.path}/{path}")
    for path in dataset.unused_folders():
        print(f"(unused)\t{path}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("jobs", _jobs)

    land = add_command("land", _land)
    land.add_argument(
        "--downloads", required=True, help="holds workbooks, extracts and countries"
    )
    land.add_argument("--target", required=True, help=_TARGET_HELP)
    land.add_argument(
        "--range-code", default="GB", help="country of the single-country sheets"
    )

    load = add_command("load", _load)
    load.add_argument("--target", required=True, help=_TARGET_HELP)
    load.add_argument("--source", choices=SOURCE_NAMES)
    load.add_argument("--input", help=_SOURCES_ARG_OPTIONS["help"])

    test = add_command("test", _test)
    test.add_argument("--sources", **_SOURCES_ARG_OPTIONS)
    test.add_argument("--target", help=_TARGET_HELP)

    run = add_command("run", _run)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--sources", **_SOURCES_ARG_OPTIONS)
    run.add_argument("--target", help=_TARGET_HELP)
    run.add_argument("--option", action="append", default=[], metavar="NAME=VALUE")
    run.add_argument("--show", type=int, default=20, help="how many rows to show")

    add_command("tables", _tables).add_argument(
        "--target", required=True, help="a path, dev or prod"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    return args.action(args) or 0
