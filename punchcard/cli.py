"""Run any job from the command line."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from punchcard.jobs import discover_jobs
from punchcard.quality.limits import Limits
from punchcard.session import build_session
from punchcard.sources.storage import Target
from punchcard.sources.tables import Source


def main(argv: Sequence[str] | None = None) -> None:
    """List the jobs, or run one and show or save its result."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job = jobs[options.pop("job")]
    source = options.pop("source")
    output_path = options.pop("output")
    num_rows = options.pop("show")

    spark = SparkSession.getActiveSession() or build_session()
    parameters = inspect.signature(job).parameters
    kwargs = {
        n: _parse_option_value(spark, text, parameters[n].annotation)
        for n, text in options.items()
    }
    result_df = job(spark, source, **kwargs)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="punchcard", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.add_argument("source", help="folder that holds the tables")
        subparser.add_argument("--output", help="write the result to this new folder")
        subparser.add_argument("--show", type=int, default=20, help="rows to show")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
            )
    return parser


def _parse_option_value(spark: SparkSession, text: str, annotation: object) -> object:
    """Parse an option as a date, Parquet table path, string or JSON, based on its annotation."""
    if annotation is date:
        return date.fromisoformat(text)
    if annotation in (DataFrame, DataFrame | None):
        return spark.read.parquet(text)
    if annotation is Limits:
        return Limits.from_json(text)
    if annotation in (str, str | None, Source, Target):
        return text
    return json.loads(text)
