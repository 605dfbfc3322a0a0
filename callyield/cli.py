"""Command-line interface: ``callyield JOB DATA_DIR [options]``. Options are derived from each job's signature."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence

from callyield.jobs import Job, get_all_jobs
from callyield.session import build_session
from callyield.sources.outputs import OutputFolder


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the selected job and show the first rows of its result. ``jobs`` defaults to the campaign jobs."""
    jobs = jobs or get_all_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        job_kwargs = {
            name: _resolve_argument(name, default, args)
            for name, default in _get_job_defaults(job).items()
        }
    except ValueError as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("callyield").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.output_dir and "output_dir" not in job_kwargs:
        result_df = OutputFolder(spark, args.output_dir).publish(args.job, result_df)
    result_df.show(args.show, truncate=80)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="callyield", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", metavar="DATA_DIR", help="folder of the input tables"
        )
        parameters = _get_job_defaults(job)
        subparser.add_argument(
            "--output-dir",
            required="output_dir" in parameters,
            help="folder to write tables to",
        )
        parameters.pop("output_dir", None)
        for option, default in parameters.items():
            _add_option(subparser, option, default)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _get_job_defaults(job: Job) -> dict[str, object]:
    """Return the job's parameter defaults after (spark, data_dir). Keyword-only ones are not exposed on the CLI."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {
        param.name: param.default
        for param in parameters
        if param.kind is not param.KEYWORD_ONLY
    }


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if dataclasses.is_dataclass(default):
        for field, value in dataclasses.asdict(default).items():
            _add_option(parser, field, value)
    elif name == "model_dir":
        parser.add_argument(flag, help="folder of the saved models (default: DATA_DIR)")
    elif name == "threshold":
        parser.add_argument(
            flag,
            type=float,
            help="probability from which to say yes (default: the model's, or 0.5)",
        )
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="*", default=default, help=f"default: {' '.join(default)}"
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


def _resolve_argument(name: str, default: object, args: argparse.Namespace) -> object:
    if dataclasses.is_dataclass(default):
        return type(default)(
            **{field: getattr(args, field) for field in dataclasses.asdict(default)}
        )
    return getattr(args, name)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
