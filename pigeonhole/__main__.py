"""Command-line entry point: ``python -m pigeonhole JOB FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence

from pigeonhole.catalog import JOBS
from pigeonhole.session import build_session


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(
    jobs: Mapping[str, Callable], purpose: str
) -> argparse.ArgumentParser:
    job_help = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    ]
    parser = argparse.ArgumentParser(
        prog="pigeonhole",
        description=purpose,
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("folder", metavar="FOLDER", help="where the job's input is")
    parser.add_argument(
        "--workspace", help="where the job stores its results and finds models"
    )
    parser.add_argument(
        "--output", help="a new folder to write the result to, not show it"
    )
    parser.add_argument(
        "--option",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a further argument of the job, in JSON or as plain text",
    )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    purpose: str = "Sort the tickets of an issue tracker into subsystems.",
) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = _build_parser(jobs, purpose)
    args = parser.parse_args(argv)
    job, options = jobs[args.job], dict(args.option)
    if args.workspace:
        options["workspace"] = args.workspace
    supported = list(inspect.signature(job).parameters)[2:]
    if unsupported := sorted(options.keys() - set(supported)):
        parser.error(
            f"{args.job} does not take {unsupported}; its options are {supported}"
        )

    result = job(build_session(), args.folder, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
