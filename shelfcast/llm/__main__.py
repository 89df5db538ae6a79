"""Command-line interface for the corpus jobs: ``python -m shelfcast.llm <job> ...``.

Required job parameters become positional arguments, and parameters with defaults become options.
"""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfcast.llm import jobs

_JOBS = (jobs.screen, jobs.group_copies, jobs.dedup_lines, jobs.dedup_near, jobs.pack)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Spark configuration comes from ``spark-submit`` or ``spark-defaults.conf``."""
    options = vars(_parser().parse_args(argv))
    job = options.pop("job")
    job(
        SparkSession.builder.appName(f"shelfcast {job.__name__}").getOrCreate(),
        **options,
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast.llm")
    subparsers = parser.add_subparsers(required=True)
    for job in _JOBS:
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if (default := parameter.default) is parameter.empty:
                command.add_argument(parameter.name)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                help_text = f"default: {default}"
                command.add_argument(
                    flag, type=type(default), default=default, help=help_text
                )
    return parser


if __name__ == "__main__":
    main()
