"""Run a job from the command line: `python -m classmill <job> <data_dir> [option=value ...]`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import get_type_hints

from classmill.catalog import JOBS
from classmill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """List all jobs, describe one or run one, depending on the arguments given."""
    parser = argparse.ArgumentParser(
        prog="classmill", description="Without a job, lists all jobs."
    )
    parser.add_argument(
        "job",
        nargs="?",
        choices=JOBS,
        metavar="job",
        help="without data_dir, describes the job",
    )
    parser.add_argument(
        "data_dir", nargs="?", help="the folder that holds the input tables"
    )
    parser.add_argument(
        "options", nargs="*", metavar="option=value", help="the job's further arguments"
    )
    parser.add_argument(
        "--result",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit has not set one"
    )
    args = parser.parse_args(argv)

    if args.job is None:
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    job = JOBS[args.job]
    if args.data_dir is None:
        print(
            f"{inspect.getdoc(job)}\n\nOptions: {_get_default_options(job) or 'none'}"
        )
        return
    try:
        options = dict(_parse_option(option, job) for option in args.options)
    except ValueError as exc:
        parser.error(str(exc))

    result_df = job(build_session(args.master), args.data_dir, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


def _get_default_options(job: Callable) -> dict[str, object]:
    return {
        param.name: param.default
        for param in list(inspect.signature(job).parameters.values())[2:]
    }


def _parse_option(option: str, job: Callable) -> tuple[str, object]:
    (name, _, raw_value), defaults = option.partition("="), _get_default_options(job)
    if name not in defaults:
        raise ValueError(f"unknown option {name!r}; this job takes {sorted(defaults)}")
    if isinstance(defaults[name], bool):
        if raw_value not in ("true", "false"):
            raise ValueError(f"{name} must be true or false")
        return name, raw_value == "true"
    return name, (
        int(raw_value) if get_type_hints(job)[name] in (int, int | None) else raw_value
    )


if __name__ == "__main__":
    main()
