"""Run one job: `python -m runprism JOB SOURCE [options]`, or pass this file to spark-submit.

A job's options are the parameters of its function. `@file` reads arguments from a file, one per line,
which keeps credentials off the command line.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType
from typing import get_args, get_origin

from runprism.jobs import JOBS
from runprism.session import build_session
from runprism.sinks.exports import FORMATS, export

_NONE = "none"


def _argument_options(annotation: object) -> dict:
    member_types = (
        get_args(annotation) if isinstance(annotation, UnionType) else (annotation,)
    )
    arg_type = member_types[0]
    if arg_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(arg_type):
        return {
            "type": get_args(arg_type)[0],
            "nargs": len(get_args(arg_type)) if get_origin(arg_type) is tuple else "+",
        }
    if NoneType in member_types:
        return {"type": lambda text: None if text == _NONE else arg_type(text)}
    return {"type": arg_type}


def _add_job_parser(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        arg_options = _argument_options(parameter.annotation)
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **arg_options)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **arg_options,
            )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result there instead of showing some of it",
    )
    parser.add_argument("--save-format", choices=FORMATS, default="parquet")
    parser.add_argument("--show", metavar="ROWS", type=int, default=20)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    parser = argparse.ArgumentParser(
        prog="runprism", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_job_parser(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    name, output_dir, file_format, num_rows = (
        options.pop(key) for key in ("job", "save", "save_format", "show")
    )

    result = jobs[name](build_session(), **options)
    if output_dir:
        print(export(result, output_dir, file_format))
    else:
        result.show(num_rows, truncate=60)


if __name__ == "__main__":
    main()
