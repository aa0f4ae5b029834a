"""The command line: list the queries, or run one on a data folder."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame

from holdfast.plans import (
    evaluation,
    monitoring,
    preparation,
    profiling,
    retention,
    scoring,
    streams,
    tracking,
    training,
)
from holdfast.session import build_session
from holdfast.sources.formats import write_files

Query = Callable[..., DataFrame]

_TOPICS = (
    profiling,
    preparation,
    training,
    tracking,
    evaluation,
    scoring,
    retention,
    monitoring,
    streams,
)


def available_queries() -> dict[str, Query]:
    """Return the public ``holdfast.plans`` functions that return a DataFrame, keyed by name."""
    return {
        name: member
        for module in _TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(member).return_annotation is DataFrame
    }


def parse_query_arguments(
    query: Query, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into a query's keyword arguments or model setting overrides."""
    parameters = dict(list(inspect.signature(query).parameters.items())[2:])
    settings_param = parameters.pop("settings", None)
    hyperparameters = (
        [field.name for field in fields(settings_param.default)]
        if settings_param
        else []
    )
    kwargs, overrides = {}, {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name in parameters:
            kwargs[name] = _parse_value(raw_value, like=parameters[name].default)
        elif name in hyperparameters:
            overrides[name] = ast.literal_eval(raw_value)
        else:
            valid_options = ", ".join([*parameters, *hyperparameters]) or "none"
            raise ValueError(
                f"{query.__name__} has no option {name!r}; its options are: {valid_options}"
            )
    if overrides:
        kwargs["settings"] = replace(settings_param.default, **overrides)
    return kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    queries = available_queries()
    if args.action == "list":
        for name, query in queries.items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    if args.query not in queries:
        parser.error(
            f"there is no query {args.query!r}; 'holdfast list' shows them all"
        )
    try:
        query_kwargs = parse_query_arguments(queries[args.query], args.options)
    except (SyntaxError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    result_df = queries[args.query](build_session(), args.data_dir, **query_kwargs)
    if args.save:
        write_files(result_df, args.save, args.format)
    else:
        result_df.show(args.rows, truncate=60)


def _parse_value(text: str, like: object) -> object:
    if isinstance(like, date):
        return type(like).fromisoformat(text)
    return text if like is None or isinstance(like, str) else ast.literal_eval(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="holdfast", description=__doc__)
    subparsers = parser.add_subparsers(dest="action", required=True)
    subparsers.add_parser("list", help="show every query and what it answers")
    run_parser = subparsers.add_parser("run", help="run one query")
    run_parser.add_argument("query")
    run_parser.add_argument("data_dir", help="the folder that holds the tables")
    run_parser.add_argument(
        "options", nargs="*", metavar="name=value", help="such as output_dir=PATH"
    )
    run_parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new folder"
    )
    run_parser.add_argument(
        "--format", default="parquet", choices=("parquet", "json", "csv")
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show if not saving"
    )
    return parser
