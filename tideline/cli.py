"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tideline import catalog
from tideline.functions.columns import Keys
from tideline.session import build_session
from tideline.sinks.jdbc import Database
from tideline.sources import schemas
from tideline.sources.streams import read_feed, read_stream
from tideline.sources.tables import static_table
from tideline.streaming.runner import StreamJob

# Map each DataFrame job parameter to its path option and schema.
# STREAM_INPUTS are read as streams in streaming jobs and as static tables in batch jobs.
STREAM_INPUTS = {
    "lines": ("--input", schemas.FEED_SCHEMA),
    "left": ("--left", schemas.FEED_SCHEMA),
    "right": ("--right", schemas.FEED_SCHEMA),
    "events": ("--input", schemas.EVENTS_SCHEMA),
    "purchases": ("--purchases", schemas.EVENTS_SCHEMA),
    "documents": ("--input", schemas.DOCUMENTS_SCHEMA),
    "messages": ("--input", schemas.TOPIC_MESSAGES_SCHEMA),
}
TABLE_INPUTS = {
    "people": ("--people", schemas.PEOPLE_SCHEMA),
    "customers": ("--customers", schemas.CUSTOMERS_SCHEMA),
    "history": ("--history", schemas.FEED_SCHEMA),
    "stored_words": ("--stored-words", schemas.STORED_WORDS_SCHEMA),
}
INPUTS = STREAM_INPUTS | TABLE_INPUTS

# Parameters that can only be passed through the Python API.
PYTHON_ONLY_PARAMS = {"writer"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in ``argv``, which defaults to ``sys.argv[1:]``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tideline").setLevel(logging.INFO)
    args.run(spark or build_session(f"tideline {args.command}"), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tideline", description="Analytics on event and text streams."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    query_parser = subparsers.add_parser(
        "query", help="Run a named query over recorded tables."
    )
    query_parser.add_argument(
        "name", choices=catalog.named_queries(), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument(
        "--input", required=True, help="the folder of the recorded tables"
    )
    query_parser.add_argument(
        "--output", required=True, help="a new folder for the result"
    )
    query_parser.set_defaults(run=_run_query)

    for name, job in catalog.jobs().items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        job_parser.set_defaults(run=_run_job, job=job)
        _add_job_options(job_parser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    type_hints = get_type_hints(job)
    for name, parameter in parameters.items():
        if name in INPUTS:
            flag, schema = INPUTS[name]
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag, dest=name, metavar="PATH", required=required, help=schema
            )
        elif name == "database":
            parser.add_argument("--database", metavar="JDBC_URL")
            parser.add_argument("--database-properties", metavar="JSON_FILE", type=Path)
        elif name == "producer":
            parser.add_argument("--producer", metavar="JSON_FILE", type=Path)
        elif dataclasses.is_dataclass(parameter.default):
            for field, value in vars(parameter.default).items():
                _add_option(parser, field, type(value), value)
        elif name != "spark" and name not in PYTHON_ONLY_PARAMS:
            _add_option(parser, name, type_hints[name], parameter.default)

    if "events" in parameters:
        parser.add_argument(
            "--schema", help="the columns of the events, if they differ"
        )
    if _is_streaming(job):
        parser.add_argument(
            "--live", action="store_true", help="keep running as input arrives"
        )
        parser.add_argument(
            "--every", help="the time between live batches, such as '2 seconds'"
        )
        parser.add_argument(
            "--input-format", default="parquet", help="or text, json, orc"
        )
        parser.add_argument(
            "--batch-bytes", type=int, help="the most input that a batch takes"
        )
        parser.add_argument(
            "--max-file-age", help="forget and ignore older files, such as '7d'"
        )
        parser.add_argument(
            "--result", help="a new folder for a plain copy of the result"
        )
    elif "output" not in parameters:
        parser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: Any, default: Any
) -> None:
    kwargs = {
        bool: {"action": argparse.BooleanOptionalAction},
        int: {"type": int},
        float: {"type": float},
        Keys: {"nargs": "+"},
        Sequence[int]: {"nargs": "+", "type": int},
    }.get(type_hint, {})
    if default is inspect.Parameter.empty:
        kwargs["required"] = True
    else:
        kwargs.update(default=default, help="default: %(default)s")
    parser.add_argument("--" + name.replace("_", "-"), **kwargs)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    catalog.named_queries()[args.name](spark, args.input).write.parquet(args.output)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    parameters = inspect.signature(args.job).parameters.values()
    job_kwargs = {
        p.name: _resolve_argument(spark, args, p)
        for p in parameters
        if p.name not in PYTHON_ONLY_PARAMS
    }
    result = args.job(**job_kwargs)
    if isinstance(result, StreamJob):
        dataclasses.replace(result, every=args.every or result.every).run(args.live)
        if args.result:
            result.result().write.parquet(args.result)
    elif isinstance(result, DataFrame):
        result.write.parquet(args.output)


def _resolve_argument(
    spark: SparkSession, args: argparse.Namespace, parameter: inspect.Parameter
) -> Any:
    if parameter.name == "spark":
        return spark
    if dataclasses.is_dataclass(parameter.default):
        fields = {field: getattr(args, field) for field in vars(parameter.default)}
        return dataclasses.replace(parameter.default, **fields)
    value = getattr(args, parameter.name)
    if value is not None and parameter.name in INPUTS:
        return _open_input(spark, args, parameter.name)
    if value is not None and parameter.name == "database":
        properties_file = args.database_properties
        return Database(
            value, json.loads(properties_file.read_text()) if properties_file else {}
        )
    if value is not None and parameter.name == "producer":
        return json.loads(value.read_text())
    return value


def _open_input(spark: SparkSession, args: argparse.Namespace, name: str) -> DataFrame:
    path, (_, schema) = getattr(args, name), INPUTS[name]
    if schema == schemas.EVENTS_SCHEMA:
        schema = args.schema or schema
    if name in TABLE_INPUTS or not _is_streaming(args.job):
        return static_table(spark, path, schema)
    options = {"maxBytesPerTrigger": args.batch_bytes, "maxFileAge": args.max_file_age}
    options = {option: str(value) for option, value in options.items() if value}
    if schema == schemas.FEED_SCHEMA:
        return read_feed(spark, path, args.input_format, **options)
    return read_stream(spark, path, schema, args.input_format, **options)


def _is_streaming(job: Callable) -> bool:
    return get_type_hints(job)["return"] is StreamJob
