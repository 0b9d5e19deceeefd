"""Test the command-line interface."""

import inspect
import uuid

import pytest

from tests.support import at, to_multiset, write_table
from tideline import catalog
from tideline.cli import INPUTS, build_parser, main
from tideline.sinks.jdbc import Database
from tideline.sinks.topics import KafkaTopic


def run(spark, command, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([*command.split(), *flags], spark)


@pytest.mark.parametrize(("name", "job"), catalog.jobs().items())
def test_every_job_has_subcommand_accepting_required_paths(name, job):
    parameters = inspect.signature(job).parameters.values()
    required_args = {p.name for p in parameters if p.default is p.empty} - {"spark"} | {
        "output"
    }
    flags = [
        f"{INPUTS[arg][0] if arg in INPUTS else '--' + arg}=/{arg}"
        for arg in required_args
    ]
    args = build_parser().parse_args([name.replace("_", "-"), *flags])
    assert args.job is job
    assert all(getattr(args, arg) == f"/{arg}" for arg in required_args)


def test_count_words_accumulates_across_scheduled_runs(
    spark, tmp_path, output, checkpoint
):
    (tmp_path / "text").mkdir()
    for run_index, text in enumerate(["né, ebb\n", "né\n"]):
        (tmp_path / "text" / f"{run_index}.txt").write_text(text, encoding="utf-8")
        command = r"count-words --input-format text --pattern \p{L}+ --no-gaps"
        paths = {
            "output": output,
            "checkpoint": checkpoint,
            "result": f"{tmp_path}/{run_index}",
        }
        run(spark, command, input=tmp_path / "text", **paths)
    assert to_multiset(spark.read.parquet(paths["result"])) == to_multiset(
        [("ebb", 1), ("né", 2)]
    )


def test_count_event_windows_accepts_custom_schema(spark, tmp_path, output, checkpoint):
    schema = "seen TIMESTAMP_NTZ, site STRING, lane INT"
    write_table(
        tmp_path / "events", schema, [(at(minute), "pier", 1) for minute in (0, 4, 5)]
    )
    run(
        spark,
        "count-event-windows --time-col seen --keys site lane",
        input=tmp_path / "events",
        schema=schema,
        size="5 minutes",
        slide="5 minutes",
        delay="0 seconds",
        output=output,
        checkpoint=checkpoint,
    )
    assert to_multiset(spark.read.parquet(output)) == to_multiset(
        [(at(0), at(5), "pier", 1, 2)]
    )


def test_configures_database_from_url_and_properties_file(
    spark, inbox, tmp_path, output, checkpoint
):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    properties_path = tmp_path / "connection.json"
    properties_path.write_text('{"create": "true"}')
    inbox.send("ebb ebb")
    command = (
        f"upsert-word-counts --database {url} --database-properties {properties_path}"
    )
    run(spark, command, input=inbox.folder, output=output, checkpoint=checkpoint)
    assert to_multiset(
        Database(url).read(spark, "word_count"), "word", "count"
    ) == to_multiset([("ebb", 2)])


def test_batch_job_matches_named_query(spark, awkward_dir, tmp_path):
    run(
        spark,
        "audit-people",
        people=f"{awkward_dir}/people.parquet",
        output=tmp_path / "job",
    )
    run(spark, "query lookup_table_audit", input=awkward_dir, output=tmp_path / "query")
    job_rows, query_rows = (
        to_multiset(spark.read.parquet(str(tmp_path / name)))
        for name in ("job", "query")
    )
    assert job_rows and job_rows == query_rows


@pytest.mark.parametrize(
    ("command", "feeds"),
    [
        ("publish-word-counts", ["input"]),
        ("publish-burst-alerts", ["input"]),
        ("publish-line-counts", ["input"]),
        ("publish-unanswered-alerts", ["left", "right"]),
    ],
)
def test_passes_producer_config_to_kafka_sink(
    spark, inbox, tmp_path, monkeypatch, command, feeds
):
    publish_calls = []
    monkeypatch.delattr(KafkaTopic, "attach")
    monkeypatch.setattr(
        KafkaTopic,
        "publish",
        lambda topic, df: publish_calls.append((topic, df.count())),
    )
    (tmp_path / "producer.json").write_text('{"security.protocol": "SASL_SSL"}')
    inbox.send("tide")
    paths = dict.fromkeys(feeds, inbox.folder) | {"output": tmp_path / "output"}
    if command != "publish-line-counts":
        paths["checkpoint"] = tmp_path / "checkpoint"
    run(
        spark,
        command,
        brokers="broker.example",
        producer=tmp_path / "producer.json",
        **paths,
    )
    assert publish_calls[0][0].options["kafka.security.protocol"] == "SASL_SSL"
