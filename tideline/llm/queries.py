"""Named queries that each apply one operator to a full table and summarise every row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from tideline.llm import bpe
from tideline.llm.chat import ChatFormat
from tideline.llm.frames import arrow_schema
from tideline.llm.labels import is_held_out
from tideline.llm.mixing import SourceMixer, cyclic_weights
from tideline.llm.near_duplicates import NearDuplicateDetector
from tideline.llm.permutation_index import PermutationIndex
from tideline.llm.quality_classifier import fit_quality_model, score_quality
from tideline.llm.quality_rules import QualityRules, fit_line_model
from tideline.llm.secret_scan import RULES, fit_secret_tagger, scan_secrets
from tideline.llm.substring_dedup import remove_repeated_passages
from tideline.llm.suffix_dedup import remove_repeated_bytes
from tideline.llm.vocabulary import Vocabulary

_CHAT_SUMMARY_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end`` and summarise the regex matches."""
    docs = _texts(spark, data_dir)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return scan_secrets(docs, fit_secret_tagger(docs), whole_matches=True).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in RULES),
        sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights cycling 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mix_plan = SourceMixer(cyclic_weights(docs)).plan(docs)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load()
    return bpe.decode(
        bpe.encode(_texts(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _ids_sha256("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _ids_sha256(ids_col: str) -> Column:
    @arrow_udf("string")
    def digest(id_lists: pa.Array) -> pa.Array:
        packed = (row.values.to_numpy().astype("<u4") for row in id_lists)
        return pa.array(
            [hashlib.sha256(row).hexdigest() for row in packed], pa.string()
        )

    return digest(ids_col)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its cluster of exact and near duplicates."""
    return (
        NearDuplicateDetector()
        .classes(_texts(spark, data_dir))
        .select("doc_id", "class_id")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document removal statistics."""
    return remove_repeated_bytes(_texts(spark, data_dir), length=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the recovered turns and loss text."""
    chat_format = ChatFormat(Vocabulary.load())
    parts = chat_format.read_back(chat_format.format(turns)).withColumn(
        "size", length("formatted")
    )
    parts = parts.select(
        col("conv_id").cast("long"), "part", "turns", "loss_text", "size"
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    schema = arrow_schema(_CHAT_SUMMARY_SCHEMA)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        summaries = (
            _digest_parts(*group) for group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(summaries, 1000)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return sorted_parts.mapInArrow(summarise, _CHAT_SUMMARY_SCHEMA)


def _digest_parts(conv_id: int | None, parts: Iterator[dict]) -> dict:
    """Summarise a conversation, streaming its parts in order because hashing is sequential."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns_hash.update(
            "".join(f"{t['role']}\n{t['text']}\n" for t in part["turns"]).encode()
        )
        loss_hash.update(part["loss_text"].encode())
        totals["n_turns"] += len(part["turns"])
        totals["loss_chars"] += len(part["loss_text"])
        totals["formatted_chars"] += part["size"]
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained with 20% of the labels held out."""
    docs = _texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = fit_quality_model(docs, labels.where(~is_held_out()))
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one with ``vec_id % 20 = 0``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.where("vec_id % 20 = 0"), k=20
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, content ratio and whether it passes the quality rules."""
    docs = _texts(spark, data_dir)
    rules = QualityRules(fit_line_model(docs, read_table(spark, data_dir, "labels")))
    return rules.judge(docs).drop("text", "line_is_content")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents and return per-document statistics."""
    return remove_repeated_passages(_texts(spark, data_dir), window=13).select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )
