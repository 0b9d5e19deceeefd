"""From raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its
result is materialized as Parquet in ``spark.checkpoint.dir`` and read back for the next stage.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py /corpus /tokens
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tideline.llm import bpe
from tideline.llm.frames import Workspace, store
from tideline.llm.mixing import SourceMixer, cyclic_weights
from tideline.llm.near_duplicates import NearDuplicateDetector
from tideline.llm.quality_rules import QualityRules, fit_line_model
from tideline.llm.queries import read_table
from tideline.llm.secret_scan import fit_secret_tagger, redact_secrets
from tideline.llm.vocabulary import Vocabulary
from tideline.session import build_session


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules, using a line model fitted on the ``labels`` table."""
    return QualityRules(
        fit_line_model(docs, read_table(spark, sf_dir, "labels"))
    ).filter(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return NearDuplicateDetector().keep_one(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace detected secrets with a placeholder and recompute ``n_chars``."""
    redacted_df = redact_secrets(docs, fit_secret_tagger(docs))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that per-source word counts follow the cyclic weights 1, 2, 3."""
    return SourceMixer(cyclic_weights(docs)).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing its text with ``token_ids`` and ``n_tokens``."""
    encoded_df = bpe.encode(docs, Vocabulary.load())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact),
    ("source_mix", mix_sources),
    ("bpe_encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Only the final stage's files are retained."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with Workspace(spark) as workspace:
        for stage in intermediate_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
