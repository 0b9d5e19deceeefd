"""Save and load fitted models and vector indexes for consistent scoring and search across jobs.

A model is stored as one JSON file and an index as a directory, on any file system Spark supports.
Existing paths are never overwritten, and loading does not execute code from the files.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession

from tideline.llm.crf import ChainModel
from tideline.llm.permutation_index import PermutationIndex
from tideline.llm.rule_ensemble import Condition, RuleEnsemble
from tideline.storage import Location


def save_chain_model(spark: SparkSession, model: ChainModel, path: str) -> None:
    """Save a linear-chain CRF, such as the secret tagger or the line labeller."""
    payload = {
        "weights": model.weights.tolist(),
        "transitions": model.transitions.tolist(),
    }
    _require_unused_location(spark, path).write_json(payload)


def load_chain_model(spark: SparkSession, path: str) -> ChainModel:
    payload = Location(spark, path).read_json()
    return ChainModel(
        np.array(payload["weights"], np.float32), np.array(payload["transitions"])
    )


def save_rule_ensemble(spark: SparkSession, model: RuleEnsemble, path: str) -> None:
    """Save a quality model as human-readable, editable rules."""
    rules = [
        {"weight": weight, "conditions": [condition._asdict() for condition in rule]}
        for rule, weight in model.weights.items()
    ]
    _require_unused_location(spark, path).write_json(
        {"intercept": model.intercept, "rules": rules}
    )


def load_rule_ensemble(spark: SparkSession, path: str) -> RuleEnsemble:
    payload = Location(spark, path).read_json()
    weights = {
        tuple(Condition(**condition) for condition in rule["conditions"]): rule[
            "weight"
        ]
        for rule in payload["rules"]
    }
    return RuleEnsemble(payload["intercept"], weights)


def save_index(spark: SparkSession, index: PermutationIndex, path: str) -> None:
    """Save a vector index. The pivots are written last, so a partial write cannot be loaded."""
    index_dir = _require_unused_location(spark, path)
    index.shards.write.parquet(f"{path}/shards")
    payload = {"pivots": index.pivots.ravel().tolist(), "shape": index.pivots.shape}
    (index_dir / "pivots.json").write_json(
        payload | {"depth": index.depth, "shards": index.n_shards}
    )


def load_index(spark: SparkSession, path: str) -> PermutationIndex:
    payload = Location(spark, f"{path}/pivots.json").read_json()
    pivots = np.reshape(payload["pivots"], payload["shape"])
    shards = spark.read.parquet(f"{path}/shards")
    return PermutationIndex(pivots, payload["depth"], shards, payload["shards"])


def _require_unused_location(spark: SparkSession, path: str) -> Location:
    location = Location(spark, path)
    if location.exists():
        raise FileExistsError(path)
    return location
