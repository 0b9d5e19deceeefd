"""Jobs that enrich streams from lookup tables and keep those tables up to date.

``people`` may contain duplicate names. A record is then joined or counted once per matching row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, struct

from tideline.functions.windows import ALLOWED_DELAY, Windows
from tideline.jobs.feeds import (
    parse_person_records,
    right_records,
    watermarked_records,
    enrich_with_ages,
)
from tideline.operators.counts import count_by, window_aggregate
from tideline.operators.lookups import audit_lookup, enrich
from tideline.operators.skew import find_hot_keys
from tideline.sinks.base import BatchSink, PerBatch
from tideline.sinks.batch_log import BatchLog
from tideline.sinks.files import FileSink
from tideline.sinks.history_table import HistoryTable
from tideline.sinks.keyed_table import KeyedTable
from tideline.sinks.lookup_table import LookupTable
from tideline.storage import cached
from tideline.streaming.runner import StreamJob

ENRICHED_RECORDS_SCHEMA = "line_id BIGINT, name STRING, sex STRING, age INT"
AGE_COUNTS_SCHEMA = "age INT, count BIGINT"
AGE_COUNT_CHANGES_SCHEMA = "delivery INT, age INT, previous_count BIGINT, count BIGINT"


def audit_people(people: DataFrame) -> DataFrame:
    """Return the names in the lookup table that would cause join fan-out or a null age."""
    issues = audit_lookup(people, "name", "age")
    return issues.toDF("name", "row_count", "distinct_ages", "null_ages")


def log_records_with_ages(
    lines: DataFrame,
    people: DataFrame,
    output: str,
    checkpoint: str,
    how: str = "inner",
) -> StreamJob:
    """Enrich name,sex records with ages and log them. A left join keeps unmatched names."""
    records = parse_person_records(lines).select("line_id", "name", "sex")
    enriched, balancer = enrich_with_ages(records, people, how, checkpoint)
    return StreamJob(
        enriched, BatchLog.of(enriched, output), checkpoint, "update", balancer=balancer
    )


def count_by_sex_and_age(
    lines: DataFrame, people: DataFrame, output: str, checkpoint: str
) -> StreamJob:
    """Maintain running counts by sex and lookup age. Unmatched names count under a null age."""
    lookup_counts = _count_by_name_and_age(people)

    def aggregate_batch(records: DataFrame) -> DataFrame:
        joined = count_by(records, "name", "sex").join(lookup_counts, "name", "left")
        total = F.sum(col("count") * coalesce("listings", lit(1)))
        return joined.groupBy("sex", "age").agg(total.alias("count"))

    records = parse_person_records(lines).select("name", "sex")
    totals = KeyedTable.of(
        aggregate_batch(records), output, ["sex", "age"], merge=F.sum
    )
    return StreamJob(records, PerBatch(aggregate_batch, totals), checkpoint)


def count_age_windows(
    lines: DataFrame,
    people: DataFrame,
    output: str,
    checkpoint: str,
    windows: Windows = Windows(),
    delay: str = ALLOWED_DELAY,
) -> StreamJob:
    """Count records per lookup age in sliding windows, and append each closed window to files."""

    def count_windows(joined: DataFrame) -> DataFrame:
        total = F.sum(coalesce("listings", lit(1))).alias("count")
        return window_aggregate(joined, "timestamp", "age", windows, total)

    records = watermarked_records(lines, delay).select("line_id", "timestamp", "name")
    counts, balancer = enrich_with_ages(
        records, _count_by_name_and_age(people), "left", checkpoint, then=count_windows
    )
    return StreamJob(counts, FileSink.of(counts, output), checkpoint, balancer=balancer)


def count_unknown_names(
    lines: DataFrame, people: DataFrame, output: str, checkpoint: str
) -> StreamJob:
    """Track the count and first arrival time of each name missing from the lookup table."""

    def aggregate_unmatched(records: DataFrame) -> DataFrame:
        name_stats = records.groupBy("name").agg(
            count("*").alias("count"), F.min("received_at").alias("first_received")
        )
        return name_stats.join(people, "name", "left_anti")

    records = parse_person_records(lines).select("name", "received_at")
    merge_funcs = {"count": F.sum, "first_received": F.min}
    unmatched_table = KeyedTable.of(
        aggregate_unmatched(records), output, "name", merge_funcs
    )
    return StreamJob(
        records, PerBatch(aggregate_unmatched, unmatched_table), checkpoint
    )


def count_events_by_segment(
    events: DataFrame, customers: DataFrame, output: str, checkpoint: str
) -> StreamJob:
    """Maintain running event counts by event type and the user's market segment."""
    segments = customers.select(
        col("c_custkey").alias("user_id"), col("c_mktsegment").alias("segment")
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        joined = count_by(batch, "user_id", "event_type").join(
            segments, "user_id", "left"
        )
        return joined.groupBy("segment", "event_type").agg(
            F.sum("count").alias("count")
        )

    events = events.select("user_id", "event_type")
    totals = KeyedTable.of(
        aggregate_batch(events), output, ["segment", "event_type"], merge=F.sum
    )
    return StreamJob(events, PerBatch(aggregate_batch, totals), checkpoint)


def update_ages(
    lines: DataFrame, people: DataFrame, output: str, checkpoint: str
) -> StreamJob:
    """Maintain a copy of the lookup table, replacing a name's rows with its latest age update.

    Timestamp ties are broken by the highest line id, or by the highest age if there are no ids.
    """
    updates = _parse_age_updates(lines)
    return StreamJob(updates, _age_lookup_table(people, updates, output), checkpoint)


def track_age_history(lines: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Maintain each name's age history with validity intervals (SCD Type 2).

    Late data is never dropped, so an update can split, shift, replace or merge earlier versions.
    """
    updates = _parse_age_updates(lines)
    history = HistoryTable(updates, output, "name", "as_of", "age", tie_break="line_id")
    return StreamJob(updates, history, checkpoint)


def count_current_ages(lines: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Count names by their latest age, and log the count changes from each batch.

    A newer update decrements the count of the name's previous age. Counts are written to
    ``<output>/counts``, which omits zero counts, and the change log to ``<output>/changes``.
    """
    updates = right_records(lines).select(
        "delivery", "name", "timestamp2", "line_id", "age"
    )
    return StreamJob(updates, _CurrentAgeCountsSink(updates, output), checkpoint)


def enrich_from_updated_ages(
    lines: DataFrame, right: DataFrame, people: DataFrame, output: str, checkpoint: str
) -> StreamJob:
    """Add ages to name,sex records from a lookup table that a second feed updates between batches.

    ``<output>/enriched`` holds the append-only results and ``<output>/ages`` the lookup table.
    """
    records = parse_person_records(lines).select("line_id", "name", "sex")
    updates = _parse_age_updates(right)
    combined = records.withColumn("is_report", lit(False)).unionByName(
        updates.withColumn("is_report", lit(True)), allowMissingColumns=True
    )
    ages = _age_lookup_table(people, updates, f"{output}/ages")
    enriched = BatchLog(
        lines.sparkSession, f"{output}/enriched", ENRICHED_RECORDS_SCHEMA
    )
    return StreamJob(combined, _EnrichAndUpdateSink(ages, enriched), checkpoint)


class _EnrichAndUpdateSink(BatchSink):
    def __init__(self, ages: LookupTable, enriched: BatchLog):
        self.ages = ages
        self.enriched = enriched

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            records = batch.where(~col("is_report")).select("line_id", "name", "sex")
            ages = self.ages.read(batch_id, only=records.select("name")).select(
                "name", "age"
            )
            with cached(ages):
                joined = enrich(
                    records,
                    ages,
                    "name",
                    "left",
                    lambda: find_hot_keys(records, "name"),
                )
                self.enriched.write(
                    joined.select(*self.enriched.schema.names), batch_id
                )
            self.ages.write(batch.where("is_report"), batch_id)

    def read(self) -> DataFrame:
        return self.enriched.read()


class _CurrentAgeCountsSink(BatchSink):
    def __init__(self, updates: DataFrame, path: str):
        spark = updates.sparkSession
        self.newest = KeyedTable.of(
            self._newest(updates), f"{path}/newest", "name", merge=F.max
        )
        has_names = col("count") > 0
        self.counts = KeyedTable(
            spark, f"{path}/counts", AGE_COUNTS_SCHEMA, "age", keep=has_names
        )
        self.changes = BatchLog(spark, f"{path}/changes", AGE_COUNT_CHANGES_SCHEMA)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch), cached(self._newest(batch)) as incoming:
            delivery = lit(batch.agg(F.max("delivery")).first()[0]).cast("int")
            deltas = self._shifts(
                incoming, self.newest.read(batch_id, only=incoming.select("name"))
            )
            previous_count = coalesce("count", lit(0))
            changes = deltas.join(self.counts.read(batch_id), "age", "left")
            changes = changes.select(
                delivery, "age", previous_count, previous_count + col("shift")
            )
            self.changes.write(changes.toDF(*self.changes.schema.names), batch_id)
            self.newest.write(incoming, batch_id)
        self.counts.write(self.changes.read([batch_id]), batch_id)

    def read(self) -> DataFrame:
        return self.changes.read()

    @staticmethod
    def _newest(updates: DataFrame) -> DataFrame:
        latest_update = F.max(struct("timestamp2", "line_id", "age")).alias("report")
        return updates.groupBy("name").agg(latest_update)

    @staticmethod
    def _shifts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
        """Return ``(age, shift)``: the net count change per age from applying newer updates."""
        joined = incoming.join(stored.toDF("name", "old"), "name", "left")
        delta_cols = stack(lit(2), "report.age", lit(1), "old.age", lit(-1)).alias(
            "age", "step"
        )
        deltas = joined.where("old IS NULL OR report > old").select(delta_cols).dropna()
        return (
            deltas.groupBy("age").agg(F.sum("step").alias("shift")).where("shift != 0")
        )


def _count_by_name_and_age(people: DataFrame) -> DataFrame:
    """Count lookup rows per name and age so that duplicates do not fan out in a join."""
    return people.groupBy("name", "age").agg(count("*").alias("listings"))


def _parse_age_updates(lines: DataFrame) -> DataFrame:
    return right_records(lines).select(
        "name", "age", col("timestamp2").alias("as_of"), "line_id"
    )


def _age_lookup_table(people: DataFrame, updates: DataFrame, path: str) -> LookupTable:
    return LookupTable(
        people, updates, path, key="name", newest_by=["as_of", "line_id"]
    )
