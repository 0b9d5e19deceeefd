"""Block storage for a corpus, so that results can be joined back without shuffling the texts.

A block is one row holding a few megabytes of whole documents. The table is bucketed by block, so
joining results back to it shuffles only the results. A document is identified by its block and
its row index within the block, which works even if its id is null or duplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructField, StructType

from tideline.functions.columns import column
from tideline.llm import arrays
from tideline.llm.frames import (
    Columns,
    arrow_schema,
    limit_arrow_batch_size,
    coalesce_batches,
)
from tideline.sources.tables import to_struct_type
from tideline.storage import materialize_bucketed

BLOCK_BYTES = 7 << 20
SPANS_SCHEMA = "array<struct<start: long, end: long>>"

# Takes a block's stored values and the rows joined to it, and returns batches of result rows.
BlockVisitor = Callable[[dict, pa.Table], Iterable[Columns]]


def serialize_table(table: pa.Table) -> bytes:
    """Serialize an Arrow table to a zstd-compressed IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    options.use_threads = False
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        data, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _serialize_inputs(inputs: pa.Table) -> dict:
    return {"inputs": serialize_table(inputs), "size": inputs.nbytes}


@dataclass(frozen=True)
class Blocks:
    """A materialized table of blocks and the schema of the documents' passthrough columns."""

    table: DataFrame
    carried: StructType

    @classmethod
    def store(
        cls,
        docs: DataFrame,
        inputs: Mapping[str, Column],
        dropped: Iterable[str],
        encode_block: Callable[[pa.Table], dict] = _serialize_inputs,
        schema: str = "inputs binary, size long",
    ) -> Blocks:
        """Store each block's inputs via ``encode_block``, plus all columns except ``dropped``."""
        limit_arrow_batch_size(docs.sparkSession)
        passthrough_schema = docs.drop(*dropped).schema
        input_cols = list(inputs)
        max_bytes = BLOCK_BYTES
        schema = f"{schema}, carried binary"
        pa_schema = arrow_schema(schema)

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in coalesce_batches(batches, max_bytes):
                block = encode_block(rows.select(input_cols)) | {
                    "carried": serialize_table(rows.drop_columns(input_cols))
                }
                yield pa.RecordBatch.from_pylist([block], pa_schema)

        projected_df = docs.select(
            *(value.alias(name) for name, value in inputs.items()),
            *(
                column(name).alias(f"carried_{n}")
                for n, name in enumerate(passthrough_schema.names)
            ),
        )
        blocks_df = projected_df.mapInArrow(to_blocks, schema)
        keyed_df = blocks_df.withColumn("block", monotonically_increasing_id())
        return cls(
            materialize_bucketed(keyed_df, ["block"], compression="none"),
            passthrough_schema,
        )

    def total_size(self) -> int:
        return self.table.agg(F.sum("size")).first()[0] or 0

    def map(
        self, name: str, func: Callable[[bytes], Columns], schema: str
    ) -> DataFrame:
        """Apply ``func`` to column ``name`` of each block, tagging output rows with ``block``."""
        pa_schema = arrow_schema(schema)

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, value in zip(batch["block"], batch[name]):
                    rows = pa.record_batch(func(value.as_py()), schema=pa_schema)
                    yield rows.append_column("block", pa.repeat(block_id, len(rows)))

        return self.table.select("block", name).mapInArrow(
            map_blocks, f"{schema}, block long"
        )

    def visit(self, df: DataFrame, visitor: BlockVisitor, schema: str) -> DataFrame:
        """Cogroup ``df`` with the blocks and apply ``visitor``, tagging output with ``block``."""
        pa_schema = arrow_schema(schema)

        def process_block(stored: pa.Table, received: pa.Table) -> pa.Table:
            rows = _visit_block(stored, received, visitor, pa_schema)
            return rows.append_column("block", pa.repeat(stored["block"][0], len(rows)))

        cogrouped = (
            self.table.drop("carried").groupBy("block").cogroup(df.groupBy("block"))
        )
        return cogrouped.applyInArrow(process_block, f"{schema}, block long")

    def restore(self, df: DataFrame, visitor: BlockVisitor, schema: str) -> DataFrame:
        """Rebuild one row per document: its passthrough columns, then the ``visitor`` output."""
        pa_schema = arrow_schema(schema)
        result_schema = to_struct_type(schema)
        passthrough_fields = [
            StructField(f"carried_{n}", field.dataType)
            for n, field in enumerate(self.carried)
        ]
        output_schema = StructType([*passthrough_fields, *result_schema])
        output_pa_schema = arrow_schema(output_schema)

        def restore_block(stored: pa.Table, received: pa.Table) -> pa.Table:
            passthrough = deserialize_table(stored["carried"][0].as_py())
            rows = _visit_block(stored, received, visitor, pa_schema)
            return pa.Table.from_arrays(
                passthrough.columns + rows.columns, schema=output_pa_schema
            )

        cogrouped = self.table.groupBy("block").cogroup(df.groupBy("block"))
        return cogrouped.applyInArrow(restore_block, output_schema).toDF(
            *self.carried.names, *result_schema.names
        )


class Spans:
    """The merged ``(row, start, end)`` spans for ``count`` consecutive rows of a block."""

    def __init__(self, received: pa.Table, first_row: int, count: int):
        row, start, end = (
            received[name].to_numpy() for name in ("row", "start", "end")
        )
        in_range = (row >= first_row) & (row < first_row + count)
        # Pack the row index into the upper bits so spans from different documents never merge.
        base = (row[in_range].astype(np.int64) - first_row) << 32
        starts, ends = arrays.merge_spans(base + start[in_range], base + end[in_range])
        self.rows = starts >> 32
        self.starts = starts & 0xFFFFFFFF
        self.ends = ends & 0xFFFFFFFF
        self.bounds = np.searchsorted(self.rows, np.arange(count + 1))

    def mask(self, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the covered positions in a ragged array with one segment per row."""
        base = bounds[self.rows]
        return arrays.spans_to_mask(base + self.starts, base + self.ends, bounds[-1])

    def lengths(self) -> np.ndarray:
        """Return the total span length for each row."""
        return arrays.segment_sums(self.ends - self.starts, self.bounds)

    def to_arrow(self) -> pa.Array:
        spans = pa.StructArray.from_arrays([self.starts, self.ends], ["start", "end"])
        return arrays.to_lists(spans, self.bounds)


def _visit_block(
    stored: pa.Table, received: pa.Table, visitor: BlockVisitor, schema: pa.Schema
) -> pa.Table:
    (block,) = stored.to_pylist()
    batches = [
        pa.record_batch(columns, schema=schema) for columns in visitor(block, received)
    ]
    return pa.Table.from_batches(batches, schema)
