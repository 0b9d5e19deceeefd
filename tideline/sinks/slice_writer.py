"""A row writer with exactly-once semantics."""

from __future__ import annotations

import sys
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ParquetPartitionWriter:
    """Writes each partition to one Parquet file in ``output_dir``, skipping those already written.

    Each file is written under a hidden temporary name and renamed on success, so readers never see
    output from a failed attempt. ``output_dir`` is an absolute path or a URI that Arrow can open.
    """

    def __init__(
        self, output_dir: str, schema: StructType, rows_per_group: int = 100_000
    ):
        self.folder = output_dir
        self.schema = schema
        self.rows_per_group = rows_per_group
        self._file: pq.ParquetWriter | None = None

    def open(self, partition_id: int, batch_id: int) -> bool:
        self._files, output_dir = fs.FileSystem.from_uri(self.folder)
        self._finished = f"{output_dir}/batch-{batch_id}-slice-{partition_id}.parquet"
        if self._files.get_file_info(self._finished).is_file:
            return False
        self._files.create_dir(output_dir)
        self._unfinished = f"{output_dir}/_{uuid.uuid4().hex}"
        self._file = pq.ParquetWriter(
            self._unfinished, to_arrow_schema(self.schema), self._files
        )
        self._rows: list[tuple] = []
        return True

    def process(self, row: Row) -> None:
        self._rows.append(self.schema.toInternal(row))
        if len(self._rows) == self.rows_per_group:
            self._flush()

    def close(self, error: Exception | None) -> None:
        if self._file is None:
            return
        try:
            if error is None:
                self._flush()
        finally:
            self._file.close()
            self._file = None
        if error is None:
            self._files.move(self._unfinished, self._finished)
        else:
            self._files.delete_file(self._unfinished)

    def _flush(self) -> None:
        if self._rows:
            self._file.write_table(
                pa.table(list(zip(*self._rows)), schema=self._file.schema)
            )
            self._rows = []
