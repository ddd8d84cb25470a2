"""Copying tables in ranges of an integer key.

The ranges are computed with whole numbers, so they are exact for any 64-bit
keys.  They serve as predicates for a database connection, and as the input
partitions of :class:`SortedTables`, a data source over sorted files that is
read the way a database with an index on the key is.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..session import local_path


@dataclass(frozen=True)
class KeyRange:
    """Keys from ``low`` to ``high``; no bounds mean all rows.  Rows without a
    key belong to range 1."""

    number: int
    low: int | None = None
    high: int | None = None

    def predicate(self, key: str) -> str:
        """The range as an SQL condition."""
        if self.low is None:
            return "1 = 1"
        inside = f"{key} BETWEEN {self.low} AND {self.high}"
        return f"({inside} OR {key} IS NULL)" if self.number == 1 else inside


def key_ranges(low: int | None, high: int | None, ranges: int) -> list[KeyRange]:
    """At most ``ranges`` ranges of equal width between the smallest and the
    largest key; one range if there is no key."""
    if low is None or high is None or ranges < 2:
        return [KeyRange(1)]
    width = -(-(high - low + 1) // ranges)
    starts = range(low, high + 1, width)
    return [KeyRange(k, start, min(start + width - 1, high)) for k, start in enumerate(starts, 1)]


@dataclass
class _TableRange(InputPartition):
    schema: str
    table: str
    number: int
    low: int | None
    high: int | None


class SortedTables(DataSource):
    """Tables whose rows lie together in Parquet files, sorted by
    ``table_schema``, ``table_name`` and a key column.

    Options: ``path``, the ``key`` column, the ``columns`` of the files as DDL,
    and ``ranges``, a JSON list of [schema, table, number, low, high].  Every
    range is an input partition and reads only the row groups that can hold it;
    ``range_no`` is added to its rows."""

    @classmethod
    def name(cls) -> str:
        return "sorted_tables"

    def schema(self) -> str:
        return self.options["columns"] + ", range_no int"

    def reader(self, schema) -> DataSourceReader:
        return _SortedTablesReader(self.options)


class _SortedTablesReader(DataSourceReader):
    def __init__(self, options):
        self._path, self._key = local_path(options["path"]), options["key"]
        self._ranges = json.loads(options["ranges"])

    def partitions(self) -> list[InputPartition]:
        return [_TableRange(*r) for r in self._ranges]

    def read(self, partition: _TableRange) -> Iterator[pa.RecordBatch]:
        if partition is None:  # no ranges at all
            return
        key = ds.field(self._key)
        wanted = (ds.field("table_schema") == partition.schema) & (ds.field("table_name") == partition.table)
        if partition.low is not None:
            inside = (key >= partition.low) & (key <= partition.high)
            wanted &= inside | key.is_null() if partition.number == 1 else inside
        for batch in ds.dataset(self._path, format="parquet").to_batches(filter=wanted):
            if batch.num_rows:
                number = pa.array([partition.number] * batch.num_rows, pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, number], [*batch.schema.names, "range_no"])
