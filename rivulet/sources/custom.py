"""A user-defined streaming source, written against Spark's Python data source API.

``TableReplaySource`` replays a stored Parquet table as a stream in the order of an
integral column (for example the ``seq`` of generator output). Its offsets are positions
of that column, so a restarted query resumes after the last committed micro-batch; each
micro-batch's range is cut into partitions of bounded size that executors read in parallel, each in
order. Register it once per session:

    register_replay_source(spark)
    stream = (spark.readStream.format("table_replay")
              .option("path", ".../sensor_deltas.parquet").option("numPartitions", 8).load())
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

_ARROW_TO_DDL = {
    pa.int64(): "bigint", pa.int32(): "int", pa.int16(): "smallint", pa.int8(): "tinyint",
    pa.float64(): "double", pa.float32(): "float", pa.string(): "string",
    pa.large_string(): "string", pa.bool_(): "boolean", pa.binary(): "binary",
    pa.date32(): "date",
}


def _ddl(schema: pa.Schema) -> str:
    parts = []
    for field in schema:
        if pa.types.is_timestamp(field.type):
            parts.append(f"{field.name} timestamp")
        else:
            parts.append(f"{field.name} {_ARROW_TO_DDL[field.type]}")
    return ", ".join(parts)


def register_replay_source(spark) -> None:
    """Register ``TableReplaySource`` with the session under the name ``table_replay``.

    Spark plans a Python streaming source in a separate Python process on the driver, which
    sees neither the driver's import path nor files added for executors. This module is
    therefore pickled by value, so that process receives the source's code itself.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(TableReplaySource)


@dataclass
class RangePartition(InputPartition):
    low: int
    high: int


class TableReplaySource(DataSource):
    """Options: ``path`` (Parquet file or folder), ``orderColumn`` (default ``seq``),
    ``numPartitions`` (the fewest ranges read in parallel per micro-batch, default 4) and ``rowsPerPartition``
    (about the most rows in a range, default 1,000,000), so a range's size doesn't grow with the table."""

    @classmethod
    def name(cls) -> str:
        return "table_replay"

    def schema(self) -> str:
        return _ddl(ds.dataset(self.options["path"], format="parquet").schema)

    def streamReader(self, schema):
        return TableReplayReader(self.options, schema)


class TableReplayReader(DataSourceStreamReader):
    def __init__(self, options, schema):
        self.path = options["path"]
        self.order = options.get("orderColumn", "seq")
        self.num_partitions = max(1, int(options.get("numPartitions", 4)))
        self.most_rows = max(1, int(options.get("rowsPerPartition", 1_000_000)))
        self.columns = [f.name for f in schema.fields]

    def _row_groups(self):
        """Smallest and largest order value and number of rows of each row group, from the Parquet
        footers; of a row group without statistics, that column alone is read."""
        for fragment in ds.dataset(self.path, format="parquet").get_fragments():
            fragment.ensure_complete_metadata()
            for rg in fragment.row_groups:
                stats = (rg.statistics or {}).get(self.order)
                if stats is None or stats.get("min") is None:
                    col = fragment.subset(row_group_ids=[rg.id]).to_table(columns=[self.order]).column(self.order)
                    stats = {"min": pc.min(col).as_py(), "max": pc.max(col).as_py()}
                    if stats["min"] is None:
                        continue
                yield int(stats["min"]), int(stats["max"]), rg.num_rows

    def _bounds(self):
        """Smallest and one past the largest order value."""
        low, high = None, None
        for first, last, _ in self._row_groups():
            low = first if low is None else min(low, first)
            high = last if high is None else max(high, last)
        return (0, 0) if low is None else (low, high + 1)

    def initialOffset(self):
        low, _ = self._bounds()
        return {"position": low}

    def latestOffset(self):
        _, high = self._bounds()
        return {"position": high}

    def partitions(self, start, end):
        """Ranges with about as many rows each, however far apart the positions are.

        A row group's rows count as spread evenly between its smallest and largest position."""
        low, high = int(start["position"]), int(end["position"])
        rows, changes = 0.0, defaultdict(float)  # changes: where the rows per position rise or fall
        for first, last, n in self._row_groups():
            density, first, last = n / (last - first + 1), max(first, low), min(last + 1, high)
            if first < last:
                rows += density * (last - first)
                changes[first] += density
                changes[last] -= density
        if not changes:
            return []
        most = min(math.ceil(rows / self.num_partitions), self.most_rows)
        cuts, at, held, density = [low], low, 0.0, 0.0
        for position in sorted(changes):
            while held + density * (position - at) > most:
                at += max(1, int((most - held) / density))
                cuts.append(at)
                held = 0.0
            held += density * (position - at)
            at = position
            density += changes[position]
        return [RangePartition(*span) for span in zip(cuts, [*cuts[1:], high]) if span[0] < span[1]]

    def read(self, partition):
        dataset = ds.dataset(self.path, format="parquet")
        col = ds.field(self.order)
        table = dataset.to_table(columns=self.columns,
                                 filter=(col >= partition.low) & (col < partition.high))
        table = table.sort_by(self.order)
        yield from table.to_batches()

    def commit(self, end):
        """Nothing to release: positions are the offsets, recorded by the query."""

    def stop(self):
        """Nothing is held open between micro-batches."""
