"""Test data builders and a fault-injecting store."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import create_literal_df
from tillhouse.sources.inputs import INPUT_SCHEMAS
from tillhouse.sources.store import Store

JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2018, month, 1) for month in (1, 2, 3, 4))

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def with_load_metadata(*records: dict, loaded_at: datetime = JANUARY) -> list[dict]:
    """Add load metadata for a single source file. Later records are newer unless they override it."""
    metadata = {
        "ingestion_timestamp": loaded_at,
        "source_file": "a.csv",
        "file_timestamp": loaded_at,
    }
    return [
        {**metadata, "source_row": row_number, **record}
        for row_number, record in enumerate(records, start=1)
    ]


def arrow_table(name: str, records: Sequence[dict]) -> pa.Table:
    columns = (column.split() for column in INPUT_SCHEMAS[name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(records, schema)


def input_table(spark: SparkSession, name: str, records: Sequence[dict]) -> DataFrame:
    rows = [list(record.values()) for record in arrow_table(name, records).to_pylist()]
    return create_literal_df(spark, rows, INPUT_SCHEMAS[name])


def raw_table(
    spark: SparkSession, feed: str, *records: dict, loaded_at: datetime = JANUARY
) -> DataFrame:
    """Build the raw table for a feed. Missing fields default to null."""
    return input_table(
        spark, f"raw_{feed}", with_load_metadata(*records, loaded_at=loaded_at)
    )


def file_lines(
    files: Mapping[str, Sequence[str | None]], file_timestamp=JANUARY
) -> list[dict]:
    return [
        dict(
            source_file=path,
            line_number=10 * index,
            line_text=text,
            file_timestamp=file_timestamp,
        )
        for path, lines in files.items()
        for index, text in enumerate(lines)
    ]


def landing_table(
    spark: SparkSession, files: Mapping[str, Sequence], file_timestamp=JANUARY
) -> DataFrame:
    return input_table(spark, "landing_lines", file_lines(files, file_timestamp))


def write_files(base_dir: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        path = base_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(base_dir)


def write_inputs(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Tables not in ``tables`` are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class Stopped(Exception):
    """Raised to simulate the application being killed."""


class FailingStore(Store):
    """Shares the tables of ``store``, but fails writes to ``table`` once ``after_writes`` have run."""

    def __init__(self, store: Store, table: str, after_writes: int = 0):
        super().__init__(store.spark, store.root)
        self._table = table
        self._writes_left = after_writes

    def _write(self, name, *args, **kwargs):
        if name == self._table:
            if not self._writes_left:
                raise Stopped(name)
            self._writes_left -= 1
        return super()._write(name, *args, **kwargs)
