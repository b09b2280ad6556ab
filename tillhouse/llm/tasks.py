"""Helpers for running NumPy code on Arrow batches in Spark tasks and materializing the results."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import slices_by_weight
from tillhouse.sources.paths import SharedPath
from tillhouse.sources.scratch import materialized, create_scratch_folder

Columns = Sequence[np.ndarray | pa.Array | list]
Materializer = Callable[[DataFrame], DataFrame]

# Bytes of text a task processes per batch. The derived arrays use about 20x as much memory.
BATCH_BYTES = 4 << 20
# Fixed per-row overhead, so that empty texts also count toward the batch size.
_ROW_BYTES = 32
_WORKSPACE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # By default Parquet buffers 100 rows before checking their size, and one row can be megabytes.
    "parquet.page.size.row.check.min": "1",
}
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_app_ids: set[str] = set()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that checkpoints a DataFrame to shared storage until the context exits.

    Checkpointed data survives executor loss, so its shuffle files are released immediately.
    Use ``materialize`` instead for data that is needed after the context exits.
    """
    with ExitStack() as stack:
        for name, value in _WORKSPACE_SETTINGS.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
                stack.callback(spark.conf.unset, name)
        yield lambda df: stack.enter_context(materialized(df))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column arrays in ``schema`` order."""
    configure_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` per ``key`` with a function that returns columns in ``schema`` order."""
    configure_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(group: pa.Table) -> pa.Table:
        return pa.table(list(func(group)), schema=arrow_schema)

    return df.groupBy(key).applyInArrow(run, schema)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches with about ``batch_bytes`` of ``text``, without splitting rows."""
    return map_partitions(
        df,
        lambda batches: map(func, rebatch_by_text_size(batches, batch_bytes)),
        schema,
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by the size of ``text``, independently of the input batch boundaries."""

    def enumerate_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        total_bytes = 0
        for batch in batches:
            sizes = _estimate_row_bytes(batch["text"])
            for row_slice in slices_by_weight(sizes, batch_bytes, total_bytes):
                total_bytes += int(sizes[row_slice].sum())
                yield total_bytes // batch_bytes, batch[row_slice]

    for _, chunks in groupby(enumerate_slices(), key=itemgetter(0)):
        yield pa.concat_batches([chunk for _, chunk in chunks])


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on about ``BATCH_BYTES`` of whole texts at a time."""
    configure_executors(spark)

    def run(texts: pa.Array) -> pa.Array:
        row_slices = slices_by_weight(_estimate_row_bytes(texts), BATCH_BYTES)
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in row_slices])

    return F.arrow_udf(run, return_type)


def configure_executors(spark: SparkSession) -> None:
    """Ship this package to executors and cap the Arrow batch size unless already configured.

    Executors hold several off-heap copies of each Arrow batch, which is 64 MB by default.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # A package imported from a zip file was already distributed when the job was submitted.
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    scratch_dir = create_scratch_folder(spark)
    zip_path = f"{scratch_dir}/{Path(scratch_dir).name}.zip"
    SharedPath(spark, zip_path).write_bytes(buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_app_ids.add(sc.applicationId)


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
