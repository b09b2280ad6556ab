"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.paths import SharedPath

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Spark's default codec (Snappy) only compresses repeated sequences, so ids, keys and checksums
# stay at full size.
HIGH_COMPRESSION_CODEC = "zstd"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _get_scratch_root(spark).make_temporary_child(_generate_unique_name())


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Compute ``rows`` once for reuse by multiple downstream steps.

    The result is written as Parquet to shared storage. This truncates the lineage, survives
    executor loss, enables column pruning and gives the optimizer accurate size statistics.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession), codec)


def materialize_in_buckets(
    dfs: Sequence[DataFrame], key: str, num_buckets: int
) -> DataFrame:
    """Materialize ``dfs`` sequentially into one table, bucketed by ``key`` for shuffle-free joins.

    Spark only supports bucketed writes through the catalog, so the table is registered temporarily.
    """
    spark = dfs[0].sparkSession
    table_name = _generate_unique_name().replace("-", "_")
    path = f"{create_scratch_folder(spark)}/rows"
    try:
        for df in dfs:
            df.write.bucketBy(num_buckets, key).saveAsTable(
                table_name, "parquet", "append", path=path
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def materialized(rows: DataFrame, codec: str | None = None) -> Iterator[DataFrame]:
    """Materialize ``rows`` for one ``with`` block, so micro-batches do not accumulate files."""
    with temporary_folder(rows.sparkSession) as folder:
        yield _write_and_read_back(rows, folder, codec)


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Like ``create_scratch_folder``, but delete the folder when the ``with`` block exits."""
    return _get_scratch_root(spark).temporary_child(_generate_unique_name())


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in this block, unless already configured.

    By default, Spark keeps shuffle files until the driver runs garbage collection. A job with many
    materialized steps would need disk for all of its shuffles at once, though none is read again.
    """
    with ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP, None) is None:
            spark.conf.set(_SHUFFLE_CLEANUP, True)
            stack.callback(spark.conf.unset, _SHUFFLE_CLEANUP)
        yield


def _get_scratch_root(spark: SparkSession) -> SharedPath:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    return SharedPath(spark, root or tempfile.gettempdir())


def _generate_unique_name() -> str:
    return f"tillhouse-{uuid.uuid4().hex}"


def _write_and_read_back(rows: DataFrame, folder: str, codec: str | None) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
