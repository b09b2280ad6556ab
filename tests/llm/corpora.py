"""Builders for small test corpora. All text is synthetic."""

import re
import string
from collections.abc import Mapping, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that collide with columns the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "id",
    "kept",
    "row",
    "doc",
    "size",
    "start",
    "key",
    "count",
    "word",
    "toxic",
)


def random_text(
    rng: Random, num_words: int, syllables: str = "ba de ki lo mu ra sé ti vö zu"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_texts() -> list[str | None]:
    long_text = random_text(Random(0), 30_000)
    return [
        None,
        "",
        " \t\n",
        "123 !?",
        "x",
        "É é 😀 \0 A\x1cb",
        "twin text",
        "twin text",
        long_text,
    ]


def words_of(text: str | None, pattern: str = r"[^ \t-\r]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def table(
    spark: SparkSession, num_partitions: int = 2, **columns: pa.Array
) -> DataFrame:
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    langs: Sequence[str | None] | None = None,
) -> DataFrame:
    """Build documents with IDs from 0 and a dummy column for each of ``CONFLICTING_COLUMNS``."""
    df = table(
        spark,
        doc_id=pa.array(range(len(texts)), pa.int64()),
        text=pa.array(texts, pa.string()),
        lang=pa.array(langs or ["xx"] * len(texts), pa.string()),
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def with_duplicate_and_null_ids(docs: DataFrame) -> DataFrame:
    """Append duplicates of the first two documents and one row with a null ``doc_id``."""
    duplicates_df = docs.where("doc_id < 2")
    return docs.union(duplicates_df).union(
        duplicates_df.limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    )


def make_labels(
    spark: SparkSession, label_col: str, labels_by_id: Mapping[int, int | None]
) -> DataFrame:
    ids = pa.array(list(labels_by_id), pa.int64())
    labels = pa.array(list(labels_by_id.values()), pa.int32())
    return table(spark, doc_id=ids, **{label_col: labels})
