"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage
except the last preserves the input columns, regardless of their names. All stages accept empty
input. The second stage drops rows with a null ``doc_id`` and deduplicates on ``doc_id``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import anti_join_ids
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.language import (
    UNDETERMINED,
    identify_languages,
    fit_language_profiles,
)
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.queries import read_table
from tillhouse.llm.repeats import without_repeats
from tillhouse.llm.tasks import workspace
from tillhouse.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language has a probability of at least 0.5.

    Language profiles are fitted on rows with a non-null ``lang``. Documents whose text is null or
    contains no letters are dropped. If no row has a language label, the result is empty.
    """
    texts_df = docs.select("text", F.struct("*").alias("doc"))
    predictions_df = identify_languages(texts_df, fit_language_profiles(docs))
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions_df.where(is_confident).select("doc.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ``doc_id`` in each connected component.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Documents with null or blank text are never linked and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated substrings of at least 200 bytes and recompute ``n_chars`` if present.

    Documents whose entire text is removed are dropped. Null text stays null.
    """
    cleaned_df = without_repeats(docs, min_bytes=200)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents sharing ten consecutive words with a benchmark item. Null texts are kept."""
    report_df = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )
    contaminated_ids_df = materialize(report_df.where("contaminated").select("doc_id"))
    return anti_join_ids(docs, contaminated_ids_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents as segments of 2048-token sequences. Null text counts as empty."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with workspace(spark) as checkpoint:
        for stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
