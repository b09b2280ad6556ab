"""Ready-to-run jobs that apply the text operators to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import in_fold
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.language import identify_languages, fit_language_profiles
from tillhouse.llm.likelihood import score_likelihood
from tillhouse.llm.near_duplicates import group_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import grade_quality, fit_quality_models
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.search import quantize, top_inner_products
from tillhouse.llm.toxicity import train_toxicity_model, score_toxicity


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of documents and holding out the rest."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    predictions = identify_languages(
        docs, fit_language_profiles(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's repeated spans of at least 200 bytes and hash the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return remove_repeats(docs, min_bytes=200).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding by quantized inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a recurrent model trained on 80% of documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    scored = score_likelihood(docs, training=docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a trusted-text model and its per-language tier."""
    docs = read_table(spark, data_dir, "documents")
    return grade_quality(
        docs, fit_quality_models(docs, read_table(spark, data_dir, "labels"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token training sequences and return each chunk's position."""
    return pack_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on 75% of the labels and holding out the rest."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = score_toxicity(docs, model, threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-gram benchmark overlaps and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, shingle_words=4, threshold=0.85)
