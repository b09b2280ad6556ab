"""Detect benchmark contamination in training documents by word n-gram overlap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.phrase_index import (
    build_index,
    find_phrases,
    index_terms,
    indexed_documents,
)
from tillhouse.llm.tasks import workspace
from tillhouse.sources.scratch import materialize


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``item_id`` and ``phrase`` for each distinct n-gram of ``window`` words per item.

    A non-empty item shorter than ``window`` yields one phrase with all its words.
    """
    items = benchmark.select("item_id", index_terms("text").alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    phrases = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window), " ")
    )
    non_empty_items = items.where(F.size("words") > 0)
    return non_empty_items.select(
        "item_id", F.explode(phrases).alias("phrase")
    ).distinct()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Build a temporary index of ``docs`` and run ``contamination_in_index`` on it.

    Rows with a null ``doc_id`` are dropped. For duplicate ids, only the greatest text is kept.
    """
    with workspace(docs.sparkSession) as materializer:
        return contamination_in_index(
            materializer(build_index(docs)), benchmark, window, slop
        )


def contamination_in_index(
    index: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Report how many words of each indexed document are covered by benchmark n-grams.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), ``item_ids`` (sorted
    and distinct) and ``contaminated``. ``slop`` allows extra words within a match. Null and empty
    texts have no words, in both documents and benchmark items. An item with a null ``item_id``
    counts towards ``n_hit`` but is not listed. An empty benchmark produces no matches. Other
    columns are ignored.
    """
    with workspace(index.sparkSession) as materializer:
        ngrams = materializer(benchmark_windows(benchmark, window))
        matches = materializer(find_phrases(index, ngrams, slop))
        doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
        prev_max_stop = F.max("stop").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        n_new = F.greatest(F.col("stop") - F.greatest("start", prev_max_stop), F.lit(0))
        hits = (
            matches.withColumn("added", n_new)
            .groupBy("doc_id")
            .agg(F.sum("added").alias("hit"))
        )
        items = (
            matches.select("doc_id", "phrase")
            .distinct()
            .join(ngrams, "phrase")
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
        )
        report = (
            indexed_documents(index)
            .join(hits, "doc_id", "left")
            .join(items, "doc_id", "left")
        )
        return materialize(
            report.select(
                "doc_id",
                "n_words",
                F.zeroifnull("hit").alias("n_hit"),
                F.coalesce("items", F.array()).alias("item_ids"),
                F.col("hit").isNotNull().alias("contaminated"),
            )
        )
