"""Grade document quality within each language by perplexity under a model of trusted text.

Based on Wenzek et al., "CCNet: Extracting High Quality Monolingual Datasets from Web Crawl Data"
(2020). Perplexities differ between languages for reasons other than quality, so each language has
its own thresholds.

An n-gram model nearly memorizes its training text, which would then dominate the top tier. To avoid
this leakage, texts are hashed into folds, and each fold is scored by a model trained on the trusted
text in the other folds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import deduplicate_by_id, semi_join_ids
from tillhouse.llm.kneser_ney import (
    NgramModel,
    fit_kneser_ney,
    compute_perplexities,
    vocabulary_size,
)
from tillhouse.llm.ngram_counts import encode_texts
from tillhouse.llm.tasks import workspace
from tillhouse.operators.distribution import compute_exact_quantiles
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_null_safe
from tillhouse.sources.scratch import materialize

# Perplexities are capped at this value and rounded to two decimal places before comparison.
_MAX_PERPLEXITY = 1e15


def fit_quality_models(
    docs: DataFrame, labels: DataFrame, order: int = 3, folds: int = 2
) -> list[NgramModel]:
    """Fit one model per fold on the other folds' documents with ``quality`` 1 in ``labels``.

    Every trusted document is used in full, since a model is a table and can be any size. Models are
    fitted sequentially so that only one needs scratch space at a time. If all trusted text falls in
    one fold, that fold has no out-of-fold training data, so one model is returned for all folds.
    """
    if folds < 2:
        raise ValueError("folds must be at least 2")
    trusted_ids = labels.where(F.col("quality") == 1).select("doc_id").distinct()
    with workspace(docs.sparkSession) as materializer:
        texts = deduplicate_by_id(docs.select("doc_id", "text"))
        training_texts = semi_join_ids(texts, trusted_ids).select("text")
        fold_dfs = [
            materializer(encode_texts(training_texts.where(_fold_id(folds) == fold)))
            for fold in range(folds)
        ]
        if sum(fold_df.count() > 0 for fold_df in fold_dfs) < 2:
            return [fit_kneser_ney(union_all(fold_dfs), order)]
        vocab_size = vocabulary_size(union_all(fold_dfs))
        return [
            fit_kneser_ney(
                union_all(fold_dfs[:fold] + fold_dfs[fold + 1 :]), order, vocab_size
            )
            for fold in range(folds)
        ]


def grade_quality(
    docs: DataFrame,
    models: Sequence[NgramModel],
    head_quantile: float = 0.3,
    keep_quantile: float = 0.9,
) -> DataFrame:
    """Compute each document's perplexity and assign it a quality tier within its ``lang``.

    ``models`` has one model per fold. A single model is enough if it was fitted on another corpus.

    Returns ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, the language's exact ``threshold``
    at ``keep_quantile``, ``keep`` (at or below the threshold), and ``tier``: head up to
    ``head_quantile``, middle up to the threshold, and tail above it.

    Ties and duplicates get the same result, and a language's only document is kept. A null ``lang``
    forms its own group, and a null text is treated as empty. Rows with a null ``doc_id`` are
    dropped, and duplicate ids are deduplicated by keeping the maximum text and language. Other
    columns are ignored.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    perplexities = union_all(
        compute_perplexities(texts.where(_fold_id(len(models)) == fold), model)
        for fold, model in enumerate(models)
    )
    languages = docs.groupBy("doc_id").agg(F.max("lang").alias("lang"))
    rounded = F.round(F.least("perplexity", F.lit(_MAX_PERPLEXITY)), 2)
    scored = materialize(
        perplexities.join(languages, "doc_id").withColumn("perplexity", rounded)
    )
    quantiles = {"head": head_quantile, "threshold": keep_quantile}
    thresholds = materialize(
        compute_exact_quantiles(scored, "perplexity", quantiles, by=["lang"])
    )
    within_threshold = F.col("perplexity") <= F.col("threshold")
    tier = F.when(F.col("perplexity") <= F.col("head"), "head").when(
        within_threshold, "middle"
    )
    return join_null_safe(scored, thresholds, ["lang"], "inner").select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        "threshold",
        within_threshold.alias("keep"),
        tier.otherwise("tail").alias("tier"),
    )


def _fold_id(folds: int) -> Column:
    return F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), folds)
