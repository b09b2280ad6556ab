"""Near-duplicate detection: find similar pairs, cluster them and deduplicate a corpus.

Text is split on ASCII whitespace, with A-Z lowercased. Two documents are linked if the Jaccard
similarity of their shingle sets meets the threshold, compared using integer arithmetic. A text with
fewer words than the shingle size is treated as a single shingle.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.components import connected_components
from tillhouse.llm.corpus import deduplicate_by_id, anti_join_ids
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.shingles import FREQUENT_CLASSES, TokenClass
from tillhouse.llm.tasks import Materializer, workspace
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import get_top_n_per_group
from tillhouse.sources.scratch import materialize

# Pivots per bucket for each pass. The last value is reused until no buckets remain.
_PIVOTS_PER_PASS = (2, 64, 1000)


class SimilarPairs(NamedTuple):
    """A similarity graph: ``links`` holds edges between the ``copy_of`` ids in ``documents``."""

    documents: DataFrame
    links: DataFrame


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    token_classes: tuple[TokenClass, ...] = FREQUENT_CLASSES,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    Documents that are already connected are never compared, so a million near-duplicates need only
    a few million comparisons, without missing any edge that could merge two components.

    ``threshold`` is inclusive. A null or blank text has no shingles and matches nothing. Rows with
    a null ``doc_id`` are dropped, and duplicate ids are deduplicated by keeping the maximum text.
    Other columns are ignored. ``token_classes`` affects only performance.
    """
    with workspace(docs.sparkSession) as materializer:
        jaccard_join = JaccardJoin(
            docs, shingle_words, threshold, token_classes, materializer
        )
        roots = _find_components(jaccard_join, materializer).withColumnRenamed(
            "node", "copy_of"
        )
        component_id = F.coalesce("root", "copy_of").alias("component_id")
        docs_with_roots = jaccard_join.documents().join(roots, "copy_of", "left")
        return materialize(docs_with_roots.select("doc_id", "n_shingles", component_id))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    components = group_near_duplicates(docs, shingle_words, threshold)
    return anti_join_ids(
        docs, materialize(components.where("doc_id != component_id").select("doc_id"))
    )


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> SimilarPairs:
    """Return all edges between distinct shingle sets, and each document's set id and ``n_links``.

    Exact duplicates are counted without enumerating their pairs. Distinct near-duplicates produce
    one edge per pair, so prefer ``group_near_duplicates``. Nulls, blank texts and duplicate ids are
    handled as in that function.
    """
    with workspace(docs.sparkSession) as materializer:
        jaccard_join = JaccardJoin(
            docs, shingle_words, threshold, FREQUENT_CLASSES, materializer
        )
        documents = materializer(jaccard_join.documents())
        members = jaccard_join.bucket_members()
        links = materialize(jaccard_join.links(members, members))
        copy_counts = documents.groupBy("copy_of").count()
        directed_edges = links.selectExpr(
            "stack(2, low, high, high, low) AS (own, copy_of)"
        )
        neighbor_counts = join_lookup(directed_edges, copy_counts, "copy_of").select(
            "own", "count"
        )
        degrees = (
            copy_counts.union(neighbor_counts)
            .groupBy("copy_of")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        docs_with_degrees = join_lookup(documents, degrees, "copy_of").select(
            *documents.columns, "n_links"
        )
        return SimilarPairs(materialize(docs_with_degrees), links)


def _find_components(
    jaccard_join: JaccardJoin, materializer: Materializer
) -> DataFrame:
    """Return ``node`` and ``root`` for each document transitively linked to a smaller id.

    Each pass compares a few pivots per bucket with the other members, then removes those pivots,
    until no bucket spans multiple groups. Pivots are chosen from outside the bucket's largest
    group, preferring documents with the least unique text so that buckets tend to share pivots.
    """
    pivot_candidates = members = jaccard_join.bucket_members()
    roots = members.selectExpr("doc_id AS node", "doc_id AS root").limit(0)
    pass_index = 0
    while not pivot_candidates.isEmpty():
        num_pivots = _PIVOTS_PER_PASS[min(pass_index, len(_PIVOTS_PER_PASS) - 1)]
        order_by = [F.col("rare"), F.col("doc_id")]
        pivots = materializer(
            get_top_n_per_group(
                pivot_candidates, ["signature"], num_pivots, order_by, "turn"
            )
        )
        roots = connected_components(
            jaccard_join.links(pivots, members)[["low", "high"]].union(roots),
            materializer,
        )
        regrouped = materializer(
            members.join(pivots, ["signature", "doc_id"], "anti")
            .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("group", F.coalesce("root", "doc_id"))
            .drop("root", "largest")
        )
        members = materializer(_filter_multi_group_buckets(regrouped))
        pass_index = pass_index + 1
        pivot_candidates = members.where("group != largest")
    return roots


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple groups, adding each bucket's ``largest`` group."""
    largest_group = F.max(F.struct("count", "group"))["group"].alias("largest")
    group_sizes = members.groupBy("signature", "group").count()
    buckets = group_sizes.groupBy("signature").agg(
        largest_group, F.count("*").alias("groups")
    )
    return join_lookup(members, buckets.where("groups > 1").drop("groups"), "signature")
