from random import Random

import pyarrow as pa
import pytest

from tests.compare import collect_by_key, collect_rows
from tests.llm.corpora import (
    documents,
    make_labels,
    edge_case_texts,
    random_text,
    with_duplicate_and_null_ids,
)
from tillhouse.llm import queries
from tillhouse.llm.toxicity import train_toxicity_model, score_toxicity

# These insults are made up for the test.
INSULTS = ["grobnaxer", "snurkwhelp"]


def random_text_with_words(rng: Random, extra_words: list[str]) -> str:
    words = [*random_text(rng, 80).split(), *extra_words]
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    toxic_labels = [int(doc_id % 6 == 0) for doc_id in range(150)]
    texts = [
        random_text_with_words(rng, rng.choices(INSULTS, k=3 * label))
        for label in toxic_labels
    ]
    labels_df = make_labels(
        spark, "toxic", {**dict(enumerate(toxic_labels)), 150: 0, 151: None, 999: 1}
    )
    docs_df = with_duplicate_and_null_ids(
        documents(spark, [*texts, None, "unlabelled"])
    )
    return train_toxicity_model(docs_df, labels_df.union(labels_df))


def test_f1_score_meets_threshold_on_held_out_sample(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    predictions_df = (
        queries.document_toxicity(spark, sample_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
    )
    pairs = collect_rows(predictions_df.select("toxic", "predicted"))
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= 0.85


def test_detects_unseen_misspellings(model):
    rng = Random(2)
    misspelt_text = random_text_with_words(
        rng, ["GROBNAXXER", "snurkwelp", "grobnaxr", "ssnurkwhelpp"]
    )
    clean_texts = [random_text_with_words(rng, []) for _ in range(20)]
    toxic_score, *clean_scores = model.probabilities(
        pa.array([misspelt_text, *clean_texts])
    ).to_pylist()
    assert toxic_score > 0.5 and max(clean_scores) < 0.1


def test_scores_every_edge_case_row(spark, model):
    docs_df = with_duplicate_and_null_ids(documents(spark, edge_case_texts()))
    scored_df = score_toxicity(docs_df, model)
    assert scored_df.columns == [*docs_df.columns, "predicted"]
    assert collect_rows(scored_df.select("predicted")) == [(0,)] * docs_df.count()
    scores = collect_by_key(
        scored_df.dropna(subset="doc_id").distinct(), "doc_id", "score"
    )
    assert 0 <= scores[0] == scores[1] == scores[2] and scores[6] == scores[7]


@pytest.mark.parametrize(
    "labels, predicted", [({}, 1), ({0: 0, 1: 0}, 0), ({0: 1}, 1), ({1: 0}, 0)]
)
def test_handles_empty_or_single_class_labels(spark, labels, predicted):
    docs_df = documents(spark, ["some words", None])
    model = train_toxicity_model(docs_df, make_labels(spark, "toxic", labels))
    assert (
        collect_rows(score_toxicity(docs_df, model).select("predicted"))
        == [(predicted,)] * 2
    )
    assert collect_rows(score_toxicity(docs_df.limit(0), model)) == []
