from math import log10
from random import Random

import pyarrow as pa
import pytest

from tests.compare import collect_by_key, collect_rows
from tests.llm.corpora import (
    documents,
    edge_case_texts,
    random_text,
    with_duplicate_and_null_ids,
)
from tillhouse.llm import queries
from tillhouse.llm.language import identify_languages, fit_language_profiles

SYLLABLES = {"aa": "ba de ki lo mu", "bb": "sch ung ä ei de", "cc": "да не по ра ло"}


@pytest.fixture(scope="module")
def profiles(spark):
    rng, langs = Random(1), [*SYLLABLES] * 10
    texts = [random_text(rng, 60, SYLLABLES[lang]) for lang in langs]
    return fit_language_profiles(
        documents(spark, [*texts, None, "unlabelled"], [*langs, "dd", None])
    )


def test_predicts_language_of_held_out_sample_documents(spark, sample_dir):
    labelled_docs = queries.read_table(spark, sample_dir, "documents")
    predictions_df = (
        queries.document_languages(spark, sample_dir)
        .join(labelled_docs, "doc_id")
        .where("held_out")
    )
    pairs = collect_rows(predictions_df.select("lang", "lang_pred"))
    assert len(pairs) > 200 and sum(
        label == prediction for label, prediction in pairs
    ) >= 0.99 * len(pairs)


def test_unseen_words_back_off_to_character_features(profiles):
    texts = ["Mumumumukilo", "ÄUNGSCHEIÄEI!", "«ДАНЕПОРАЛОДА»", "д"]
    assert profiles.predict(pa.array(texts)).field(0).to_pylist() == [
        "aa",
        "bb",
        "cc",
        "cc",
    ]


def test_known_word_is_scored_by_frequency_not_character_features(spark):
    profiles = fit_language_profiles(
        documents(spark, ["ab ab ab zz", "ab abab ababab aba"], ["x", "y"])
    )
    [prediction] = profiles.predict(pa.array(["ab"])).to_pylist()
    assert prediction["lang_pred"] == "x"
    assert log10(prediction["score"] / (1 - prediction["score"])) == pytest.approx(
        log10(3), abs=1e-6
    )


def test_prediction_uses_full_text(profiles):
    text = f"{random_text(Random(2), 2000, SYLLABLES['aa'])} {random_text(Random(2), 5000, SYLLABLES['cc'])}"
    assert profiles.predict(pa.array([text]))[0]["lang_pred"].as_py() == "cc"


def test_returns_prediction_for_every_edge_case_row(spark, profiles):
    docs = with_duplicate_and_null_ids(documents(spark, [*edge_case_texts(), "漢字"]))
    predictions_df = identify_languages(docs, profiles)
    assert (
        predictions_df.columns == [*docs.columns, "lang_pred"]
        and predictions_df.count() == docs.count()
    )
    predictions = collect_by_key(
        predictions_df.dropna(subset="doc_id").distinct(),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [predictions[doc_id] for doc_id in range(4)] == [("und", 0.0)] * 4
    assert all(
        predictions[doc_id][0] in SYLLABLES and 0 < predictions[doc_id][1] <= 1
        for doc_id in range(4, 9)
    )
    assert predictions[9] == ("aa", pytest.approx(1 / 3))


def test_profiles_respect_max_features_and_handle_empty_input(spark):
    docs = documents(spark, [random_text(Random(3), 500)])
    assert 0 < len(fit_language_profiles(docs, max_features=50).features) <= 50
    empty_profiles = fit_language_profiles(docs.limit(0))
    assert collect_rows(
        identify_languages(docs, empty_profiles).select("lang_pred", "score")
    ) == [("und", 0.0)]
    assert collect_rows(identify_languages(docs.limit(0), empty_profiles)) == []
