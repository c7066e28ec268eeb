import random

import numpy as np
import pytest

from areapulse.llm.language import (
    TrainingConfig,
    fit_language_model,
    fit_temperature,
    identify_languages,
)
from areapulse.llm.queries import read_table, run_language_id
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import to_multiset, collect_row_counts

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": "ka to mi na ru".split(),
    "bb": "sch ein ung na ber".split(),
    "cc": "до ми ра ст ов".split(),
}


def random_sentence(language, seed, num_words=25):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["aa"] * 400 + ["bb"] * 40 + ["cc"] * 3
    rows = [
        (doc_id, random_sentence(language, doc_id), language)
        for doc_id, language in enumerate(languages)
    ]
    return documents(
        spark, [*rows, (900, None, "zz"), (901, "123", "zz"), (902, "no label")]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, TrainingConfig(sample_rows=60))


def test_small_sample_covers_all_languages_and_idf_uses_full_training_set(model):
    assert model.languages == ["aa", "bb", "cc"]
    assert model.idf.min() == 1 and model.idf.max() == pytest.approx(np.log(444) + 1)


def test_model_is_independent_of_row_order(labelled, model):
    shuffled_model = fit_language_model(
        labelled.repartition(5).withColumn("doc_id", -labelled.doc_id),
        TrainingConfig(sample_rows=60),
    )
    assert (
        np.array_equal(shuffled_model.weights, model.weights)
        and shuffled_model.temperature == model.temperature
    )


def test_stronger_l1_penalty_gives_sparser_weights(labelled, model):
    sparse_model = fit_language_model(labelled, TrainingConfig(sample_rows=60, l1=0.5))
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3)) * 2
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_classifies_unseen_and_edge_case_texts(spark, model):
    rows = [
        (doc_id, random_sentence(language, -doc_id), language)
        for doc_id, language in enumerate([*SYLLABLES] * 5, start=1000)
    ]
    rows += [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 ** ½", "und"),
        (None, "SCHEINUNG", "bb"),
        (4, "kato", "aa"),
    ] * 2
    rows += [(5, "0 " * 500_000 + random_sentence("bb", 0, 50_000), "bb")]

    result_df = identify_languages(
        with_conflicting_columns(documents(spark, rows), "score", "_prediction"), model
    )
    assert collect_row_counts(result_df, "doc_id", "lang_pred") == to_multiset(
        *((doc_id, language) for doc_id, _, language in rows)
    )
    assert all(
        0 <= score <= 1 and (score == 0) == (language == "und")
        for language, score in collect_row_counts(result_df, "lang_pred", "score")
    )


def test_handles_empty_input_and_single_language(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    assert fit_language_model(documents(spark, [])).predict("text") == ("und", 0)
    assert fit_language_model(documents(spark, [(1, "a", "only")])).predict("text") == (
        "only",
        1,
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    df = run_language_id(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    df = df.filter("held_out AND lang IS NOT NULL AND text IS NOT NULL")
    accuracy, confidence = df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert accuracy > 0.97 and abs(confidence - accuracy) < 0.03
