"""Tests for language identification on held-out texts and rejection of unknown languages."""

import numpy as np
import pytest

from scopecast.llm.language import LanguageModel
from scopecast.llm.queries import document_languages
from scopecast.operators.small import ResultTooLargeError
from tests.llm.corpus import SYLLABLES, documents, generate_prose, inject_task_failures
from tests.support import collect_sorted_rows

# Synthetic languages. The last one, "cc", is written in two scripts.
SCRIPTS = [
    ("aa", SYLLABLES),
    ("bb", ("sch", "ung", "ei", "ber", "zu", "ka", "lo", "pf")),
    ("cc", ("да", "не", "ско", "ви", "жу")),
    ("cc", ("da", "nje", "sko", "vi", "žu")),
]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    """Return a fitted model that has been saved and reloaded from disk."""
    rows = [
        (
            doc_id,
            generate_prose(doc_id, 80, SCRIPTS[doc_id % 4][1]),
            SCRIPTS[doc_id % 4][0],
        )
        for doc_id in range(400)
    ]
    rows += [
        (None, None, "dd"),
        (1, "123", "dd"),
        (2, "unlabelled", None),
        *[rows[0]] * 200,
    ]
    path = str(tmp_path_factory.mktemp("model"))
    LanguageModel.fit(
        inject_task_failures(documents(spark, rows)), sample_size=60
    ).save(spark, path)
    return LanguageModel.load(spark, path)


def test_identifies_language_of_unseen_texts_in_every_script(spark, model):
    texts = [
        generate_prose(1000 + i, 20_000 if i < 4 else 60, SCRIPTS[i % 4][1]).upper()
        for i in range(40)
    ]
    mislabelled_df = documents(
        spark, [(doc_id, text, "wrong") for doc_id, text in enumerate(texts)]
    )
    predictions = sorted(model.predict(mislabelled_df).collect())
    assert [row.lang_pred for row in predictions] == [
        SCRIPTS[i % 4][0] for i in range(40)
    ]
    # A single centroid halfway between two scripts could not score above 0.71.
    assert all(0.8 < row.score <= 1 and not row.rejected for row in predictions)
    assert set(model.languages) == {"aa", "bb", "cc"} and np.allclose(
        np.linalg.norm(model.centroids, axis=0), 1, 1e-4
    )


def test_texts_without_letters_are_undetermined_and_unknown_languages_rejected(
    spark, model
):
    texts = [None, "", " 12 $ 🙂\n", "Καλημέρα κόσμε", "日本語のテキスト", "x"]
    predictions = sorted(model.predict(documents(spark, enumerate(texts))).collect())
    assert [row[1:] for row in predictions[:3]] == [("und", 0.0, True)] * 3
    assert all(
        row.rejected and row.lang_pred in model.languages for row in predictions[3:]
    )
    assert model.predict(documents(spark, [])).isEmpty()


def test_predicts_undetermined_without_training_data(spark):
    empty_model = LanguageModel.fit(documents(spark, []))
    assert collect_sorted_rows(
        empty_model.predict(documents(spark, [(None, "text")]))
    ) == [(None, "und", 0.0, True)]


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ResultTooLargeError):
        LanguageModel.fit(
            documents(spark, [(1, "a", "aa"), (2, "b", "bb")]), max_languages=1
        )


def test_held_out_accuracy_on_generated_corpus(corpus):
    predictions = corpus.run(document_languages).merge(
        corpus.sql("SELECT doc_id, lang FROM documents"), how="right"
    )
    held_out = predictions[predictions.held_out]
    assert (
        0.2 < len(held_out) / len(predictions) < 0.3
        and predictions.score.between(0, 1).all()
    )
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.97 and held_out.rejected.mean() < 0.05
