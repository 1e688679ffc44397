import random
import zlib

import pyarrow as pa
import pytest

from dealwright.llm import language, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    read_rows,
    table,
    write_corpus,
)

LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model() -> language.LanguageModel:
    rng = random.Random(10)
    langs = ["aa"] * 150 + ["bb"] * 30 + ["cc"] * 10
    return language.fit_to_texts(
        pa.array([generate_text(rng, rng.randint(3, 80), lang) for lang in langs]),
        langs,
    )


def test_identifies_short_texts_in_common_and_rare_languages(model):
    rng = random.Random(11)
    langs = list(SYLLABLES) * 50
    predictions = model.predict(
        pa.array([generate_text(rng, 6, lang).upper() for lang in langs])
    ).to_pylist()
    assert [prediction["lang_pred"] for prediction in predictions] == langs
    assert not any(prediction["rejected"] for prediction in predictions)


def test_rejects_unknown_languages_but_predicts_a_known_label(model):
    for prediction in model.predict(
        pa.array(["это совсем другой язык", "世界你好", "xyx jwj fdfd"])
    ).to_pylist():
        assert prediction["rejected"]
        assert prediction["lang_pred"] in SYLLABLES


def test_classifies_long_text_without_truncation(model):
    rng = random.Random(12)
    [prediction] = model.predict(
        pa.array(
            [f"{generate_text(rng, 5000, 'aa')} {generate_text(rng, 30_000, 'bb')}"]
        )
    ).to_pylist()
    assert prediction["lang_pred"] == "bb"


def test_handles_edge_case_rows(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "12 \u0301"]),
        (None, "kama loni"),
        (None, "kama loni"),
    ]
    documents = table(spark, rows, clashing="language score rejected")
    predictions = model.identify(documents).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(character.isalpha() for character in row.text or ""):
            assert row.language.lang_pred in SYLLABLES
            assert 0 < row.language.score <= 1
        else:
            assert row.language == ("und", 0, True)
    assert (
        model.accepted(documents).collect().count((None, "kama loni", "?", "?", "?"))
        == 2
    )


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0, False)), ("aa", ("aa", 1, False))]
)
def test_fits_model_with_zero_or_one_language(spark, lang, expected):
    documents = table(
        spark,
        [(1, "kama loni", lang), (2, None, "bb"), (None, "berg", "bb")],
        LABELLED_DOCUMENT_SCHEMA,
    )
    assert (
        language.fit_language_model(documents)
        .identify(documents.filter("doc_id = 1"))
        .first()
        .language
        == expected
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_corpus, tmp_path
):
    documents = read_rows(sample_corpus, "documents")
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in documents
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    poisoned = [
        row | {"lang": "leak"} if row["doc_id"] in true_labels else row
        for row in documents
    ]
    rows = queries.language_predictions(
        spark, write_corpus(tmp_path, documents=poisoned)
    ).collect()
    assert len(rows) == len(documents)
    assert {row.doc_id for row in rows if row.held_out} == true_labels.keys()
    assert "leak" not in {row.lang_pred for row in rows}
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ) >= 0.97 * len(true_labels)
