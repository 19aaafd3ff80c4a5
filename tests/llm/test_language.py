import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketloom.llm import queries, subwords
from marketloom.llm.language import LanguageTrainer
from marketloom.runtime import literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": "ka lo mi ren tu sa",
    "bb": "sch ür ein ach ung ke",
    "cc": "que ño ci ón ez la",
}
LABELLED_DOC_SCHEMA = "doc_id bigint, text string, lang string"
ROWS = [
    (seed, generate_text(seed, 40, SYLLABLES[lang]), lang)
    for seed, lang in enumerate(["aa"] * 300 + ["bb", "cc"] * 20)
]
TRAINER = LanguageTrainer(sample_rows=150, buckets=1 << 15)


@pytest.fixture(scope="module")
def model(spark):
    return TRAINER.fit(literal_table(spark, ROWS, LABELLED_DOC_SCHEMA))


def test_query_is_accurate_on_held_out_documents(spark, larger_tables):
    docs = {
        doc["doc_id"]: doc
        for doc in pq.read_table(f"{larger_tables}/documents.parquet").to_pylist()
    }
    predictions = queries.document_languages(spark, larger_tables).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(docs)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == docs[row.doc_id]["lang"]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
    assert (
        np.mean(
            [row.rejected for row in predictions if docs[row.doc_id]["n_chars"] > 300]
        )
        < 0.005
    )


def test_handles_edge_case_texts_and_unknown_scripts(spark, model):
    foreign_text = generate_text(1, 60, "да не по ст ов ра жи лю")
    long_text = generate_text(2, 50_000, SYLLABLES["cc"])
    rows = [
        (None, text)
        for text in [
            *EDGE_CASE_TEXTS,
            "12 + 34 ½ _ 😀",
            foreign_text,
            long_text,
            long_text,
        ]
    ]
    docs = documents(spark, rows).selectExpr("*", "'old' AS score", "'mine' AS answer")
    predictions = model.identify(docs).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert row.answer == "mine"
        assert (
            row.lang_pred in SYLLABLES if has_letter else row[-3:] == ("und", 0.0, True)
        )
    by_text = {row.text: row for row in predictions}
    assert by_text[foreign_text].rejected and (
        by_text[long_text].lang_pred,
        by_text[long_text].rejected,
    ) == ("cc", False)
    accepted_rows = model.keep(docs).collect()
    assert sorted(row[1:] for row in accepted_rows) == sorted(
        (row.text, "old", "mine") for row in predictions if not row.rejected
    )


def test_model_is_unaffected_by_partitioning_and_unusable_training_rows(spark, model):
    rows = [*ROWS[::-1], (900, None, "dd"), (901, "123", "dd"), (902, "no label", None)]
    retrained = TRAINER.fit(
        literal_table(spark, rows, LABELLED_DOC_SCHEMA).repartition(3)
    )
    assert (retrained.languages, retrained.threshold) == (
        model.languages,
        model.threshold,
    )
    assert np.array_equal(retrained.embeddings, model.embeddings)


@pytest.mark.parametrize(
    "rows, answer",
    [([], ("und", 0.0, False)), ([(None, "word", "aa")], ("aa", 1.0, False))],
)
def test_fit_on_empty_or_single_row_training_set(spark, rows, answer):
    model = TRAINER.fit(literal_table(spark, rows, LABELLED_DOC_SCHEMA))
    assert model.identify(documents(spark, [(1, "some text")])).first()[-3:] == answer
    assert model.identify(documents(spark, [])).collect() == []


def test_subwords_do_not_span_non_letter_characters():
    text_hashes, word_hashes = (
        subwords.hash_subwords(texts, 1 << 20)[0] for texts in (["Ab, c3"], ["ab", "c"])
    )
    assert sorted(text_hashes[text_hashes > 0]) == sorted(word_hashes[word_hashes > 0])
    assert (text_hashes > 0).sum() == len(
        ["a", "b", "<a", "ab", "b>", "<ab", "ab>", "<ab>", "c", "<c", "c>", "<c>"]
    )


def test_calibration_corrects_overconfidence_and_bounds_false_rejections():
    rng = np.random.default_rng(1)
    true_logits = rng.normal(0, 2, (5_000, 3))
    labels = (true_logits + rng.gumbel(size=true_logits.shape)).argmax(axis=1)
    scale, threshold = subwords.calibrate(4 * true_logits, labels, 0.05)
    confidences = subwords.softmax(4 * scale * true_logits).max(axis=1)[
        true_logits.argmax(axis=1) == labels
    ]
    assert scale == pytest.approx(0.25, rel=0.1)
    assert 0.045 < (confidences < threshold).mean() <= 0.05
