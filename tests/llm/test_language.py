"""Test language identification on held-out data, and CRF inference against brute force."""

from __future__ import annotations

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from dishlake.llm import queries
from dishlake.llm.chain_crf import forward_backward
from dishlake.llm.language import (
    fit_language_model,
    language_score,
    filter_by_language,
    detect_language,
    detect_word_languages,
)
from tests.llm.corpus import (
    index_by_id,
    documents,
    random_text,
    read_parquet_records,
    table,
    collect_sorted_tuples,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Two synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "aeiklmnop", "bb": "aeirstuжя"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    rows = [
        (n, " taxi ".join(random_text(rng, 7, alphabet) for _ in range(9)), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(40)
    ]
    rows += [(None, None, "cc"), (1, "123", "dd"), (2, "unlabelled", None), rows[0]]
    return fit_language_model(table(spark, rows, LABELLED_SCHEMA))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 0, 4, 1, 4])
    transitions = rng.normal(size=(3, 3))
    scores = 3 * rng.normal(size=(lengths.sum(), 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for rows in np.split(np.arange(len(scores)), np.cumsum(lengths)):
        paths = [list(path) for path in product(range(3), repeat=len(rows))]
        weights = np.exp(
            [scores[rows, p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[rows, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    actual = forward_backward(scores, lengths, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_held_out_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_parquet_records(data_dir, "documents")
    }
    held_out = [n for n in labels if zlib.crc32(str(n).encode()) % 4 == 2]
    corrupted_lang = when(col("doc_id").isin(held_out), "wrong").otherwise(col("lang"))
    docs = queries.read_corpus_table(spark, data_dir, "documents").withColumn(
        "lang", corrupted_lang
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    results = index_by_id(queries.document_languages(spark, str(tmp_path)))
    assert {n for n in labels if results[n]["held_out"]} == set(held_out)
    assert all(
        0 <= row["score"] <= 1 and row["lang_pred"] != "wrong"
        for row in results.values()
    )
    assert np.mean([results[n]["lang_pred"] == labels[n] for n in held_out]) > 0.97


def test_labels_code_switched_and_ambiguous_words_by_context(spark, model):
    rng = random.Random(9)
    segments = [
        (lang, f"{random_text(rng, 4, alphabet)} taxi {random_text(rng, 4, alphabet)}")
        for lang, alphabet in ALPHABETS.items()
    ]
    docs = documents(
        spark, [(1, " ".join(text for _, text in segments * 3)), (2, None)]
    )
    words, null_text_words = (
        row[0] for row in docs.select(detect_word_languages("text", model)).collect()
    )
    expected = [lang for lang, text in segments * 3 for _ in text.split()]
    assert (
        np.mean([word.lang == lang for word, lang in zip(words, expected, strict=True)])
        > 0.9
    )
    assert [word.lang for word in words if word.word == "taxi"] == ["aa", "bb"] * 3
    assert null_text_words == [] and model.languages == ("aa", "bb")


def test_handles_edge_cases(spark, model):
    rng = random.Random(10)
    aa_text, bb_text = (
        random_text(rng, 300, alphabet) for alphabet in ALPHABETS.values()
    )
    long_text = aa_text + " " + random_text(rng, 30_000, ALPHABETS["bb"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 – ½ 😀 \u0301"),
        (None, aa_text),
        (None, aa_text),
        (4, long_text),
    ]
    docs = documents(spark, [*rows, (5, "Ж" * 20_000), (6, f"{aa_text} {bb_text}")])
    predictions = [
        row[0] for row in docs.select(detect_language("text", model)).collect()
    ]
    assert predictions[:3] == [("und", 0.0)] * 3
    assert [prediction.lang for prediction in predictions[3:7]] == [
        "aa",
        "aa",
        "bb",
        "bb",
    ]
    assert predictions[7].score == pytest.approx(0.5, abs=0.05)
    assert collect_sorted_tuples(
        filter_by_language(docs, model)
    ) == collect_sorted_tuples(docs.filter("nvl(doc_id, 4) >= 4"))
    assert sorted(index_by_id(filter_by_language(docs, model, languages=["bb"]))) == [
        4,
        5,
    ]
    assert filter_by_language(documents(spark, []), model).isEmpty()


def test_filter_keeps_mixed_target_languages_and_drops_unknown_scripts(spark, model):
    rng = random.Random(11)
    aa_text, bb_text, unknown_text = (
        random_text(rng, 200, alphabet) for alphabet in (*ALPHABETS.values(), "αβγδλμ")
    )
    texts = [
        f"{aa_text} {bb_text}",
        unknown_text,
        f"{aa_text} {unknown_text}",
        f"{aa_text} {unknown_text[:40]}",
        None,
    ]
    docs = documents(spark, enumerate(texts))

    def collect_scores(*languages):
        rows = docs.select(language_score("text", model, languages or None)).collect()
        return [row[0] for row in rows]

    assert collect_scores() == pytest.approx([1, 0, 0.5, 0.97, 0], abs=0.05)
    assert collect_scores("aa") == pytest.approx([0.5, 0, 0.5, 0.97, 0], abs=0.05)
    assert collect_scores("unlearned") == [0] * 5
    assert sorted(index_by_id(filter_by_language(docs, model))) == [0, 3]
    assert sorted(index_by_id(filter_by_language(docs, model, languages=["aa"]))) == [3]


def test_model_without_training_data_predicts_undetermined(spark):
    model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, [(1, "some words"), (2, "123")])
    assert [
        row[0] for row in docs.select(detect_language("text", model)).collect()
    ] == [("und", 0)] * 2
    assert list(index_by_id(filter_by_language(docs, model))) == [1]
