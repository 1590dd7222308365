import random
import zlib
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import convnet, queries, toxicity
from riskloom.llm.convnet import ConvNet, TrainingConfig, hash_words, train
from riskloom.llm.toxicity import (
    DEFAULT_THRESHOLD,
    SampleLimits,
    ToxicityModel,
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity,
    load_toxicity,
    save_toxicity,
    score_toxicity,
)
from riskloom.runtime import create_local_dataframe
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_text,
    with_other_columns,
)
from tests.support import as_pandas, assert_same_rows

# A made-up word used as a placeholder for abusive language.
TOXIC_WORD = "grumblewort"
LABEL_SCHEMA = "doc_id bigint, toxic int"
SHORT_TRAINING = TrainingConfig(steps=150)


def labelled_texts(count: int) -> list[tuple[int, str, int]]:
    return [
        (
            n,
            f"{random_text(n, 15)} {TOXIC_WORD if n % 4 == 0 else ''} {random_text(5000 + n, 5)}",
            int(n % 4 == 0),
        )
        for n in range(count)
    ]


def scores(network: ConvNet, texts: list[str | None]) -> np.ndarray:
    return network.probabilities(hash_words(pa.array(texts, pa.string())))


@pytest.fixture(scope="module")
def network():
    _, texts, labels = zip(*labelled_texts(300))
    return train(hash_words(pa.array(texts)), np.array(labels), SHORT_TRAINING)


def test_gradients_match_finite_differences(network):
    float64_net = ConvNet(
        network.buckets, *(param.astype(float) for param in astuple(network)[1:])
    )
    inputs = float64_net.embedding_rows(
        hash_words(pa.array([t for _, t, _ in labelled_texts(6)]))
    )
    labels = np.array([0, 1, 0, 1, 1, 0])

    def estimate_gradient(weights, index):
        losses = []
        for step in (1e-7, -2e-7):
            weights[index] += step
            probability = float64_net.decide(
                float64_net.pool(*float64_net.laid_out(inputs))[0]
            )[1]
            losses.append(
                -np.log(np.where(labels, probability, 1 - probability)).mean()
            )
        weights[index] += 1e-7
        return (losses[0] - losses[1]) / 2e-7

    dense_grads, row_indices, vector_grads = float64_net.gradients(inputs, labels)
    embedding_grads = np.zeros_like(float64_net.embeddings)
    np.add.at(embedding_grads, row_indices, vector_grads)
    for weights, grad in zip(
        [*float64_net.dense_weights(), float64_net.embeddings],
        [*dense_grads, embedding_grads],
    ):
        grad = np.broadcast_to(grad, weights.shape)
        index = np.unravel_index(np.abs(grad).argmax(), weights.shape)
        assert grad[index] == pytest.approx(estimate_gradient(weights, index), rel=1e-4)


def test_detects_toxic_word_in_long_text_regardless_of_position_or_case(network):
    long_text = random_text(1, 30_000)
    actual = scores(
        network,
        [
            long_text,
            f"{long_text} {TOXIC_WORD.upper()}!",
            f"{TOXIC_WORD} {long_text}",
            "",
            None,
        ],
    )
    assert list(actual >= DEFAULT_THRESHOLD) == [False, True, True, False, False]


def test_scores_are_independent_of_batching_and_block_size(network, monkeypatch):
    texts = [text for _, text, _ in labelled_texts(12)] + ["", TOXIC_WORD]
    unbatched_scores = np.concatenate([scores(network, [text]) for text in texts])
    monkeypatch.setattr(convnet, "_POSITIONS_PER_BLOCK", 7)
    assert scores(network, texts) == pytest.approx(unbatched_scores, abs=1e-5)


def test_wider_filters_learn_toxic_phrase_of_benign_words():
    rng, texts = random.Random(0), []
    for n in range(600):
        words = rng.choices([f"w{k}" for k in range(30)], k=12)
        words[4], words[5 if n % 2 else 10] = "sour", "turnip"
        texts.append(" ".join(words))
    labels = np.arange(600) % 2
    model = train(hash_words(pa.array(texts[:500])), labels[:500])
    assert ((scores(model, texts[500:]) > 0.5) == labels[500:]).mean() >= 0.95


def test_calibrated_thresholds_separate_classes_per_language(spark):
    class_scores = {"aa": (0.11, 0.31), "bb": (0.71, 0.95), None: (0.01, 1.0)}
    rows = [
        (lang, label, by_label[label])
        for lang, by_label in class_scores.items()
        for label in (0, 1)
    ] * 10
    rows += [("few", 0, 0.1), ("few", 1, 0.9), ("aa", 0, 0.99)]
    thresholds_df = calibrate_thresholds(
        create_local_dataframe(spark, rows, "lang string, label int, score double")
    )
    assert_same_rows(thresholds_df, [("aa", 0.2), ("bb", 0.82), (None, 0.5)])


def test_edge_case_rows_are_scored_and_preserved(spark):
    examples = labelled_texts(400)
    rows = (
        [(n, text) for n, text, _ in examples]
        + edge_case_documents()
        + [(None, TOXIC_WORD)]
    )
    label_rows = [(n, label) for n, _, label in examples] + [
        (None, 1),
        (1, None),
        (0, 0),
        (9000, 0),
    ]
    docs_df = documents(spark, rows)
    model = fit_toxicity(
        docs_df,
        create_local_dataframe(spark, label_rows, LABEL_SCHEMA),
        training=SHORT_TRAINING,
    )
    scored_pdf = as_pandas(score_toxicity(docs_df, model))
    assert len(scored_pdf) == len(rows) and scored_pdf.score.between(0, 1).all()
    assert scored_pdf[scored_pdf.doc_id.isin([9000, 9001, 9002])].score.nunique() == 1
    assert (
        scored_pdf.threshold.nunique() == 1
        and scored_pdf.threshold[0] != DEFAULT_THRESHOLD
    )
    non_toxic_rows = [row for row in rows if TOXIC_WORD not in (row[1] or "")]
    assert_same_rows(drop_toxic(docs_df, model), with_other_columns(non_toxic_rows))


@pytest.mark.parametrize("constant", [False, True])
def test_save_and_load_preserve_scores_and_predictions(
    spark, network, tmp_path, constant
):
    thresholds_df = create_local_dataframe(
        spark, [("aa", 0.4)], "lang string, threshold double"
    )
    model = ToxicityModel(0.0 if constant else network, thresholds_df)
    save_toxicity(model, str(tmp_path))
    docs_df = documents(spark, [row[:2] for row in labelled_texts(8)], "aa")
    expected = [tuple(row) for row in score_toxicity(docs_df, model).collect()]
    assert_same_rows(
        score_toxicity(docs_df, load_toxicity(spark, str(tmp_path))), expected
    )


def test_training_sample_respects_byte_limit_without_truncating_texts(
    spark, monkeypatch
):
    word_counts = []
    monkeypatch.setattr(
        toxicity, "train", lambda texts, *_: word_counts.extend(map(len, texts)) or 0.5
    )
    rows = [(n, " ".join([f"{n:04}"] * 20)) for n in range(200)] + [
        (200, "big " * 2000)
    ]
    labels_df = create_local_dataframe(
        spark, [(n, n % 2) for n, _ in rows], LABEL_SCHEMA
    )
    fit_toxicity(
        documents(spark, rows), labels_df, SampleLimits(documents=50, text_bytes=3000)
    )
    assert word_counts == [20] * (3000 // 99)


def test_model_fitted_on_empty_input_flags_nothing(spark):
    model = fit_toxicity(
        documents(spark, []), create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert_same_rows(score_toxicity(documents(spark, []), model), [])
    scored_df = score_toxicity(documents(spark, [(1, TOXIC_WORD)], "aa"), model)
    assert_same_rows(scored_df, [(1, 0.0, DEFAULT_THRESHOLD, False)])


def test_held_out_documents_are_classified_accurately(spark, sample):
    scored_pdf = as_pandas(queries.toxicity_scores(spark, sample.folder))
    assert list(scored_pdf.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scored_pdf.doc_id
    ]
    assert (scored_pdf.predicted == (scored_pdf.score >= 0.7)).all()
    train_labels_pdf = as_pandas(queries.load_training_labels(spark, sample.folder))
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(sample.frame("labels"))
    assert not set(train_labels_pdf.doc_id) & set(held_out_pdf.doc_id)
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() >= 0.93
