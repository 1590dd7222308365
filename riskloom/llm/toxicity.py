"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The network is trained on a bounded sample of the labelled documents. All remaining labelled
documents are used to calibrate the thresholds. Scoring is one pass over full texts with no shuffle.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    percentile_approx,
    pmod,
    sequence,
    when,
    xxhash64,
)

from riskloom.errors import MissingInputError
from riskloom.llm.batches import map_batches, limit_arrow_batch_size
from riskloom.llm.convnet import ConvNet, TrainingConfig, hash_words, train
from riskloom.llm.documents import binary_labels, select_keyed_rows
from riskloom.llm.words import slice_batches
from riskloom.operators.joins import first_per_key, lookup_join, broadcast_if_small
from riskloom.runtime import create_local_dataframe, materialize
from riskloom.schema import require_columns
from riskloom.sources import files

DEFAULT_THRESHOLD = 0.7

_THRESHOLD_STEPS = 50
# Hold out one in N labelled texts so that even small label sets have calibration data.
_CALIBRATION_INTERVAL = 5


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text bytes for the training sample."""

    documents: int = 20_000
    text_bytes: int = 32 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A trained `network` (a constant score for single-class labels) and thresholds by `lang`."""

    network: ConvNet | float
    thresholds: DataFrame


def toxicity_score(network: ConvNet | float, text: Column) -> Column:
    """Return the probability that a text is toxic. The score depends only on the text."""
    if not isinstance(network, ConvNet):
        return lit(network)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        scores = [network.probabilities(hash_words(batch["text"])) for batch in batches]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return score(make_valid_utf8(text))


def _join_labels(docs: DataFrame, labels: DataFrame, seed: int) -> DataFrame:
    """Join texts to labels, adding a sampling hash (`draw`) and training eligibility (`may_fit`).

    Duplicate texts share the same hash.
    """
    doc_labels = broadcast_if_small(binary_labels(labels, "toxic"))
    labelled = docs.select("doc_id", "lang", "text").join(doc_labels, "doc_id")
    hashed = labelled.withColumn("draw", xxhash64(lit(seed), "text"))
    return hashed.withColumn("may_fit", pmod("draw", lit(_CALIBRATION_INTERVAL)) > 0)


def _select_sample_keys(labelled: DataFrame, limits: SampleLimits) -> DataFrame:
    """Select the lowest eligible sampling hashes whose texts together stay within `limits`."""
    sizes = (
        labelled.filter("may_fit")
        .select("draw", octet_length("text").alias("size"))
        .fillna(0)
    )
    eligible = sizes.filter(col("size") <= limits.text_bytes).distinct()
    candidates = eligible.orderBy("draw").limit(limits.documents).collect()
    running_bytes = accumulate(row.size for row in candidates)
    keys = [
        (row.draw,)
        for row, total in zip(candidates, running_bytes)
        if total <= limits.text_bytes
    ]
    return broadcast(create_local_dataframe(labelled.sparkSession, keys, "draw bigint"))


def _hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield batch.drop_columns("text").append_column(
            "words", hash_words(batch["text"])
        )


def _fit_network(sample: DataFrame, training: TrainingConfig) -> ConvNet | float:
    texts = sample.select("draw", "label", make_valid_utf8("text").alias("text"))
    deduplicated = first_per_key(texts, ["draw"], [desc("label")])
    hashed = map_batches(
        deduplicated, _hash_texts, ["draw", "label"], "words array<bigint>"
    )
    table = hashed.toArrow().sort_by("draw")
    labels = table["label"].to_numpy()
    if len(np.unique(labels)) < 2:
        return float(labels.max(initial=0))
    (words,) = table.combine_chunks()["words"].chunks
    pa.default_memory_pool().release_unused()
    return train(words, labels, training)


def calibrate_thresholds(scored: DataFrame, min_per_class: int = 10) -> DataFrame:
    """Find the `threshold` on `score` that minimises errors against `label` for each `lang`.

    Thresholds are multiples of 0.02; ties are broken by taking the median. Languages with fewer
    than `min_per_class` rows in either class are omitted. Null is treated as its own language.
    """
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    histogram = scored.groupBy("lang", "label", score_bin.alias("step")).count()
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    is_toxic = col("label") == 1

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    error_counts = candidates.groupBy("lang", "cut").agg(
        count_where((col("step") >= col("cut")) != is_toxic).alias("errors"),
        least(count_where(is_toxic), count_where(~is_toxic)).alias("smaller_class"),
    )
    return (
        error_counts.filter(col("smaller_class") >= min_per_class)
        .withColumn("fewest", F.min("errors").over(Window.partitionBy("lang")))
        .filter("errors = fewest")
        .groupBy("lang")
        .agg((percentile_approx("cut", 0.5) / _THRESHOLD_STEPS).alias("threshold"))
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train and calibrate a model on `docs` (doc_id, text, lang) and `labels` (doc_id, toxic).

    Rows with a null id or label are ignored, and conflicting labels resolve to "toxic". Duplicate
    texts are used once in training and never appear in both the training and calibration sets. If
    the sample has only one class, every text scores as that class; with no labels, the score is 0.
    """
    require_columns(docs, ["doc_id", "text", "lang"], "the table of documents")
    labelled = _join_labels(docs, labels, training.seed)
    sample_keys = _select_sample_keys(labelled, limits)
    network = _fit_network(labelled.join(sample_keys, "draw", "left_semi"), training)
    holdout = labelled.join(sample_keys, "draw", "left_anti")
    scored = holdout.select(
        "lang", "label", toxicity_score(network, col("text")).alias("score")
    )
    return ToxicityModel(network, materialize(calibrate_thresholds(scored)))


def save_toxicity(model: ToxicityModel, folder: str) -> None:
    """Write a model to a new `folder` as two Parquet tables: `thresholds`, then `network`."""
    if isinstance(model.network, ConvNet):
        archive = io.BytesIO()
        np.savez(archive, **vars(model.network))
        network_row = (archive.getvalue(), None)
    else:
        network_row = (None, model.network)
    spark = model.thresholds.sparkSession
    model.thresholds.write.parquet(f"{folder}/thresholds")
    network = create_local_dataframe(
        spark, [network_row], "weights binary, constant double"
    )
    network.write.parquet(f"{folder}/network")


def load_toxicity(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load a model written by `save_toxicity`. It reproduces the scores and verdicts exactly."""
    if not files.exists(spark, f"{folder}/network"):
        raise MissingInputError(f"there is no toxicity model in {folder}")
    weights, constant = spark.read.parquet(f"{folder}/network").first()
    network = constant if weights is None else ConvNet(**np.load(io.BytesIO(weights)))
    return ToxicityModel(network, spark.read.parquet(f"{folder}/thresholds"))


def _score_with_thresholds(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    require_columns(docs, ["lang"], "the table of documents")
    limit_arrow_batch_size(docs.sparkSession)
    with_thresholds = lookup_join(
        select_keyed_rows(docs).select("row", "row.lang"), model.thresholds, ["lang"]
    )
    return with_thresholds.select(
        "row",
        toxicity_score(model.network, col("row.text")).alias("score"),
        coalesce("threshold", lit(DEFAULT_THRESHOLD)).alias("threshold"),
    ).withColumn("rejected", col("score") >= col("threshold"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's doc_id, score, language threshold and `rejected` (score >= threshold).

    Null text is scored as empty text, and uncalibrated languages use `DEFAULT_THRESHOLD`.
    Duplicate rows are preserved and other columns are ignored. Empty input returns no rows.
    """
    return _score_with_thresholds(docs, model).select(
        "row.doc_id", "score", "threshold", "rejected"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows that `score_toxicity` rejects, leaving all columns unchanged."""
    return _score_with_thresholds(docs, model).filter("not rejected").select("row.*")
