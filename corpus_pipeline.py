"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage consumes the full output of the previous one. Outputs are checkpointed as Parquet in the
shared folder, so losing an executor recomputes at most part of one stage. All stages except the
last preserve their input columns. Each operator documents how it handles nulls, empty texts and
duplicate rows; empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from riskloom.llm.decontamination import MatchConfig, drop_contaminated
from riskloom.llm.lines import remove_shared_lines
from riskloom.llm.pieces import encode_pieces
from riskloom.llm.queries import load_training_labels
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.toxicity import drop_toxic, fit_toxicity
from riskloom.llm.vocabularies import PIECE_BPE, load_piece_model, vocabulary_path
from riskloom.queries.tables import table
from riskloom.runtime import scratch_folder
from riskloom.sources import files


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop documents at or above threshold.

    Null text is scored as empty text. Duplicate rows are kept or dropped together.
    """
    return drop_toxic(docs, fit_toxicity(docs, load_training_labels(spark, sf_dir)))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document and recompute `n_chars`.

    No rows are dropped. A duplicate document becomes empty, and null text has a null `n_chars`.
    """
    deduped_df = remove_shared_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the lowest id in each SimHash cluster.

    Texts with no words, including null and empty ones, form one cluster. So do duplicate rows.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs, table(spark, sf_dir, "benchmark"), MatchConfig(window_words=10)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids and decode them to verify a lossless round trip.

    Null and empty texts produce no ids.
    """
    return encode_pieces(docs, load_piece_model(spark, vocabulary_path(PIECE_BPE)))


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def _find_completed_attempt(spark: SparkSession, folder: str) -> str | None:
    """Return the first attempt subfolder with a `_SUCCESS` marker, or None."""
    attempt_paths = (f"{folder}/{name}" for name in files.list_folder(spark, folder))
    return next(
        (path for path in attempt_paths if files.exists(spark, f"{path}/_SUCCESS")),
        None,
    )


def resume(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Run the pipeline with stage checkpoints under `folder`, skipping completed stages.

    An interrupted run resumes at its first incomplete stage. The checkpoints are only valid for
    one snapshot of the input, so use a new folder when the documents change.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_path = _find_completed_attempt(spark, f"{folder}/{name}")
        if checkpoint_path is None:
            # Each attempt writes to its own folder, so partial output never needs cleaning up.
            checkpoint_path = f"{folder}/{name}/{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(checkpoint_path)
        docs = spark.read.parquet(checkpoint_path)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, which must also have `labels` and `benchmark`."""
    return resume(spark, sf_dir, scratch_folder(spark, "corpus"))
