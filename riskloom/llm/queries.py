"""Queries that run each corpus operator with production settings on a data directory's tables."""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from riskloom.llm.batches import map_batches
from riskloom.llm.decontamination import MatchConfig, find_contamination
from riskloom.llm.expressions import split_words
from riskloom.llm.lines import remove_shared_lines
from riskloom.llm.pieces import encode_pieces
from riskloom.llm.quality import evaluate_quality
from riskloom.llm.sharding import HashRing, assign_shards
from riskloom.llm.simhash import near_duplicate_groups
from riskloom.llm.substrings import remove_repeated_spans
from riskloom.llm.token_files import EncodingConfig, read_tokens, write_tokens
from riskloom.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity, score_toxicity
from riskloom.llm.urls import RULE_SCHEMA, classify_urls
from riskloom.llm.vocabularies import (
    PIECE_BPE,
    WORD_BPE,
    load_piece_model,
    vocabulary_path,
)
from riskloom.queries.tables import table
from riskloom.runtime import create_local_dataframe, scratch_folder
from riskloom.sources import files

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
END_OF_DOCUMENT_ID = 2


def is_held_out() -> Column:
    """Flag a deterministic third of the ids, whose toxicity labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels that are not held out."""
    return table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at the default and per-language thresholds."""
    docs = table(spark, data_dir, "documents")
    return score_toxicity(
        docs, fit_toxicity(docs, load_training_labels(spark, data_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans of 35+ words, reporting the removals and a digest of the remaining words."""
    deduplicated = remove_repeated_spans(
        table(spark, data_dir, "documents"), min_words=35
    )
    digest = sha2(array_join(split_words(col("text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256"), "spans"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and result under cutoffs calibrated per language."""
    evaluated = evaluate_quality(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance <= 3."""
    docs = table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using `URL_RULES`. Pages that match no rule are allowed."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, create_local_dataframe(spark, URL_RULES, RULE_SCHEMA)
    ).drop("url")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks shared with an earlier document and report the deleted line numbers."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_shared_lines(docs, report_as="deleted_lines")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-word benchmark windows and summarise the matched items."""
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, MatchConfig(window_words=10)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        checksums = [
            zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch["ids"]
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, then read them back to report offsets and checksums."""
    tokenizer_json = files.read_text(spark, vocabulary_path(WORD_BPE))
    encoding = EncodingConfig(tokenizer_json, END_OF_DOCUMENT_ID, by_word=True)
    output_dir = scratch_folder(spark, "tokens")
    write_tokens(table(spark, data_dir, "documents"), output_dir, encoding)
    tokens = read_tokens(spark, output_dir)
    return map_batches(
        tokens, _with_checksums, ["doc_id", "start", "n_tokens"], "ids_crc32 bigint"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 shards whose row counts differ by at most one.

    The `law` column reports this balancing strategy as "rows". Because the shard does not depend on
    the id alone, `grown_shard` (the id's shard after adding one more shard) is null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs = table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(docs, HashRing(shards=16)).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = load_piece_model(spark, vocabulary_path(PIECE_BPE))
    return encode_pieces(table(spark, data_dir, "documents"), model)
