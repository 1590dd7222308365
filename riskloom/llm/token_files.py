"""ORC storage for token ids in document order, supporting parallel scans and document lookups.

A token store is a folder with two tables. `tokens` has one row per document, with files and stripes
sorted by doc_id; ORC run-length encodes the integers and keeps a row index with a Bloom filter on
doc_id. `parts` has one row per file, with its starting token offset. It is written last, so a store
without it is incomplete.
"""

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    spark_partition_id,
)
from tokenizers import Tokenizer

from riskloom.errors import JobError, MissingInputError
from riskloom.llm.batches import map_batches
from riskloom.llm.documents import select_keyed_texts
from riskloom.llm.word_cache import CACHED_SLICE_BYTES, TOKEN_IDS_TYPE, WordCache
from riskloom.llm.word_ids import WordEncoder, encode_texts
from riskloom.llm.words import SLICE_BYTES, Words, slice_batches, to_utf8_bytes
from riskloom.runtime import create_local_dataframe
from riskloom.sources import files

# Bounds the `parts` table, which readers broadcast. A larger corpus gets larger files.
MAX_PARTS = 1 << 20


@dataclass(frozen=True)
class EncodingConfig:
    """A tokenizer in the `tokenizers` library's JSON format, and the end-of-document token id.

    `by_word` is for tokenizers that split on whitespace and discard it. Each distinct word is then
    encoded once per task, which produces the same ids several times faster.
    """

    tokenizer_json: str
    end_id: int
    by_word: bool = False

    def tokenizer(self) -> Tokenizer:
        """Load the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


@dataclass(frozen=True)
class FileLayout:
    """ORC layout settings: input text bytes per file, stripe size and row index stride."""

    part_text_bytes: int = 256 << 20
    stripe_bytes: int = 16 << 20
    index_stride: int = 1000
    bloom_false_positives: float = 0.01

    def orc_options(self) -> dict[str, str]:
        """Return the ORC writer options. Format 0.12 enables RLE v2 integer encoding."""
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": "1",
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.index_stride),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def _encode_part(
    batches: Iterator[pa.RecordBatch], encoding: EncodingConfig
) -> Iterator[pa.RecordBatch]:
    """Tokenize the rows of one file. `offset` is each document's token offset within the file."""
    tokenizer, token_offset = encoding.tokenizer(), 0
    cache = WordCache(WordEncoder(tokenizer))
    for batch in slice_batches(
        batches, size=CACHED_SLICE_BYTES if encoding.by_word else SLICE_BYTES
    ):
        if encoding.by_word:
            words = Words.of(to_utf8_bytes(batch["text"]))
            ids = cache.encode(words.to_arrow(), words.bounds)
        else:
            texts = batch["text"].fill_null("").to_pylist()
            ids = pa.array(encode_texts(tokenizer, texts), TOKEN_IDS_TYPE)
        offsets = ids.offsets.to_numpy()
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], encoding.end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "offset": token_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), terminated_ids
                ),
            }
        )
        token_offset += len(terminated_ids)


def _choose_part_count(texts: DataFrame, layout: FileLayout) -> int:
    """Choose a partition count from the target file size, increasing it to use idle cores."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    cores = texts.sparkSession.sparkContext.defaultParallelism
    usable_cores = min(cores, math.ceil(text_bytes / SLICE_BYTES))
    return min(
        max(math.ceil(text_bytes / layout.part_text_bytes), usable_cores, 1), MAX_PARTS
    )


def write_tokens(
    docs: DataFrame,
    folder: str,
    encoding: EncodingConfig,
    layout: FileLayout = FileLayout(),
) -> None:
    """Tokenize each text in full, append `end_id`, and write a token store to a new `folder`.

    A null or empty text encodes to just `end_id`. Null document ids sort last, ties are broken by
    text hash, and duplicate rows are preserved. Other columns are ignored. Empty input produces an
    empty store.
    """
    if encoding.by_word and not WordEncoder(encoding.tokenizer()).matches_whole_texts():
        raise JobError(
            "this tokenizer's ids depend on white space; do not encode it by word"
        )
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    # Including the input partition id lets a heavily duplicated document span range partitions.
    ordered = (
        texts.withColumn("read_by", spark_partition_id())
        .repartitionByRange(_choose_part_count(texts, layout), "doc", "read_by")
        .sortWithinPartitions("doc")
        .select("doc.doc_id", make_valid_utf8("text").alias("text"))
    )
    output_schema = "offset bigint, n_tokens bigint, ids array<int>"
    tokens = map_batches(
        ordered, partial(_encode_part, encoding=encoding), ["doc_id"], output_schema
    )
    with_part_id = tokens.withColumn("part", spark_partition_id())
    with_part_id.write.options(**layout.orc_options()).orc(f"{folder}/tokens")

    token_counts = spark.read.orc(f"{folder}/tokens").groupBy("part").sum("n_tokens")
    part_sizes = dict(sorted(token_counts.collect()))
    part_offsets = zip(part_sizes, accumulate(part_sizes.values(), initial=0))
    parts = create_local_dataframe(spark, part_offsets, "part int, part_start bigint")
    parts.coalesce(1).write.orc(f"{folder}/parts")


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: Collection | None = None
) -> DataFrame:
    """Read doc_id, `start` (the global token offset), n_tokens and `ids` from a token store.

    Tasks read separate stripes. `doc_ids`, like any later filter on doc_id, is pushed down to the
    reader, which skips files, stripes and row groups using their statistics and Bloom filters.
    """
    if not files.exists(spark, f"{folder}/parts"):
        raise MissingInputError(f"there is no finished token store in {folder}")
    tokens = spark.read.orc(f"{folder}/tokens")
    if doc_ids is not None:
        tokens = tokens.filter(col("doc_id").isin(list(doc_ids)))
    with_offsets = tokens.join(broadcast(spark.read.orc(f"{folder}/parts")), "part")
    return with_offsets.selectExpr(
        "doc_id", "part_start + offset as start", "n_tokens", "ids"
    )
