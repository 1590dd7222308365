import random
import struct
import zlib
from itertools import accumulate

import pyarrow.orc
import pytest
from pyspark.sql.functions import spark_partition_id

from riskloom.errors import JobError, MissingInputError
from riskloom.llm import queries
from riskloom.llm.token_files import (
    EncodingConfig,
    FileLayout,
    read_tokens,
    write_tokens,
)
from riskloom.llm.vocabularies import WORD_BPE, vocabulary_path
from riskloom.llm.word_ids import WordEncoder, encode_texts
from riskloom.sources import files
from tests.llm.corpus import documents, edge_case_documents, random_text
from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    "It's 'S  3.14 e\u0301 \u0301e ΟΔΟΣ İ ΟΔΟΣ.",
    "a<|endoftext|>b <|startoftext|>",
    "wide\u2003space\u0085next\u2028line\x1cfile \u00a0 \u200b",
]


def load_encoding(spark, name=WORD_BPE, by_word=True):
    return EncodingConfig(files.read_text(spark, vocabulary_path(name)), 2, by_word)


def reference_token_ids(encoding, texts):
    encoded_texts = encoding.tokenizer().encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [[*encoded.ids, 2] for encoded in encoded_texts]


def test_word_encoder_fast_path_matches_tokenizer(spark):
    rng = random.Random(0)
    tokenizer = load_encoding(spark).tokenizer()
    characters = [
        *"aesStT" * 30,
        *".,'!" * 8,
        *map(chr, range(0x21, 0x100)),
        "\u0301",
        "\u030c",
    ]
    words = [
        "".join(rng.choices(characters, k=rng.randint(1, 7))) for _ in range(20_000)
    ]
    assert WordEncoder(tokenizer)(words) == encode_texts(tokenizer, words)


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_BPE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, name, by_word):
    encoding = load_encoding(spark, name, by_word)
    rows = [
        (-n, text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] + edge_case_documents()
    write_tokens(
        documents(spark, rows),
        str(tmp_path),
        encoding,
        FileLayout(part_text_bytes=100_000),
    )
    actual = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    doc_ids = [doc_id for doc_id, _ in rows]
    assert [row.doc_id for row in actual] == sorted(
        doc_ids, key=lambda n: (n is None, n or 0)
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    assert all(row.n_tokens == len(row.ids) for row in actual)
    expected = zip(doc_ids, reference_token_ids(encoding, [text for _, text in rows]))
    assert_same_rows(
        read_tokens(spark, str(tmp_path)).select("doc_id", "ids"), expected
    )


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory):
    """Create a token store with one multi-stripe ORC file holding the even doc IDs below 12,000."""
    folder = tmp_path_factory.mktemp("striped")
    docs_df = documents(spark, [(2 * n, random_text(n, 15)) for n in range(6000)])
    layout = FileLayout(stripe_bytes=1 << 16, bloom_false_positives=1e-6)
    write_tokens(docs_df, str(folder), load_encoding(spark), layout)
    return folder


def test_stripes_of_single_file_are_read_in_parallel(spark, striped):
    (path,) = striped.glob("tokens/*.orc")
    assert pyarrow.orc.ORCFile(path).nstripes > 2
    assert pyarrow.orc.ORCFile(path).read()["doc_id"].to_pylist() == list(
        range(0, 12_000, 2)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", path.stat().st_size // 4)
    assert (
        read_tokens(session, str(striped))
        .select(spark_partition_id())
        .distinct()
        .count()
        > 2
    )


@pytest.mark.parametrize(("doc_id", "most_rows"), [(5000, 1000), (5001, 0)])
def test_indexes_and_bloom_filters_prune_scanned_rows(
    spark, striped, doc_id, most_rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    tokens_df = read_tokens(session, str(striped), [doc_id])
    assert len(tokens_df.collect()) == min(most_rows, 1)
    scan = tokens_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= most_rows


def test_empty_input_creates_empty_store(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_tokens(spark, str(tmp_path))
    write_tokens(documents(spark, []), str(tmp_path), load_encoding(spark))
    assert_same_rows(read_tokens(spark, str(tmp_path)), [])


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(JobError, match="white space"):
        write_tokens(
            documents(spark, []),
            str(tmp_path),
            load_encoding(spark, "byte_bpe_50k.json"),
        )


def test_query_matches_full_text_tokenization(spark, sample):
    docs_pdf = sample.frame("documents").sort_values("doc_id")
    token_ids = reference_token_ids(load_encoding(spark), docs_pdf.text)
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in token_ids]
    expected = zip(
        docs_pdf.doc_id,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert_same_rows(queries.token_store(spark, sample.folder), expected)
