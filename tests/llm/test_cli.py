"""Tests for the corpus CLI, including chaining each command's output into the next."""

import json

import pytest

from riskloom.llm.cli import FAILED, main
from riskloom.llm.token_files import read_tokens
from riskloom.llm.vocabularies import PIECE_BPE, WORD_BPE, vocabulary_path
from riskloom.runtime import create_local_dataframe
from tests.llm.corpus import random_text
from tests.llm.test_pipeline import LABELLED_TEXTS, INJECTED_DOCUMENTS, write_tables
from tests.support import assert_same_rows


@pytest.fixture
def call(spark, tmp_path, capsys):
    """Provide a helper that runs a CLI command on an input path and returns its output path."""

    def run(command, source, *options):
        assert (
            main(
                [
                    command,
                    f"--input={source}",
                    f"--output={tmp_path / command}",
                    *options,
                ]
            )
            == 0
        )
        return json.loads(capsys.readouterr().out)["output"]

    return run


@pytest.fixture
def stored(spark, tmp_path):
    def write_parquet(name, rows, schema):
        create_local_dataframe(spark, rows, schema).write.parquet(str(tmp_path / name))
        return tmp_path / name

    return write_parquet


def test_chained_commands_filter_encode_shard_and_decode(spark, tmp_path, call):
    rows = [(n, text) for n, text, _ in LABELLED_TEXTS] + INJECTED_DOCUMENTS
    data_dir = write_tables(tmp_path, rows)
    model_option = f"--model={vocabulary_path(PIECE_BPE)}"
    docs_path = f"{data_dir}/documents.parquet"
    toxicity_model_path = call(
        "fit-toxicity", docs_path, f"--labels={data_dir}/labels.parquet"
    )
    docs_path = call("drop-toxic", docs_path, f"--model={toxicity_model_path}")
    docs_path = call("dedup-documents", docs_path)
    docs_path = call("dedup-lines", docs_path)
    docs_path = call(
        "decontaminate", docs_path, f"--benchmark={data_dir}/benchmark.parquet"
    )
    shard_dir = call("shard", call("encode", docs_path, model_option), "--shards=3")
    assert len(list((tmp_path / "shard").glob("shard=*"))) == 3

    dropped_ids = {n for n, _, toxic in LABELLED_TEXTS if toxic} | {
        1000,
        1004,
        1005,
        9999,
    }
    expected = {n: text for n, text in rows if n not in dropped_ids} | {
        1002: random_text(1003, 30)
    }
    assert_same_rows(
        spark.read.parquet(call("decode", shard_dir, model_option)), expected.items()
    )


def test_options_are_passed_to_operators(spark, call, stored):
    rows = [(1, "a b c d"), (2, "A B C D"), (3, "x b c d")]
    docs_path = stored(
        "docs", [(*row, "web") for row in rows], "doc_id int, text string, site string"
    )
    spans_df = spark.read.parquet(call("dedup-spans", docs_path, "--min-words=3"))
    assert_same_rows(spans_df.select("doc_id", "n_removed"), [(1, 3), (2, 0), (3, 3)])
    components_df = spark.read.parquet(call("dedup-documents", docs_path, "--report"))
    assert_same_rows(
        components_df.select("doc_id", "component_id"), [(1, 1), (2, 1), (3, 3)]
    )
    labels_path = stored("labels", [(1, 1)], "doc_id int, quality int")
    quality_df = spark.read.parquet(
        call("judge-quality", docs_path, f"--labels={labels_path}", "--stratum=site")
    )
    assert_same_rows(quality_df.select("stratum", "kept"), [("web", False)] * 3)
    token_dir = call(
        "write-tokens",
        docs_path,
        f"--tokenizer={vocabulary_path(WORD_BPE)}",
        "--end-id=9",
    )
    assert [row.ids[4:] for row in read_tokens(spark, token_dir).collect()] == [[9]] * 3


def test_loads_url_rules_from_csv(spark, tmp_path, call, stored):
    pages_path = stored(
        "pages", [("http://a.example/x",), ("http://b.example/x",)], "url string"
    )
    (rules_path := tmp_path / "rules.csv").write_text(
        "verdict,host,path\nallow,a.example,\n"
    )
    result = spark.read.parquet(
        call("judge-urls", pages_path, f"--rules={rules_path}", "--default=block")
    )
    assert_same_rows(
        result.select("rule", "verdict"), [("a.example", "allow"), (None, "block")]
    )


def test_does_not_overwrite_existing_output(spark, stored, capsys):
    docs_path = stored("docs", [(1, "a")], "doc_id int, text string")
    assert (
        main(["dedup-lines", f"--input={docs_path}", f"--output={docs_path}"]) == FAILED
    )
    assert "exists already" in capsys.readouterr().err
    assert_same_rows(spark.read.parquet(str(docs_path)), [(1, "a")])
