"""Clean, deduplicate, tokenise and shard a text corpus, one step per command.

Each command reads the table at --input, writes a new directory at --output and prints one line of
JSON. The exit status is 0 on success and 1 if the job could not run.
"""

import argparse
import json
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from riskloom.errors import JobError
from riskloom.llm import decontamination, pieces, simhash, toxicity
from riskloom.llm.decontamination import MatchConfig
from riskloom.llm.lines import OverlapConfig, remove_shared_lines
from riskloom.llm.quality import FalseRejectionBound, evaluate_quality
from riskloom.llm.sharding import HashRing, assign_shards, write_shards
from riskloom.llm.substrings import remove_repeated_spans
from riskloom.llm.token_files import EncodingConfig, FileLayout, write_tokens
from riskloom.llm.toxicity import SampleLimits
from riskloom.llm.urls import classify_urls
from riskloom.llm.vocabularies import load_piece_model
from riskloom.runtime import build_session
from riskloom.sources import files
from riskloom.sources.inputs import read_input

FAILED = 1

# Keyword arguments for `add_argument`, keyed by option name.
Options = dict[str, dict[str, Any]]


class Command(NamedTuple):
    """A subcommand. `run` returns a DataFrame to save as Parquet, or writes its own output."""

    run: Callable[[DataFrame, Namespace], DataFrame | None]
    options: Options


def _required_options(**help_texts: str) -> Options:
    return {
        name: {"required": True, "help": help_text}
        for name, help_text in help_texts.items()
    }


def _optional_options(**defaults: Any) -> Options:
    return {
        name: {
            "type": type(default),
            "default": default,
            "help": "default: %(default)s",
        }
        for name, default in defaults.items()
    }


def _build_settings[Settings](
    settings_cls: type[Settings], given: Namespace
) -> Settings:
    """Build a settings dataclass from the parsed arguments that match its field names."""
    return settings_cls(
        **{field.name: getattr(given, field.name) for field in fields(settings_cls)}
    )


def _fit_toxicity(docs: DataFrame, given: Namespace) -> None:
    """Fit a toxicity model on labelled documents and save it."""
    labels = read_input(docs.sparkSession, given.labels)
    model = toxicity.fit_toxicity(docs, labels, _build_settings(SampleLimits, given))
    toxicity.save_toxicity(model, given.output)


def _drop_toxic(docs: DataFrame, given: Namespace) -> DataFrame:
    """Drop the documents that a saved model classifies as toxic."""
    transform = toxicity.score_toxicity if given.report else toxicity.drop_toxic
    return transform(docs, toxicity.load_toxicity(docs.sparkSession, given.model))


def _evaluate_quality(docs: DataFrame, given: Namespace) -> DataFrame:
    """Evaluate each document against quality thresholds calibrated on labelled documents."""
    labels = read_input(docs.sparkSession, given.labels)
    return evaluate_quality(
        docs,
        labels,
        given.stratum,
        guarantee=_build_settings(FalseRejectionBound, given),
    )


def _classify_urls(pages: DataFrame, given: Namespace) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    return classify_urls(
        pages, read_input(pages.sparkSession, given.rules), given.default
    )


def _dedup_spans(docs: DataFrame, given: Namespace) -> DataFrame:
    """Remove every occurrence of long word sequences that appear more than once."""
    return remove_repeated_spans(docs, given.min_words)


def _dedup_lines(docs: DataFrame, given: Namespace) -> DataFrame:
    """Remove blocks of lines that also appear in an earlier document."""
    return remove_shared_lines(docs, _build_settings(OverlapConfig, given))


def _dedup_documents(docs: DataFrame, given: Namespace) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    transform = (
        simhash.near_duplicate_groups if given.report else simhash.drop_near_duplicates
    )
    return transform(docs, given.shingle_words, given.max_distance)


def _decontaminate(docs: DataFrame, given: Namespace) -> DataFrame:
    """Drop the documents that contain benchmark text."""
    benchmark = read_input(docs.sparkSession, given.benchmark)
    config = _build_settings(MatchConfig, given)
    if given.report:
        return decontamination.find_contamination(docs, benchmark, config)
    return decontamination.drop_contaminated(docs, benchmark, config)


def _encode(docs: DataFrame, given: Namespace) -> DataFrame:
    """Encode texts as SentencePiece ids."""
    return pieces.encode_pieces(docs, load_piece_model(docs.sparkSession, given.model))


def _decode(encoded: DataFrame, given: Namespace) -> DataFrame:
    """Decode SentencePiece ids into texts."""
    return pieces.decode_pieces(
        encoded, load_piece_model(encoded.sparkSession, given.model)
    )


def _write_tokens(docs: DataFrame, given: Namespace) -> None:
    """Write the token ids of all documents as indexed ORC files."""
    tokenizer_json = files.read_text(docs.sparkSession, given.tokenizer)
    encoding = EncodingConfig(tokenizer_json, given.end_id, given.by_word)
    write_tokens(docs, given.output, encoding, _build_settings(FileLayout, given))


def _shard(rows: DataFrame, given: Namespace) -> None:
    """Partition the rows into balanced shards, one directory per shard."""
    write_shards(
        assign_shards(rows, _build_settings(HashRing, given), given.keys.split(",")),
        given.output,
    )


_PATH_OPTIONS = _required_options(
    input="a catalog table, Parquet or ORC", output="a folder that does not exist"
)
_PIECE_MODEL_OPTIONS = _required_options(model="a SentencePiece model file")
_REPORT_OPTIONS = {
    "report": {
        "action": "store_true",
        "help": "drop nothing; write each row's findings",
    }
}
_ENCODING_OPTIONS = _required_options(
    tokenizer="a JSON file of the tokenizers library"
) | {
    "end_id": {"type": int, "required": True, "help": "the id that ends each document"},
    "by_word": {
        "action": "store_true",
        "help": "faster, for tokenizers that drop white space",
    },
}

COMMANDS = {
    "fit-toxicity": Command(
        _fit_toxicity,
        _required_options(labels="doc_id and toxic")
        | _optional_options(**asdict(SampleLimits())),
    ),
    "drop-toxic": Command(
        _drop_toxic,
        _required_options(model="what fit-toxicity wrote") | _REPORT_OPTIONS,
    ),
    "judge-quality": Command(
        _evaluate_quality,
        _required_options(labels="doc_id and quality")
        | _optional_options(stratum="lang", **asdict(FalseRejectionBound())),
    ),
    "judge-urls": Command(
        _classify_urls,
        _required_options(rules="verdict, host and path")
        | _optional_options(default="allow"),
    ),
    "dedup-spans": Command(_dedup_spans, _optional_options(min_words=35)),
    "dedup-lines": Command(_dedup_lines, _optional_options(**asdict(OverlapConfig()))),
    "dedup-documents": Command(
        _dedup_documents,
        _optional_options(shingle_words=3, max_distance=3) | _REPORT_OPTIONS,
    ),
    "decontaminate": Command(
        _decontaminate,
        _required_options(benchmark="item_id and text")
        | _optional_options(**asdict(MatchConfig()))
        | _REPORT_OPTIONS,
    ),
    "encode": Command(_encode, _PIECE_MODEL_OPTIONS),
    "decode": Command(_decode, _PIECE_MODEL_OPTIONS),
    "write-tokens": Command(
        _write_tokens, _ENCODING_OPTIONS | _optional_options(**asdict(FileLayout()))
    ),
    "shard": Command(_shard, _optional_options(keys="doc_id", **asdict(HashRing()))),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (run, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        for flag, kwargs in (_PATH_OPTIONS | options).items():
            subparser.add_argument(f"--{flag.replace('_', '-')}", **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    spark = build_session(f"riskloom.llm {args.command}")
    try:
        if files.exists(spark, args.output):
            raise JobError(f"{args.output} exists already; choose a new folder")
        result = COMMANDS[args.command].run(read_input(spark, args.input), args)
        if result is not None:
            result.write.parquet(args.output)
    except JobError as error:
        print(f"riskloom.llm {args.command}: {error}", file=sys.stderr)
        return FAILED
    print(
        json.dumps(
            {"command": args.command, "output": files.qualify_path(spark, args.output)}
        )
    )
    return 0
