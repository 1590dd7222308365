"""Load tokenizer files from any file system that Spark can read."""

import os

from pyspark.sql import SparkSession

from riskloom.errors import JobError
from riskloom.llm.piece_model import PieceModel, parse_piece_model
from riskloom.sources import files

WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to `filename` in `directory`, which defaults to the local TOKENIZER_DIR."""
    if directory is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise JobError(f"set TOKENIZER_DIR to the folder that holds {filename}")
        directory = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return f"{directory.rstrip('/')}/{filename}"


def load_piece_model(spark: SparkSession, path: str) -> PieceModel:
    """The SentencePiece model in a file."""
    return parse_piece_model(files.read_bytes(spark, path))
