"""Small synthetic corpora and shared test helpers."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.runtime import create_local_dataframe

Document = tuple[int | None, str | None]

# Names that collide with the operators' intermediate or output columns.
CLASHING_COLUMNS = (
    "doc row score label draw threshold start end spans blocks n_words fingerprint leader deleted "
    "lines shingle window ids offset part point lane rank stratum kept salt lookup_key count a.b"
).split()


def random_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    syllables = "ka lo mi ñu ré sta Qu ver ing tion".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    )


def edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Return null, empty, blank and very long texts, null and duplicate IDs and a duplicate row."""
    duplicate_row = (first_id + 6, random_text(70_006, 60))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\n\x0b\x0c\r "),
        (first_id + 3, "one"),
        (first_id + 4, "x" * 20_000 + " no\u00a0break 😀 \x00 ÄB"),
        (first_id + 5, "\n".join(random_text(100_000 + i, 20) for i in range(2500))),
        duplicate_row,
        duplicate_row,
        (first_id + 6, random_text(70_007, 50)),
        (None, random_text(70_008, 50)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], lang: str | None = None
) -> DataFrame:
    """Create a three-partition DataFrame from the rows, adding `lang` and `CLASHING_COLUMNS`."""
    docs_df = create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)
    extra_cols = [lit("extra").alias(name) for name in CLASHING_COLUMNS]
    return docs_df.select("*", lit(lang).cast("string").alias("lang"), *extra_cols)


def with_other_columns(rows: Iterable[Document]) -> list[tuple]:
    """Append the default values of the extra columns that `documents` adds to each row."""
    return [(*row, None, *["extra"] * len(CLASHING_COLUMNS)) for row in rows]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(words: Sequence[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def positions_to_spans(positions: Iterable[int]) -> list[dict[str, int]]:
    """Merge consecutive positions into half-open spans."""
    runs = groupby(enumerate(sorted(positions)), key=lambda entry: entry[1] - entry[0])
    runs = ([position for _, position in run] for _, run in runs)
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]
