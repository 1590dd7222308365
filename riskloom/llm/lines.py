"""Remove blocks of lines that a document shares with an earlier document.

Each line, short run of lines and full text is mapped to the earliest document that contains it.
A document therefore has at most a few candidates per line, and a group of duplicates forms a star
rather than a clique. Pairing and alignment use line digests; the texts are only read again to
remove the lines.

The shorter document of a pair (`guest`) is shuffled to the longer one (`host`). The cost of a pair
is thus the length of its guest, regardless of the host's length or number of pairs.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import md5
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_max,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from riskloom.llm.batches import map_batches
from riskloom.llm.documents import (
    select_keyed_rows,
    select_keyed_texts,
    aggregate_for_skew_join,
    unpack_rows,
)
from riskloom.llm.expressions import bind, split_lines, stripped
from riskloom.llm.patience import IndexedLines, find_common_blocks
from riskloom.runtime import materialize_columnar

# A host is replicated to another salt bucket each time its guests total this multiple of its length.
_SALT_BUCKET_SIZE_FACTOR = 8


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for aligning two documents and deleting their common blocks.

    Documents overlap if they share all their lines, or a run of two or more lines with at least
    `least_block_chars` characters, regardless of its frequency. They also overlap if they share a
    rare line, one that occurs at most `rare_occurrences` times in the corpus. An isolated frequent
    line, such as a footer, is not evidence of overlap. Such lines count once those that first occur
    in the same document total `bulk_chars` or half of the later document. Blocks shorter than
    `least_block_chars` may match by chance and are kept, unless they make up the entire later
    document.
    """

    rare_occurrences: int = 20
    bulk_chars: int = 200
    least_block_chars: int = 40


def _compute_line_digests(docs: DataFrame) -> DataFrame:
    """Return one row per document with the `digests` and `lengths` of its stripped lines."""
    lines = transform(split_lines(col("text")), stripped).alias("lines")
    return (
        select_keyed_texts(docs)
        .select("doc", lines)
        .select(
            "doc",
            transform("lines", lambda line: unhex(F.md5(line))).alias("digests"),
            transform("lines", lambda line: F.length(line)).alias("lengths"),
        )
        .dropDuplicates(["doc"])
    )


def _find_shortest_runs(
    lengths: Sequence[int], least_chars: int
) -> set[tuple[int, int]]:
    """Return (start, stop) of the shortest runs that start or end at each line.

    A run has at least `least_chars` characters across two or more non-blank lines. Any passage of
    that size is covered by the runs it contains, so longer runs need no join keys.
    """
    non_blank = [line_number for line_number, length in enumerate(lengths) if length]
    prefix_sums = [0, *accumulate(filter(None, lengths))]
    runs = set()
    for i, line_number in enumerate(non_blank):
        last = max(bisect_left(prefix_sums, prefix_sums[i] + least_chars) - 1, i + 1)
        first = min(
            bisect_right(prefix_sums, prefix_sums[i + 1] - least_chars) - 1, i - 1
        )
        if last < len(non_blank):
            runs.add((line_number, non_blank[last] + 1))
        if first >= 0:
            runs.add((non_blank[first], line_number + 1))
    return runs


def _hash_passage_batches(
    batches: Iterator[pa.RecordBatch], least_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, keys = [], []
        for row_index, line_data in enumerate(zip(batch["digests"], batch["lengths"])):
            digests, lengths = (scalar.as_py() for scalar in line_data)
            runs = _find_shortest_runs(lengths, least_chars)
            doc_keys = {
                md5(b"".join(digests[start:stop])).digest() for start, stop in runs
            }
            # The prefix separates this key from the run keys, so that a duplicate is paired with
            # a document that aligns with it in full.
            doc_keys.add(md5(b"".join([b"whole", *digests])).digest())
            row_indices += [row_index] * len(doc_keys)
            keys += doc_keys
        doc_rows = batch.select(["doc", "doc_lines"]).take(
            pa.array(row_indices, pa.int32())
        )
        yield doc_rows.append_column("digest", pa.array(keys, pa.binary()))


def _compute_passage_digests(line_digests: DataFrame, least_chars: int) -> DataFrame:
    """Compute a `digest` for each non-blank document and for each of its shortest runs."""
    non_blank = line_digests.filter(array_max("lengths") > 0).withColumn(
        "doc_lines", size("lengths")
    )
    hash_passages = partial(_hash_passage_batches, least_chars=least_chars)
    return map_batches(non_blank, hash_passages, ["doc", "doc_lines"], "digest binary")


def _find_overlapping_pairs(
    line_digests: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Pair each `doc` with the `earlier` documents it overlaps, including both line counts."""
    total_chars = aggregate("lengths", lit(0), lambda acc, length: acc + length)
    lines = (
        line_digests.withColumns(
            {"doc_lines": size("lengths"), "doc_chars": total_chars}
        )
        .select(
            "doc", "doc_lines", "doc_chars", inline(arrays_zip("digests", "lengths"))
        )
        .withColumnsRenamed({"digests": "digest", "lengths": "length"})
        .filter("length > 0")
    )
    passages = _compute_passage_digests(
        line_digests, config.least_block_chars
    ).withColumn("is_passage", lit(True))
    keys = lines.unionByName(passages, allowMissingColumns=True)
    source_doc = struct(
        col("doc").alias("earlier"), col("doc_lines").alias("earlier_lines")
    )
    digest_stats = aggregate_for_skew_join(
        keys, ["digest"], occurrences=count("*"), first=F.min(source_doc)
    )
    repeated_digests = digest_stats.filter("occurrences > 1").select(
        "digest", "occurrences", "first.*"
    )
    has_rare_match = F.min("occurrences") <= config.rare_occurrences
    has_bulk_match = F.sum("length") >= least(
        lit(config.bulk_chars), F.max("doc_chars") / 2
    )
    has_passage_match = count_if("is_passage") > 0
    return (
        keys.join(repeated_digests, "digest")
        .filter("doc != earlier")
        .groupBy("doc", "doc_lines", "earlier", "earlier_lines")
        .agg((has_passage_match | has_rare_match | has_bulk_match).alias("is_overlap"))
        .filter("is_overlap")
    )


def _assign_pair_roles(pairs: DataFrame) -> DataFrame:
    """Assign each pair a `host` and a `guest`, with `share` as the guest-to-host length ratio."""
    later_is_host = col("doc_lines") > col("earlier_lines")
    line_count_cols = ("doc_lines", "earlier_lines")
    return pairs.select(
        when(later_is_host, col("doc")).otherwise(col("earlier")).alias("host"),
        when(later_is_host, col("earlier")).otherwise(col("doc")).alias("guest"),
        later_is_host.alias("later_hosts"),
        (least(*line_count_cols) / greatest(*line_count_cols)).alias("share"),
    )


def _lanes(pairs: DataFrame, line_digests: DataFrame) -> DataFrame:
    """Partition line digests by host and salt bucket (`lane`), sorting each host before its guests.

    On guest rows, `doc` is the later document of the pair. A bucket holds about
    `_SALT_BUCKET_SIZE_FACTOR` times its host's line count, which spreads skewed hosts across tasks.
    """
    bucket_counts = aggregate_for_skew_join(
        pairs, ["host"], lanes=ceil(F.sum("share") / _SALT_BUCKET_SIZE_FACTOR)
    )
    bucket_counts = materialize_columnar(bucket_counts)
    hosts = bucket_counts.selectExpr(
        "host", "host as owner", "explode(sequence(0, lanes - 1)) as lane"
    )
    guests = pairs.join(bucket_counts, "host").selectExpr(
        "host", "guest as owner", "pmod(xxhash64(guest), lanes) as lane", "later_hosts"
    )
    return (
        hosts.unionByName(guests, allowMissingColumns=True)
        .join(line_digests.withColumnRenamed("doc", "owner"), "owner")
        .withColumn("is_guest", col("later_hosts").isNotNull())
        .repartition("host", "lane")
        .sortWithinPartitions("host", "lane", "is_guest")
        .withColumn("doc", expr("if(later_hosts, host, owner)"))
        .select("doc", "is_guest", "later_hosts", "digests", "lengths")
    )


def _align_batches(
    batches: Iterator[pa.RecordBatch], least_chars: int
) -> Iterator[pa.RecordBatch]:
    host = None
    for batch in batches:
        row_indices, deleted_lines = [], []
        roles = zip(batch["is_guest"].to_pylist(), batch["later_hosts"].to_pylist())
        line_data = zip(batch["digests"], batch["lengths"])
        for row_index, ((is_guest, later_is_host), (digests, lengths)) in enumerate(
            zip(roles, line_data)
        ):
            char_counts = lengths.values.to_numpy()
            indexed_doc = (
                IndexedLines(digests.as_py()),
                char_counts,
                min(least_chars, char_counts.sum()),
            )
            if not is_guest:
                host = indexed_doc
                continue
            pair = (indexed_doc, host) if later_is_host else (host, indexed_doc)
            (earlier, *_), (later, char_counts, min_block_chars) = pair
            for block in find_common_blocks(earlier, later):
                if char_counts[block.start : block.stop].sum() >= min_block_chars:
                    row_indices += [row_index] * len(block)
                    deleted_lines += block
        docs = batch["doc"].take(pa.array(row_indices, pa.int32()))
        yield pa.record_batch(
            {"doc": docs, "line": pa.array(deleted_lines, pa.int32())}
        )


def _find_lines_to_delete(docs: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each `doc` that has lines to delete, with their line numbers in `deleted`."""
    line_digests = materialize_columnar(_compute_line_digests(docs))
    pairs = materialize_columnar(
        _assign_pair_roles(_find_overlapping_pairs(line_digests, config))
    )
    align = partial(_align_batches, least_chars=config.least_block_chars)
    aligned = map_batches(_lanes(pairs, line_digests), align, ["doc"], "line int")
    return aggregate_for_skew_join(
        aligned, ["doc"], deleted=sort_array(collect_set("line"))
    )


def _drop_lines(text: Column, deleted_lines: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), deleted_lines)
        return array_join(
            transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    return when(deleted_lines.isNull(), text).otherwise(
        bind(split_lines(text), join_remaining_lines)
    )


def remove_shared_lines(
    docs: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    report_as: str | None = None,
) -> DataFrame:
    """Remove blocks of lines that align with an earlier document from each row's `text`.

    Lines are split on line feeds and compared without leading or trailing whitespace. The earliest
    document containing a line always keeps it, and duplicates within a document are not removed.
    `report_as` names a column to add or replace with the zero-based numbers of the deleted lines.

    A duplicate of an earlier text becomes empty, but its row is retained. Null and empty texts are
    unchanged. Null ids sort last, and ties on id are broken by a hash of the text. Rows with the
    same id and text are treated as one document and get the same result. Other columns are
    unchanged, and empty input produces empty output.
    """
    rows = select_keyed_rows(docs).join(
        _find_lines_to_delete(docs, config), "doc", "left"
    )
    text = _drop_lines(col("row.text"), col("deleted"))
    report_cols = {report_as: coalesce("deleted", array())} if report_as else {}
    return unpack_rows(
        rows.withColumn("row", col("row").withField("text", text)), **report_cols
    )
