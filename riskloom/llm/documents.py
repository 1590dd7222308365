"""Document keys and shared DataFrame helpers for document tables.

A document table has `doc_id` and `text` columns; either may be null. Together they form the
document's key, so rows that match on both are duplicates, while rows that share only an id are
different documents. Documents are ordered by id, with nulls last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftrightunsigned, struct, when, xxhash64

from riskloom.operators.joins import anti_join
from riskloom.schema import quoted, require_columns


def _document_key(docs: DataFrame) -> Column:
    """Build the document key column `doc`, which is never null and sorts by id."""
    require_columns(docs, ["doc_id", "text"], "the table of documents")
    id_is_null = col("doc_id").isNull()
    text_hash = xxhash64("text")
    # With an id present, 32 hash bits are enough to distinguish texts and reduce shuffle size.
    text_hash = when(id_is_null, text_hash).otherwise(shiftrightunsigned(text_hash, 32))
    key = struct(id_is_null, "doc_id", text_hash)
    # Match the schema the key has when read back from files, so that joins need no cast.
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return key.cast(
        f"struct<lacks_id: boolean, doc_id: {id_type}, text_hash: bigint>"
    ).alias("doc")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the `doc` key and `text`."""
    return docs.select(_document_key(docs), "text")


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the `doc` key and nest all columns in a `row` struct to avoid name collisions."""
    return docs.select(_document_key(docs), struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the unchanged rows of `docs` whose key is not in the `doc` column of `excluded_docs`."""
    return anti_join(
        select_keyed_rows(docs), aggregate_for_skew_join(excluded_docs, ["doc"])
    ).select("row.*")


def unpack_rows(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the `row` struct and append `new_columns`, which replace columns of the same name."""
    retained_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return df.select(
        *(f"row.{quoted(name)}" for name in retained_names),
        *(column.alias(name) for name, column in new_columns.items()),
    )


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping nulls and resolving conflicts to 1."""
    require_columns(labels, ["doc_id", column], "the table of labels")
    binarised = labels.select(
        "doc_id", (col(column).cast("int") > 0).cast("int").alias("label")
    )
    return aggregate_for_skew_join(binarised.dropna(), ["doc_id"], label=F.max("label"))


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row per key with optional aggregates, for joining to a table with skewed keys.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from an exchange. Grouping by a struct of the keys forces a new exchange after the aggregation.
    """
    agg_exprs = (column.alias(name) for name, column in aggregates.items())
    aggregated = df.groupBy(struct(*keys).alias("grouping")).agg(count("*"), *agg_exprs)
    return aggregated.select("grouping.*", *aggregates)


def merge_spans(
    spans: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Merge overlapping or adjacent half-open spans (`start`, `end`) for each key.

    The keys must include the document, so that its length bounds how much a task has to sort.
    """
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "opens", when(col("start") <= prev_max_end, 0).otherwise(1)
    )
    island_id = F.sum("opens").over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    all_aggregates = {"start": F.min("start"), "end": F.max("end"), **aggregates}
    return (
        flagged_spans.withColumn("island", island_id)
        .groupBy(*keys, "island")
        .agg(*(column.alias(name) for name, column in all_aggregates.items()))
        .drop("island")
    )
