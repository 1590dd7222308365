"""Data profiling for wide loan tables. Each profile covers all its columns in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnan,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    nanvl,
    posexplode,
    sort_array,
    struct,
    substring_index,
    when,
    xxhash64,
)

from riskloom.functions.outcomes import default_label
from riskloom.operators.joins import union_all
from riskloom.operators.ordering import (
    median_from_running_totals,
    range_edges,
    running_totals,
    with_range,
)
from riskloom.operators.preparation import labelled
from riskloom.operators.roc import auc_from_counts, pair_count
from riskloom.operators.wide import (
    melt,
    melt_by_type,
    complete_column_profile,
    string_at,
)
from riskloom.runtime import run_concurrently, create_local_dataframe, materialize
from riskloom.schema import (
    FLOATING_TYPES,
    INTEGER_TYPES,
    NUMERIC_TYPES,
    columns_of_type,
    feature_columns,
)

# A column with at most this many distinct values is discrete or categorical.
LOW_CARDINALITY_THRESHOLD = 10

# 2^14 HyperLogLog registers give a standard error of 0.8%; small counts are nearly exact.
_SKETCH_BITS = 14

# A KLL sketch of this size estimates the median with a rank error of about 0.1%.
_QUANTILE_SKETCH_SIZE = 2000


def table_shape(loans: DataFrame) -> DataFrame:
    """Return one row with `n_rows`, distinct `n_loans`, `n_columns`, `n_numeric` and `n_text`."""
    return loans.agg(
        count("*").alias("n_rows"),
        count_distinct("id").alias("n_loans"),
        lit(len(loans.columns)).alias("n_columns"),
        lit(len(columns_of_type(loans, NUMERIC_TYPES))).alias("n_numeric"),
        lit(len(columns_of_type(loans, ["string"]))).alias("n_text"),
    )


def default_rates(loans: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return `n_rows`, `n_labelled`, `n_defaults` and labelled rows' `default_rate` per group."""
    label = default_label()
    return loans.groupBy(*groups).agg(
        count("*").alias("n_rows"),
        count(label).alias("n_labelled"),
        count_if(label == 1).alias("n_defaults"),
        avg(label).alias("default_rate"),
    )


def loss_counts(loans: DataFrame) -> DataFrame:
    """Return `label`, `n_loans`, `n_label_loans` and `count_rank` by frequency per known `loss`."""
    n_loans, label = col("n_loans"), col("label")
    counts = labelled(loans).groupBy("loss", "label").agg(count("*").alias("n_loans"))
    counts = materialize(counts).withColumns(
        {"losses": lit(1), "defaults": label * n_loans}
    )
    # atan(loss) / 4 spans less than 1, so a single key orders by descending count, then by loss.
    bucketed = with_range(counts, atan("loss") / 4 - n_loans)
    totals = running_totals(
        bucketed, [], [n_loans.desc(), "loss"], ["losses", "defaults", "n_loans"]
    )
    defaults = col("defaults_total")
    label_total = when(label == 1, defaults).otherwise(col("n_loans_total") - defaults)
    return totals.select(
        "loss",
        "label",
        "n_loans",
        label_total.alias("n_label_loans"),
        col("losses_so_far").cast("int").alias("count_rank"),
    )


def column_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact `n_null`, `n_nan`, `n_na` (literal "NA") and `n_distinct` per `column_name`."""
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    profiles = [
        melted.groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            count_rows_where(value.isNull()).alias("n_null"),
            count_rows_where(isnan(value) if dtype == "double" else lit(False)).alias(
                "n_nan"
            ),
            count_rows_where(value == "NA" if dtype == "string" else lit(False)).alias(
                "n_na"
            ),
            count(value).alias("n_distinct"),
        )
        for dtype, melted in melt_by_type(df, columns).items()
    ]
    return complete_column_profile(union_all(profiles), columns, "column_name")


def approximate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact `n_values` and `n_distinct_approx` per column, shuffling only sketches."""
    value_hash = when(col("value").isNotNull(), xxhash64("value")).alias("fingerprint")
    melted_dfs = melt_by_type(df, columns).values()
    sketch = hll_sketch_agg("fingerprint", _SKETCH_BITS)
    profile = (
        union_all(melted.select("column_no", value_hash) for melted in melted_dfs)
        .groupBy("column_no")
        .agg(
            count("fingerprint").alias("n_values"),
            hll_sketch_estimate(sketch).alias("n_distinct_approx"),
        )
    )
    return complete_column_profile(profile, columns, "column_name")


def column_kinds(
    df: DataFrame,
    id_columns: Sequence[str] = ("id",),
    few_values: int = LOW_CARDINALITY_THRESHOLD,
    discrete_types: Sequence[str] = ("int",),
) -> DataFrame:
    """Return `data_type`, `n_distinct` (where relevant) and `kind` per `column_name`.

    Columns with at most `few_values` distinct values are `categorical` if they are strings and
    `discrete` if their type is in `discrete_types`. Other numeric columns are `continuous`.
    ID columns and all remaining columns are `other`.
    """
    counts = column_counts(df, columns_of_type(df, ["string", *discrete_types]))
    schema_df = create_local_dataframe(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )
    data_type = col("data_type")
    is_low_cardinality = col("n_distinct") <= few_values
    kind = (
        when(col("column_name").isin(list(id_columns)), "other")
        .when(
            is_low_cardinality,
            when(data_type == "string", "categorical").otherwise("discrete"),
        )
        .when(substring_index(data_type, "(", 1).isin(*NUMERIC_TYPES), "continuous")
        .otherwise("other")
    )
    profile = schema_df.join(counts, "column_name", "left")
    return profile.select("column_name", "data_type", "n_distinct", kind.alias("kind"))


def discrete_value_counts(
    loans: DataFrame, few_values: int = LOW_CARDINALITY_THRESHOLD
) -> DataFrame:
    """Return `n_loans` and `default_rate` per discrete or categorical `feature` and `value_text`.

    Approximate counts first exclude clearly high-cardinality features to avoid shuffling them.
    """
    approx_counts = approximate_distinct_counts(
        loans, feature_columns(loans, ["int", "string"])
    )
    candidates = approx_counts.filter(col("n_distinct_approx") <= 2 * few_values + 10)
    features = [row.column_name for row in candidates.collect()]
    melted_dfs = melt_by_type(
        loans, features, keep=[default_label().alias("label")]
    ).values()
    counts = materialize(
        union_all(
            melted.filter(col("value").isNotNull())
            .groupBy("column_no", "value")
            .agg(count("*").alias("n_loans"), avg("label").alias("default_rate"))
            .withColumn("value", col("value").cast("string"))
            for melted in melted_dfs
        )
    )
    # At most one row per column of the table, so it is safe to broadcast.
    discrete = counts.groupBy("column_no").count().filter(col("count") <= few_values)
    return counts.join(broadcast(discrete), "column_no", "left_semi").select(
        string_at(features).alias("feature"),
        col("value").alias("value_text"),
        "n_loans",
        "default_rate",
    )


def _melt_with_nan_as_null(loans: DataFrame, features: Sequence[str]) -> DataFrame:
    return melt(loans, features, "double").withColumn(
        "value", nanvl("value", lit(None))
    )


def feature_summary(loans: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return exact `n_values`, `min_value`, `max_value`, `median_value` per numeric `feature`."""
    melted = _melt_with_nan_as_null(loans, features)
    counts = melted.groupBy("column_no", "value").agg(count("value").alias("rows"))
    bucketed = with_range(counts, col("value"), range_edges(melted, col("value")))
    summary = (
        running_totals(bucketed, ["column_no"], ["value"], ["rows"])
        .groupBy("column_no")
        .agg(
            F.sum("rows").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            median_from_running_totals("value", "rows").alias("median_value"),
        )
    )
    return complete_column_profile(summary, features, "feature")


def approximate_feature_summary(loans: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute `feature_summary` with `median_approx` instead, in one pass shuffling only sketches."""
    sketch = kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE)
    median = kll_sketch_get_quantile_double(sketch, lit(0.5))
    summary = (
        _melt_with_nan_as_null(loans, features)
        .filter(col("value").isNotNull())
        .groupBy("column_no")
        .agg(
            count("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            median.alias("median_approx"),
        )
    )
    return complete_column_profile(summary, features, "feature")


def top_features_by_auc(loans: DataFrame, limit: int) -> DataFrame:
    """Return the most predictive numeric features by univariate AUC, filling missing values with 0.

    The result has `feature_rank`, `feature`, `auc` and `strength`, the distance of the AUC from
    0.5. Strengths are compared as integer pair counts; ties go to the lower feature index.
    """
    labelled_loans = labelled(loans)
    features = feature_columns(loans, NUMERIC_TYPES)

    def compute_aucs(types: Sequence[str], dtype: str) -> DataFrame:
        melted = melt(
            labelled_loans,
            feature_columns(loans, types),
            dtype,
            ["label"],
            numbering=features,
        )
        counts = (
            melted.fillna(0, ["value"])
            .groupBy("column_no", col("value").alias("score"))
            .agg(
                F.sum("label").alias("defaults"),
                F.sum(1 - col("label")).alias("repaid"),
            )
        )
        return auc_from_counts(materialize(counts), ["column_no"])

    aucs = run_concurrently(
        loans.sparkSession,
        lambda: compute_aucs(INTEGER_TYPES, "bigint"),
        lambda: compute_aucs([*FLOATING_TYPES, "decimal"], "double"),
    )
    n_pairs = pair_count(col("n_defaults"), col("n_rows") - col("n_defaults"))
    margin = F.abs(col("half_wins") - n_pairs)
    top_features = (
        union_all(aucs)
        .filter(margin > 0)
        .select(
            struct(
                (-margin).alias("order"),
                "column_no",
                "auc",
                (margin.cast("double") / (2 * n_pairs.cast("double"))).alias(
                    "strength"
                ),
            ).alias("entry")
        )
        .orderBy("entry")
        .limit(limit)
    )
    ranked = top_features.agg(sort_array(collect_list("entry")).alias("entries"))
    return ranked.select(posexplode("entries").alias("slot", "entry")).select(
        (col("slot") + 1).alias("feature_rank"),
        string_at(features, "entry.column_no").alias("feature"),
        "entry.auc",
        "entry.strength",
    )
