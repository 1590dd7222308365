"""Tests for enriching, merging and exporting the training set."""

import re
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from riskloom.errors import DataError, JobError, SchemaError
from riskloom.plans.training_sets import export_holdout, merge_batches, store_enriched
from riskloom.runtime import create_local_dataframe
from riskloom.sources.training_table import TrainingTable
from tests.small_lender import DAYS, N_PER_DAY, N_TRAIN, FAST_SETTINGS
from tests.support import Stop, assert_same_rows, physical_plan, fail_before_commit

LOAN_SCHEMA = "id bigint, f50 string, loss int"
DELIVERY_SCHEMA = f"{LOAN_SCHEMA}, batch_date date, arrived_at timestamp"
EARLY, LATE = (datetime(2030, 6, 1, hour, tzinfo=UTC) for hour in (8, 9))


def with_batches(workspace, batches_df, path):
    batches_df.write.parquet(str(path))
    return replace(workspace, batches=str(path))


def test_enrichment_is_idempotent_and_ignores_column_order(workspace, tmp_path):
    train_df = workspace.read_train()
    batches_df = workspace.read_batches()
    expected_df = train_df.union(batches_df.select(train_df.columns))
    assert_same_rows(store_enriched(workspace), expected_df)
    reordered_workspace = with_batches(
        workspace, batches_df.select(batches_df.columns[::-1]), tmp_path / "b"
    )
    assert_same_rows(store_enriched(reordered_workspace), expected_df)


def test_enrichment_rejects_schema_mismatch(workspace, tmp_path):
    batches_df = workspace.read_batches()
    with pytest.raises(SchemaError, match="lacks the column.* f3"):
        store_enriched(
            with_batches(workspace, batches_df.drop("f3"), tmp_path / "narrow")
        )
    wrong_type_df = batches_df.withColumn("f2", col("f2").cast("string"))
    with pytest.raises(SchemaError, match=r"f2 \(string instead of int\)"):
        store_enriched(with_batches(workspace, wrong_type_df, tmp_path / "text"))


def test_failed_enrichment_preserves_previous_training_set(
    workspace, tmp_path, monkeypatch
):
    store_enriched(workspace)
    fail_before_commit(monkeypatch, "train_sup")
    with pytest.raises(Stop):
        store_enriched(
            with_batches(workspace, workspace.read_batches().limit(1), tmp_path / "one")
        )
    assert workspace.training_set().count() == N_TRAIN + len(DAYS) * N_PER_DAY


def test_merges_are_order_independent_and_idempotent(workspace, tmp_path):
    overlapping_df = workspace.read_batches().withColumn(
        "id", col("id") % 10_000 + 1_501
    )
    bulk_workspace = with_batches(workspace, overlapping_df, tmp_path / "overlapping")
    merged_df = merge_batches(bulk_workspace).read()
    assert merged_df.count() == merged_df.select("id").distinct().count() > N_TRAIN

    incremental_table = replace(
        bulk_workspace, base=str(tmp_path / "other")
    ).training_table
    incremental_table.start_from(workspace.read_train())
    for day in (DAYS[2], DAYS[0], DAYS[1], DAYS[0]):
        incremental_table.merge_deliveries(
            overlapping_df.filter(col("batch_date") == day)
        )
    assert_same_rows(incremental_table.read(), merged_df)


def test_filter_pushdown_skips_initial_rows_when_resolving_versions(
    spark, tmp_path, capsys
):
    table = TrainingTable(spark, str(tmp_path))
    table.start_from(
        create_local_dataframe(
            spark, [(1, "1", 0), (2, None, 0), (None, "3", 0)] * 2, LOAN_SCHEMA
        )
    )
    delivery_rows = [(loan_id, None, 5, DAYS[0], EARLY) for loan_id in (1, None, 4)]
    table.merge_deliveries(
        create_local_dataframe(spark, delivery_rows * 2, DELIVERY_SCHEMA)
    )
    merged_df = table.read()
    plan = physical_plan(merged_df, capsys)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(batch_date", plan)
    assert_same_rows(
        merged_df,
        create_local_dataframe(
            spark, [*delivery_rows, (2, None, 0, None, None)], DELIVERY_SCHEMA
        ),
    )


def test_late_rows_do_not_overwrite_newer_base_rows(spark, tmp_path):
    table = TrainingTable(spark, str(tmp_path))
    versions = [(DAYS[0], LATE), (DAYS[1], None), (DAYS[1], LATE), (DAYS[2], EARLY)]
    base_rows = [
        (loan_id, None, 0, *version) for loan_id, version in enumerate(versions)
    ]
    table.merge(create_local_dataframe(spark, base_rows, DELIVERY_SCHEMA))
    delivery_rows = [(loan_id, None, 5, DAYS[1], EARLY) for loan_id in range(4)]
    table.merge_deliveries(
        create_local_dataframe(spark, delivery_rows, DELIVERY_SCHEMA)
    )
    assert_same_rows(
        table.read().select("id", "loss"), [(0, 5), (1, 5), (2, 0), (3, 0)]
    )


def test_empty_min_date_and_null_date_deliveries_overwrite_only_older_rows(
    spark, tmp_path
):
    table = TrainingTable(spark, str(tmp_path))
    table.merge(
        create_local_dataframe(
            spark, [(1, None, 0, None, LATE), (2, None, 0, None, None)], DELIVERY_SCHEMA
        )
    )

    def merge_and_read(*delivery_rows):
        table.merge_deliveries(
            create_local_dataframe(spark, delivery_rows, DELIVERY_SCHEMA)
        )
        return table.read().select("id", "loss")

    assert_same_rows(merge_and_read(), [(1, 0), (2, 0)])
    assert_same_rows(merge_and_read((2, None, 5, date.min, EARLY)), [(1, 0), (2, 5)])
    assert_same_rows(merge_and_read((1, None, 7, None, EARLY)), [(1, 0), (2, 5)])


def test_strict_export_rejects_non_numeric_text(workspace):
    with pytest.raises(DataError, match="f50"):
        export_holdout(workspace, replace(FAST_SETTINGS, strict_text=True))


def test_export_does_not_overwrite_its_input(workspace):
    n_exported = export_holdout(workspace, FAST_SETTINGS).count()
    in_place_workspace = replace(workspace, train=None, holdout=None)
    with pytest.raises(JobError, match="cannot replace"):
        export_holdout(in_place_workspace, FAST_SETTINGS)
    assert (
        in_place_workspace.read_train().count()
        + in_place_workspace.read_holdout().count()
        == n_exported
    )
