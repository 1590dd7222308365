import zlib
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.errors import JobError
from riskloom.llm import queries, sharding
from riskloom.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.corpus import documents, edge_case_documents, with_other_columns
from tests.support import as_pandas, assert_same_rows


def assert_balanced_and_gapless(assignments, n_shards):
    shard_slots = [
        sorted(assignments.slot[assignments.shard == shard])
        for shard in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in shard_slots)
    assert sum(map(len, shard_slots)) == len(assignments)
    assert max(map(len, shard_slots)) - min(map(len, shard_slots)) <= 1


@given(st.lists(st.integers(0, 63)), st.integers(1, 5), st.sampled_from([0.0, 0.25]))
def test_batched_placement_matches_per_key_clockwise_probing(points, n_shards, slack):
    ring = HashRing(n_shards, virtual_nodes=3, slack=slack, bits=6)
    nodes = ring.nodes()
    capacities = ring.capacities(len(points))
    loads = Counter()
    expected = []
    for point in sorted(points):
        start = bisect_left(nodes, (point, -1))
        shard = next(
            s for _, s in nodes[start:] + nodes[:start] if loads[s] < capacities[s]
        )
        expected.append((shard, loads[shard]))
        loads[shard] += 1
    point_counts = sorted(Counter(points).items())
    actual = []
    for (_, count), runs in zip(point_counts, ring.place(point_counts, len(points))):
        for rank in range(count):
            start, shard, slot = max(run for run in runs if run[0] <= rank)
            actual.append((shard, slot + rank - start))
    assert actual == expected


def test_adding_shard_or_rows_reassigns_few_keys(spark):
    def get_assignments(n_rows, n_shards):
        result = assign_shards(spark.range(n_rows).toDF("doc_id"), HashRing(n_shards))
        return as_pandas(result).set_index("doc_id").shard.sort_index()

    baseline = get_assignments(20_000, 16)
    assert (get_assignments(20_000, 17) != baseline).mean() < 2.5 / 17
    assert (get_assignments(20_200, 16)[:20_000] != baseline).mean() < 0.02


def test_preserves_columns_of_edge_case_rows(spark, tmp_path):
    rows = edge_case_documents() + [(n, "same") for n in range(30)]
    docs_df = documents(spark, rows)
    result = assign_shards(
        docs_df.selectExpr("*", "'old' as shard", "'old' as SLOT"), HashRing(4)
    )
    assert_same_rows(result.drop("shard", "slot"), with_other_columns(rows))
    assert_balanced_and_gapless(as_pandas(result), 4)
    write_shards(result, str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = pq.read_table(sorted(shard_dir.glob("*.parquet")))["slot"].to_pylist()
        assert slots == list(range(len(slots)))


def test_splitting_hot_key_does_not_change_assignments(spark, monkeypatch):
    skewed_df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, null, id) as doc_id", "id as text"
    )
    split_df = assign_shards(skewed_df)
    assert_balanced_and_gapless(as_pandas(split_df), 16)
    monkeypatch.setattr(sharding, "_CROWDED_SHARE", 1)
    assert_same_rows(split_df, assign_shards(skewed_df.repartition(5)))


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert_same_rows(assign_shards(documents(spark, [])), [])
    with pytest.raises(JobError):
        HashRing(shards=0)


def test_query_assigns_every_document_to_a_shard(spark, sample):
    result_pdf = as_pandas(queries.balanced_shards(spark, sample.folder))
    assert_balanced_and_gapless(result_pdf, 16)
    joined_pdf = result_pdf.merge(
        sample.frame("documents"), how="outer", validate="1:1"
    )
    assert list(joined_pdf["size"]) == [
        len(text.encode()) + 1 for text in joined_pdf.text
    ]
    assert list(joined_pdf.text_crc32) == [
        zlib.crc32(text.encode()) for text in joined_pdf.text
    ]
    assert set(result_pdf.law) == {"rows"} and result_pdf.grown_shard.isna().all()
