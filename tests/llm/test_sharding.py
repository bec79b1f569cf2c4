"""Tests for virtual-slot sharding: balanced byte sizes, contiguous positions and incremental rebalancing of a versioned slot map."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from lossrank.llm import queries
from lossrank.llm.sharding import SlotMap, assign_shards, write_shards
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def assert_contiguous_positions(positions_by_shard):
    assert all(
        sorted(positions) == list(range(len(positions)))
        for _, positions in positions_by_shard
    )


@pytest.mark.parametrize("n_shards", [7, 9])
def test_resharding_keeps_data_movement_near_minimum(n_shards):
    sizes = np.random.default_rng(1).lognormal(8, 1, 4096).astype(int)
    before = SlotMap.round_robin(8).rebalanced(sizes, 8)
    assert before.rebalanced(sizes, 8) is before
    after = before.rebalanced(sizes, n_shards)
    loads = np.bincount(after.shards, sizes)
    assert (len(loads), after.version) == (n_shards, before.version + 1)
    assert np.ptp(loads) <= 0.001 * loads.mean()
    assert sizes[
        np.not_equal(before.shards, after.shards)
    ].sum() < 1.1 * sizes.sum() / max(n_shards, 8)


def test_oversized_record_leaves_other_shards_balanced():
    sizes = [10**9, *[100] * 99]
    assert sorted(
        np.bincount(SlotMap.round_robin(4, 100).rebalanced(sizes, 4).shards, sizes)
    ) == [3300] * 3 + [10**9]


def test_persists_map_versions_and_distributes_duplicate_texts(
    spark, tmp_path, like_a_cluster
):
    map_dir = str(tmp_path / "map")
    docs = spark.range(3000).selectExpr("id AS doc_id", "'same' AS text")
    runs = (assign_shards(docs, map_dir, n_shards) for n_shards in (4, 4, 5))
    initial, rerun, resharded = (
        run.toPandas().set_index("doc_id").sort_index() for run in runs
    )
    assert initial.equals(rerun)
    assert list(resharded.shard.value_counts()) == pytest.approx([600] * 5, abs=2)
    assert (initial.shard != resharded.shard).mean() < 0.22
    stored_map = SlotMap.load(spark, map_dir, initial.map_version[0])
    assert [stored_map.shards[slot] for slot in initial.virtual_slot] == list(
        initial.shard
    )
    with pytest.raises(ValueError, match="already holds"):
        stored_map.save(spark, map_dir)


def test_null_ids_do_not_skew_shards(spark, tmp_path):
    docs = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "repeat('x', 100 + id % 400) AS text"
    )
    assignments = assign_shards(docs, str(tmp_path / "map"), 8).toPandas()
    loads = (assignments.text.str.len() + 1).groupby(assignments.shard).sum()
    assert list(loads) == pytest.approx([loads.sum() / 8] * 8, rel=0.01)
    assert_contiguous_positions(assignments.groupby("shard").position)


@pytest.mark.parametrize("hot_id", ["-1L", "NULL"])
def test_distributes_hot_key_without_changing_slots_of_other_rows(
    spark, tmp_path, hot_id
):
    docs = spark.range(0, 3000, numPartitions=4).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id", "'same' AS text"
    )
    assignments = assign_shards(
        with_conflicting_columns(docs), str(tmp_path / "map"), 8, n_slots=256
    ).toPandas()
    assert list(assignments.shard.value_counts()) == pytest.approx([375] * 8, abs=5)
    assert assignments.virtual_slot.value_counts().max() < 30
    assert_contiguous_positions(assignments.groupby("shard").position)

    without_hot_key = assign_shards(
        docs.where("doc_id > 0"), str(tmp_path / "other"), 8, n_slots=256
    ).toPandas()
    assert set(zip(without_hot_key.doc_id, without_hot_key.virtual_slot)) < set(
        zip(assignments.doc_id, assignments.virtual_slot)
    )


def test_writes_edge_case_rows_losslessly_and_handles_empty_input(spark, tmp_path):
    docs = make_edge_case_documents(spark).selectExpr(
        "*", "'old' AS shard", "'old' AS Position"
    )
    write_shards(
        assign_shards(docs, str(tmp_path / "map"), 3), str(tmp_path / "shards")
    )
    written = spark.read.parquet(str(tmp_path / "shards")).toPandas()
    assert sorted(written.text.fillna("")) == sorted(
        text or "" for _, text, *_ in make_edge_case_rows()
    )
    assert_contiguous_positions(written.groupby("shard").position)
    assert (
        assign_shards(documents(spark, []), str(tmp_path / "empty"), 3).collect() == []
    )


def test_sample_documents_are_sharded_evenly(spark, tiny_dir):
    result = queries.slot_shards(spark, tiny_dir).toPandas().set_index("doc_id")
    texts = (
        pq.read_table(f"{tiny_dir}/documents.parquet")
        .to_pandas()
        .set_index("doc_id")
        .text.map(str.encode)
    )
    assert result["size"].to_dict() == (texts.map(len) + 1).to_dict()
    assert result.text_crc32.to_dict() == texts.map(zlib.crc32).to_dict()
    assert list(result.groupby("shard")["size"].sum()) == pytest.approx(
        [result["size"].sum() / 8] * 8, rel=0.02
    )
    assert_contiguous_positions(result.groupby("shard").slot)
