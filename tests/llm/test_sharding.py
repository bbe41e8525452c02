from collections import Counter, defaultdict
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from ordertide.errors import InputError, MissingInputError
from ordertide.llm.sharding import ROW_OVERHEAD_BYTES, Layout, reshard
from ordertide.llm.transfers import CROSS_ZONE_COST, Arc, min_cost_flow, plan_transfers
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words

CONFLICTING_COLUMNS = ("shard", "file", "route", "place", "_metadata", "odd.name")


def write_table_and_get_layout(spark, table_dir, *files):
    table_dir.mkdir()
    for file_index, rows in enumerate(files):
        columns = {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            **{
                name: pa.array(["mine"] * len(rows), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        }
        pq.write_table(pa.table(columns), table_dir / f"part [{file_index}].parquet")
    return Layout.of_table(spark, str(table_dir))


def make_document_rows(ids):
    return [
        (doc_id, " ".join(generate_words(doc_id, 3 + doc_id % 17))) for doc_id in ids
    ]


def estimate_row_bytes(text):
    return len((text or "").encode()) + ROW_OVERHEAD_BYTES


def test_reshard_preserves_rows_in_balanced_shards_with_contiguous_slots(
    spark, tmp_path
):
    duplicate_rows = [
        (doc_id, "one text in a third of the rows " * 3) for doc_id in range(5000, 5400)
    ]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 9000),
        (None, None),
        (None, "x"),
        (7, "twice"),
        (7, "twice"),
    ]
    rows = [
        make_document_rows(range(600)) + duplicate_rows,
        make_document_rows(range(600, 800)) + edge_case_rows,
    ]
    old_layout = write_table_and_get_layout(spark, tmp_path / "old corpus", *rows)
    reshard(
        old_layout,
        old_layout.equal_capacities(7),
        str(tmp_path / "new"),
        file_bytes=8000,
    )
    new_layout = Layout.load(spark, str(tmp_path / "new"))
    resharded_rows = new_layout.read().collect()
    rows_by_shard = defaultdict(list)
    for row in resharded_rows:
        rows_by_shard[row.shard].append(row)
    assert Counter((row.doc_id, row.text) for row in resharded_rows) == Counter(
        rows[0] + rows[1]
    )
    assert {
        row[name] for row in resharded_rows for name in CONFLICTING_COLUMNS[1:]
    } == {"mine"}
    assert len(new_layout.parts) > len(rows_by_shard) == 7
    for shard, shard_rows in rows_by_shard.items():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            sum(estimate_row_bytes(row.text) for row in shard_rows)
            == new_layout.sizes()[shard]
        )
        assert new_layout.sizes()[shard] == pytest.approx(
            old_layout.sizes().total() / 7, rel=0.01
        )


def test_reshard_moves_only_surplus_and_rewrites_only_affected_files(spark, tmp_path):
    old_layout = write_table_and_get_layout(
        spark,
        tmp_path / "old",
        make_document_rows(range(900)),
        make_document_rows(range(900, 1000)),
    )
    new_layout = reshard(
        old_layout, old_layout.equal_capacities(3), str(tmp_path / "new")
    )
    assert (
        old_layout.parts[1] in new_layout.parts
        and old_layout.parts[0] not in new_layout.parts
    )
    moved_rows = [
        row for row in new_layout.read().collect() if row.shard != (row.doc_id >= 900)
    ]
    surplus_bytes = old_layout.sizes()[0] - old_layout.sizes().total() / 3
    assert sum(estimate_row_bytes(row.text) for row in moved_rows) == pytest.approx(
        surplus_bytes, rel=0.01
    )
    assert (
        reshard(
            new_layout, [old_layout.sizes().total()] * 3, str(tmp_path / "roomy")
        ).parts
        == new_layout.parts
    )


def test_read_returns_same_rows_when_listing_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    layout = write_table_and_get_layout(
        spark,
        tmp_path / "old",
        make_document_rows(range(30)),
        make_document_rows(range(30, 50)),
    )
    expected = sorted(layout.read().collect())
    monkeypatch.setattr("ordertide.llm.sharding.MAX_BROADCAST_LISTING_BYTES", 0)
    sharded_df = layout.read()
    assert sorted(sharded_df.collect()) == expected
    assert "Broadcast" not in sharded_df._jdf.queryExecution().executedPlan().toString()


def test_document_larger_than_shard_is_not_split(spark, tmp_path):
    old_layout = write_table_and_get_layout(
        spark,
        tmp_path / "old",
        [(0, "long " * 100_000)],
        make_document_rows([1]),
        make_document_rows([2]),
    )
    new_layout = reshard(
        old_layout, old_layout.equal_capacities(2), str(tmp_path / "new")
    )
    assert (
        set(new_layout.sizes()) <= {0, 1}
        and new_layout.sizes().total() == old_layout.sizes().total()
    )


def test_missing_layout_raises_and_empty_table_reshards(spark, tmp_path):
    layout = write_table_and_get_layout(spark, tmp_path / "old", [])
    with pytest.raises(MissingInputError):
        Layout.load(spark, str(tmp_path / "new"))
    assert (
        reshard(layout, layout.equal_capacities(4), str(tmp_path / "new"))
        .read()
        .collect()
        == []
    )


def test_plan_transfers_rejects_insufficient_capacity():
    with pytest.raises(InputError):
        plan_transfers({0: 10}, [4, 5])


def test_min_cost_flow_reroutes_through_residual_arcs():
    arcs = [
        Arc(*args) for args in [("s", "a", 1, 1), ("a", "b", 1, 1), ("b", "t", 1, 1)]
    ]
    arcs += [Arc("s", "b", 1, 5), Arc("a", "t", 1, 5)]
    assert min_cost_flow(arcs, "s", "t") == [1, 0, 1, 1, 1]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=3),
    st.lists(st.integers(0, 4), min_size=1, max_size=3),
    st.lists(st.sampled_from("xy"), min_size=3, max_size=3),
)
def test_transfer_cost_matches_brute_force_minimum(sizes, capacities, zones):
    assume(sum(sizes) <= sum(capacities))
    source_shards = [source for source, size in enumerate(sizes) for _ in range(size)]

    def compute_cost(target_shards):
        if any(
            target_shards.count(target) > capacity
            for target, capacity in enumerate(capacities)
        ):
            return float("inf")
        moves = [
            (source, target)
            for source, target in zip(source_shards, target_shards, strict=True)
            if source != target
        ]
        return sum(
            1 if zones[source] == zones[target] else CROSS_ZONE_COST
            for source, target in moves
        )

    transfers = sorted(
        plan_transfers(dict(enumerate(sizes)), capacities, dict(enumerate(zones)))
    )
    min_cost = min(
        map(compute_cost, product(range(len(capacities)), repeat=len(source_shards)))
    )
    assert (
        compute_cost([target for _, target, size in transfers for _ in range(size)])
        == min_cost
    )
