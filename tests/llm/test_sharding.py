import hashlib
from collections import Counter

import pytest
import xxhash

from tests.spark_tools import plan_of
from tillcast.llm import queries
from tillcast.llm.sharding import TABLE_SIZE, assign_shards, assign_slots, write_shards


def reference_slot_assignment(shards, table_size):
    """Build a Maglev lookup table: in round-robin order, each shard probes by its own step for the next free slot."""
    digests = [hashlib.sha256(b"%d" % shard).hexdigest() for shard in shards]
    positions = [int(digest[:16], 16) % table_size for digest in digests]
    slot_to_shard = [None] * table_size
    for turn in range(table_size):
        i = turn % len(shards)
        while slot_to_shard[positions[i]] is not None:
            positions[i] = (
                positions[i] + int(digests[i][16:32], 16) % (table_size - 1) + 1
            ) % table_size
        slot_to_shard[positions[i]] = shards[i]
    return slot_to_shard


@pytest.mark.parametrize(("shards", "size"), [(1, 2), (7, 7), (64, TABLE_SIZE)])
def test_slots_are_balanced_across_shards(shards, size):
    slot_counts = Counter(assign_slots(range(shards), size))
    assert (
        len(slot_counts) == shards
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


def test_removing_a_shard_reassigns_few_other_slots():
    before = assign_slots(range(64))
    after = assign_slots([shard for shard in reversed(range(64)) if shard != 17])
    assert (
        sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    ("shards", "size"), [([], 7), (range(8), 7), ([1], 9), ([1], 1), ([1], 2**31 - 1)]
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ValueError):
        assign_slots(shards, size)


def test_shard_manifest_matches_reference_assignment(spark, corpus_dir, corpus):
    slot_to_shard = reference_slot_assignment(queries.SHARDS, TABLE_SIZE)
    expected = []
    for doc_id, doc in corpus.items():
        slot = (
            int.from_bytes(
                xxhash.xxh64_digest(doc_id.to_bytes(8, "little"), 42), signed=True
            )
            % TABLE_SIZE
        )
        expected.append(
            (doc_id, slot_to_shard[slot], slot, len((doc["text"] or "").encode()))
        )
    assert sorted(
        map(tuple, queries.shard_manifest(spark, corpus_dir).collect())
    ) == sorted(expected)


def test_assigns_duplicate_and_null_ids_without_python_udfs_or_shuffle(frame):
    rows = [
        (1, "a", 0),
        (1, "a", 0),
        (None, None, None),
        *((None, str(i), 0) for i in range(50)),
    ]
    assigned_df = assign_shards(
        frame("doc_id bigint, text string, shard int", *rows), [10, 20, 30], 101
    )
    assigned_rows = assigned_df.collect()
    assert Counter(tuple(row.document) for row in assigned_rows) == Counter(rows)
    assert len({row.shard for row in assigned_rows if row.document.doc_id == 1}) == 1
    assert {row.shard for row in assigned_rows if row.document.doc_id is None} == {
        10,
        20,
        30,
    }
    plan = plan_of(assigned_df)
    assert (
        "BroadcastHashJoin" in plan
        and "Python" not in plan
        and "partitioning(" not in plan
    )


def test_handles_empty_input(docs, tmp_path):
    assert write_shards(
        assign_shards(docs(), [0], 7), str(tmp_path / "shards")
    ).isEmpty()
