"""Balanced, consistent sharding with a Maglev hashing lookup table (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized table, and the shards fill the table round-robin,
each taking its next free slot. Slot counts differ by at most one, and adding or removing a shard reassigns very few
of the other shards' slots. Assigning a row costs one hash and one lookup in the broadcast table.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.workspace import write_table

# With at least 100 slots per shard, shard shares differ by under 1%. The maximum caps the broadcast size.
TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2_000_003


def _slot_permutation(shard: int, table_size: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. The table size is prime, so any step visits every slot."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % table_size
    step = int.from_bytes(digest[8:16]) % (table_size - 1) + 1
    return ((offset + i * step) % table_size for i in range(table_size))


def assign_slots(shards: Sequence[int], table_size: int = TABLE_SIZE) -> list[int]:
    """Return the shard for each slot. The result depends on the set of shard ids, not on their order or any data."""
    if not 2 <= table_size <= MAX_TABLE_SIZE or any(
        table_size % factor == 0 for factor in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError(f"the table size must be a prime of at most {MAX_TABLE_SIZE}")
    permutations = {
        shard: _slot_permutation(shard, table_size) for shard in sorted(shards)
    }
    if not 1 <= len(permutations) <= table_size:
        raise ValueError(
            f"a table of {table_size} slots serves 1 to {table_size} shards"
        )
    slot_to_shard: dict[int, int] = {}
    for shard in islice(cycle(permutations), table_size):
        slot_to_shard[
            next(slot for slot in permutations[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(table_size)]


def build_lookup_table(
    spark: SparkSession, shards: Sequence[int], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Build the ``slot`` to ``shard`` lookup table by exploding a single literal."""
    shard_array = F.split(
        F.lit(",".join(map(str, assign_slots(shards, table_size)))), ","
    ).cast("array<int>")
    return spark.range(1, numPartitions=1).select(
        F.posexplode(shard_array).alias("slot", "shard")
    )


def assign_shards(
    docs: DataFrame,
    shards: Sequence[int],
    table_size: int = TABLE_SIZE,
    key: Column | None = None,
) -> DataFrame:
    """Return each row as a ``document`` struct with its ``slot`` and ``shard``, without a shuffle.

    Rows with the same ``key``, such as duplicate rows, go to the same shard. The default key is ``doc_id``, which
    avoids skew from a hot source or a large group of duplicate texts; rows with a null id are hashed by text.
    """
    key_cols = (
        [F.col("doc_id"), F.when(F.isnull("doc_id"), F.col("text"))]
        if key is None
        else [key]
    )
    slot = F.pmod(F.xxhash64(*key_cols), table_size).cast("int")
    slotted_df = docs.select(F.struct("*").alias("document"), slot.alias("slot"))
    lookup_df = build_lookup_table(docs.sparkSession, shards, table_size)
    return slotted_df.join(F.broadcast(lookup_df), "slot").select(
        "document", "slot", "shard"
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`assign_shards` partitioned by shard, and return the written rows.

    Spark splits a large shard across several tasks and files, so the number of shards does not limit parallelism.
    """
    return write_table(sharded_df.hint("rebalance", "shard"), path, ["shard"])
