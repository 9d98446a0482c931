import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from tests.llm.graphs import brute_force_roots
from tests.spark_tools import override_conf
from tillcast.llm import queries
from tillcast.llm.components import connected_components
from tillcast.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tillcast.llm.trie_join import find_hamming_links


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_near_duplicate_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> set[tuple[int, int]]:
    pairs = combinations(sorted(fingerprints), 2)
    return {
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }


@pytest.mark.parametrize(
    ("distance", "task_rows"), [(0, 1000), (2, 1000), (5, 1000), (2, 100)]
)
def test_trie_join_finds_exactly_the_pairs_within_hamming_distance(
    frame, distance, task_rows
):
    rng = Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))] + [
        rng.getrandbits(64)
    ] * 30
    noise_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(1200)
    )
    fingerprints = dict(enumerate({rng.choice(centres) ^ mask for mask in noise_masks}))
    df = frame(
        "id bigint, fingerprint bigint",
        *((n, value - (value >> 63 << 64)) for n, value in fingerprints.items()),
    )
    assert set(
        map(tuple, find_hamming_links(df, distance, task_rows).collect())
    ) == find_near_duplicate_pairs(fingerprints, distance)


def test_connected_components_handles_path_and_star_graphs_across_batches(spark, frame):
    path = Random(0).sample(range(-100, 200), 300)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
    ]
    Random(1).shuffle(edges)
    with override_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        roots = dict(
            connected_components(
                frame("a bigint, b bigint", *edges, (None, 1))
            ).collect()
        )
    assert roots == {
        node: root for node, root in brute_force_roots(edges).items() if node != root
    }


def test_report_matches_brute_force(spark, corpus_dir, corpus):
    rows = queries.simhash_groups(spark, corpus_dir).collect()
    fingerprints = {
        doc_id: plain_fingerprint(doc["text"]) for doc_id, doc in corpus.items()
    }
    roots = brute_force_roots(find_near_duplicate_pairs(fingerprints, 2))
    expected = [
        (n, f"{value:016x}", roots.get(n, n), roots.get(n, n) == n)
        for n, value in fingerprints.items()
    ]
    assert sorted(map(tuple, rows)) == sorted(expected)
    assert any(
        fingerprints[doc_id] != fingerprints[root] for doc_id, root in roots.items()
    )


def test_drop_near_duplicates_keeps_one_row_per_group(frame):
    text = " ".join(f"word{i}" for i in range(3000))
    rows = [
        (5, text),
        (3, f"{text} end"),
        (3, f"{text} end"),
        (9, None),
        (8, ""),
        (None, text),
        (5, "reused id"),
    ]
    input_df = frame(
        "doc_id bigint, text string, copy int, document int, text_hash int",
        *((*r, 1, 2, 3) for r in rows),
    )
    deduplicated_rows = drop_near_duplicates(input_df).collect()
    assert sorted(deduplicated_rows, key=str) == sorted(
        (input_df.collect()[i] for i in (1, 4, 5, 6)), key=str
    )


def test_handles_empty_input(docs):
    assert find_near_duplicate_groups(docs()).isEmpty()
