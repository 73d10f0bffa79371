import random
import re
from itertools import combinations

import pytest
import xxhash

from footfall.llm.components import connected_components
from footfall.llm.queries import simhash_groups
from footfall.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    find_near_duplicate_groups,
)
from footfall.session import BROADCAST_ROWS, ROWS_PER_TASK
from tests.building import collect_tuples
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    preserves_clashing_columns,
    make_text,
    read_sample_table,
    table,
    with_clashing_columns,
)


def plain_fingerprint(text: str | None) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1)) if tokens
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_expected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    documents = read_sample_table(sample_dir, "documents")
    fingerprints = dict(zip(documents.doc_id, map(plain_fingerprint, documents.text)))
    edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if distance(fingerprints[src], fingerprints[dst]) <= 2
    ]
    component_ids = compute_expected_components(fingerprints, edges)
    result = collect_tuples(
        simhash_groups(spark, sample_dir), "doc_id", "fingerprint", "component_id"
    )
    assert sorted(result) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert len(set(component_ids.values())) < len(component_ids)


@pytest.mark.parametrize(
    "max_distance, segments", [(2, 2), (0, 2), (3, 2), (4, 3), (1, 1)]
)
def test_finds_each_pair_within_hamming_distance_exactly_once(
    spark, max_distance, segments
):
    rng = random.Random(2)
    bits = [0, 1, 20, 21, 31, 32, 42, 62, 63]
    centres = [0, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(bits, rng.randrange(5))) for _ in range(40)
    ]
    fingerprints = sorted(
        {signed(centre ^ mask) for centre in centres for mask in flip_masks}
    )
    pairs = find_hamming_pairs(
        table(spark, zip(fingerprints), "fingerprint long"), max_distance, segments
    )
    assert sorted(collect_tuples(pairs)) == [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]


def test_finds_all_pairs_in_skewed_bucket(spark):
    rng = random.Random(3)
    hot_bucket = [rng.getrandbits(13) << 51 for _ in range(700)]
    fingerprints = sorted(
        map(
            signed,
            {
                *hot_bucket,
                *(value ^ 1 for value in hot_bucket[:40]),
                *(value ^ 6 for value in hot_bucket[:40]),
            },
        )
    )
    pairs = find_hamming_pairs(table(spark, zip(fingerprints), "fingerprint long"))
    assert sorted(collect_tuples(pairs)) == [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 2
    ]


def test_connected_components_merge_across_partitions(spark, configure):
    configure({ROWS_PER_TASK: 60})
    nodes = random.Random(4).sample(range(-1000, 1000), 400)
    chain = nodes[:200]
    star = nodes[200:360]
    pairs = nodes[360:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(pairs[::2], pairs[1::2]),
    ]
    components = connected_components(
        table(spark, map(sorted, edges), "low long, high long")
    )
    assert sorted(collect_tuples(components)) == sorted(
        compute_expected_components(nodes, edges).items()
    )


def test_handles_edge_case_rows(spark):
    long_text = make_text(30_000, 1)
    texts = [
        None,
        "",
        " \t\n",
        "Ä b",
        "ä B",
        "ä\x0bb",
        "ä\xa0b",
        long_text,
        f"{long_text} end",
    ]
    rows = [*enumerate(texts), (3, "Ä b"), (None, "Ä b"), (None, "alone")]
    groups = find_near_duplicate_groups(with_clashing_columns(table(spark, rows)))
    component_ids = [0, 0, 0, 3, 4, 4, 6, 7, 7, 3, 3, None]
    expected = [
        (doc_id, signed(plain_fingerprint(text)), component_id)
        for (doc_id, text), component_id in zip(rows, component_ids)
    ]
    assert_same_rows(
        collect_tuples(groups, "doc_id", "fingerprint", "component_id"), expected
    )
    assert find_near_duplicate_groups(table(spark, [])).isEmpty()


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_keeps_exactly_one_row_per_near_duplicate_group(
    spark, configure, broadcast_rows
):
    configure({BROADCAST_ROWS: broadcast_rows})
    rows = [(doc_id, "the same text") for doc_id in range(5, 900)]
    rows += [
        (None, "THE SAME TEXT"),
        (5, "the same text"),
        (1, None),
        (2, ""),
        (None, "own"),
        (None, "own"),
    ]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(table(spark, [*rows, (6, "other")]))
    ).collect()
    assert_same_rows(
        [row[:2] for row in deduplicated],
        [(5, "the same text"), (1, None), (None, "own"), (6, "other")],
    )
    assert preserves_clashing_columns(deduplicated)
