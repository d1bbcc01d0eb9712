"""Test SimHash fingerprints, edges and connected components against brute-force references."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from kerbflow.llm import queries, simhash
from kerbflow.llm.components import find_connected_components
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance=3):
    """Map each fingerprint to the set of fingerprints in its connected component."""
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(components, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in components[left]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def reference_duplicate_groups(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = reference_connected_components(value for _, value in fingerprints)
    return Counter(
        (
            doc_id,
            fingerprint,
            min(
                n
                for n, value in fingerprints
                if value in components[fingerprint] and n is not None
            ),
        )
        for doc_id, fingerprint in fingerprints
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_distance(distance):
    masks = simhash.build_covering_masks(list(range(64)), distance)
    for bits in combinations([1 << bit for bit in range(64)], distance):
        assert any(not mask & sum(bits) for mask in masks)


def test_refined_masks_bound_bucket_size():
    refined = simhash.refine_masks(simhash.build_covering_masks(list(range(64)), 3), 3)
    assert max(64 - mask.bit_count() for masks in refined for mask in masks) <= 16


@pytest.mark.parametrize("max_bucket", [2, 2048])
def test_components_match_reference_regardless_of_bucket_limit(spark, max_bucket):
    rng, fingerprints = random.Random(3), set()
    for bit_width in (12, 20, 64, 64):
        value = rng.getrandbits(64)
        for _ in range(150):
            value ^= sum(
                1 << bit for bit in rng.sample(range(bit_width), rng.randint(2, 4))
            )
            fingerprints.add(value - 2**63)
    nodes_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )

    roots = dict(
        collect_rows(
            find_connected_components(
                simhash.find_near_duplicate_edges(nodes_df, 3, max_bucket)
            )
        )
    )

    expected = {
        value: min(component)
        for value, component in reference_connected_components(fingerprints).items()
    }
    assert {value: roots.get(value, value) for value in fingerprints} == expected


def test_chain_and_star_graphs_each_form_one_component(spark):
    edges = [(n + 1, n) for n in range(60)] + [(999, n) for n in range(100, 400)]
    roots = dict(
        collect_rows(
            find_connected_components(
                spark.createDataFrame(edges, "high long, low long")
            )
        )
    )
    assert roots == dict.fromkeys(range(1, 61), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )


def test_handles_edge_case_texts_and_null_or_duplicate_ids(spark):
    long_text = generate_text(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        long_text,
        f"{long_text} more",
        "same " * 70_000,
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "ONE")]

    groups_df = simhash.near_duplicate_groups(
        add_conflicting_columns(make_documents_df(spark, rows))
    )

    actual = Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in collect_rows(groups_df)
    )
    assert actual == reference_duplicate_groups(rows)


def test_empty_input_produces_no_groups(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_sample_document_groups_match_reference(spark, small_dir):
    expected = reference_duplicate_groups(
        [(r["doc_id"], r["text"]) for r in read_table_rows(small_dir, "documents")]
    )
    assert sorted(collect_rows(queries.near_duplicates(spark, small_dir))) == sorted(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    )
