import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.llm import simhash, vantage
from fleetlake.llm.groups import UnionFind
from fleetlake.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    brute_force_components,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def signed(number):
    return number - (number >> 63 << 64)


def generate_fingerprints(count):
    """Generate isolated fingerprints, a dense cluster, a cluster sharing its upper 32 bits, and chains."""
    rng = random.Random(0)

    def flip_bits(number, num_bits, bit_width=64):
        return number ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(count)]
    fingerprints += [
        flip_bits(fingerprints[0], rng.randint(1, 4)) for _ in range(count)
    ]
    fingerprints += [
        flip_bits(fingerprints[1], rng.randint(1, 5), 32) for _ in range(count)
    ]
    for _ in range(2 * count):
        fingerprints.append(flip_bits(fingerprints[-1], rng.choice([3, 3, 3, 4, 30])))
    return sorted(set(fingerprints))


@settings(deadline=None)
@given(st.text("aAbÉé \t\n\x0b\x0c\r\x1c\x85\u00a0", max_size=30))
def test_fingerprint_matches_reference_implementation(text):
    assert simhash.compute_fingerprint(text.encode()) == signed(reference_simhash(text))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24)), min_size=1),
        max_size=3,
    )
)
def test_union_find_returns_connected_components(batches):
    union_find = UnionFind(25)
    edges = {frozenset(edge) for batch in batches for edge in batch}
    for batch in batches:
        union_find.link(*np.array(batch).T)
    assert union_find.roots().tolist() == list(
        map(
            min,
            brute_force_components(range(25), lambda *pair: frozenset(pair) in edges),
        )
    )


def test_deep_vp_tree_finds_exactly_the_pairs_within_max_distance(monkeypatch):
    monkeypatch.setattr(vantage, "LEAF_COMPARISONS", 64)
    fingerprints = np.array(generate_fingerprints(200), np.uint64)
    full_metric = vantage.HammingMetric(2**64 - 1, 3)
    actual = {
        pair
        for mask in (2**32 - 1, 2**64 - 2**32)
        for block in vantage.VantagePointTree(
            vantage.HammingMetric(mask, 1), full_metric
        ).search(fingerprints, np.ones(len(fingerprints), bool))
        for pair in zip(*block)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3))
    )


@pytest.mark.parametrize(("max_distance", "trees"), [(3, 2), (3, 1), (4, 2)])
def test_spanning_links_preserve_components_across_shards(spark, max_distance, trees):
    fingerprints = generate_fingerprints(150)
    nodes_df = materialize(
        make_df(
            spark,
            "node bigint",
            [(signed(fingerprint),) for fingerprint in fingerprints],
        ),
        "prints",
    )
    edges = {
        frozenset(row)
        for row in vantage.find_spanning_links(nodes_df, max_distance, trees).collect()
    }
    expected = brute_force_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= max_distance
    )
    assert (
        brute_force_components(
            list(map(signed, fingerprints)), lambda *pair: frozenset(pair) in edges
        )
        == expected
    )


@pytest.fixture(scope="module")
def corpus():
    long_text = generate_prose(0, 3000)
    rows = [(number, f"{long_text} {'x ' * number}") for number in range(8)]
    rows += [(number, generate_prose(number)) for number in range(10, 40)]
    rows += [(number, generate_prose(10).upper()) for number in range(100, 200)]
    rows += [*EDGE_CASE_DOCS, (None, generate_prose(11)), (12, generate_prose(11))]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = brute_force_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= 3
    )
    assert len({fingerprints[index] for index in components[0]}) > 1
    min_doc_ids = [
        min({rows[index][0] for index in component} - {None}, default=None)
        for component in components
    ]
    return rows, fingerprints, components, min_doc_ids


def test_near_duplicate_components_match_brute_force(spark, corpus):
    rows, fingerprints, _, min_doc_ids = corpus
    result_df = simhash.find_near_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, rows), "fingerprint", "component_id"
        )
    )
    assert_rows(
        result_df,
        [
            (row[0], signed(fingerprint), min_id)
            for row, fingerprint, min_id in zip(rows, fingerprints, min_doc_ids)
        ],
    )


def test_deduplication_keeps_one_row_per_component(spark, corpus):
    rows, _, components, min_doc_ids = corpus
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "fate", "component"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    kept_indices = [rows.index(row[:2]) for row in deduplicated_df.collect()]
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(min(components[index]) for index in kept_indices) == sorted(
        {min(component) for component in components}
    )
    assert all(rows[index][0] == min_doc_ids[index] for index in kept_indices)


def test_empty_input_returns_no_components(spark):
    assert simhash.find_near_duplicates(make_documents_df(spark, [])).collect() == []
