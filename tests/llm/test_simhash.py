"""Test SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from staymart.llm import simhash
from staymart.llm.hamming import find_spanning_edges
from tests.compare import assert_same_rows
from tests.llm.rows import EDGE_CASE_TEXTS, documents, generate_text


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42) for start in starts
    ]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in bits))


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def is_within_hamming_radius(left: int, right: int, radius: int) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= radius


def test_fingerprints_match_reference_for_edge_case_and_long_texts(monkeypatch):
    monkeypatch.setattr(simhash, "_WORDS_AT_ONCE", 100)
    monkeypatch.setattr(simhash, "_TEXTS_AT_ONCE", 4)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_text(1, 3000),
        "One  TWO\nthree four",
        "ha " * 50,
        "",
    ]
    actual = simhash.compute_fingerprints(pa.array(["skipped", *texts])[1:])
    assert actual.to_pylist() == list(map(fingerprint, texts))


@pytest.mark.parametrize("radius", [1, 3, 4])
def test_spanning_edges_match_brute_force_components(spark, radius):
    rng, values = random.Random(radius), {0, 2**63, 2**64 - 1}
    for centre in [rng.getrandbits(64) for _ in range(60)]:
        for distance in (0, radius, radius + 1, radius + 1):
            values.add(
                centre ^ sum(1 << bit for bit in rng.sample(range(64), distance))
            )
    values = [
        to_signed_int64(value)
        for value in values | {0xABC << 40 ^ low for low in range(128)}
    ]
    edges_df = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": values})), radius
    )
    close_pairs = [
        pair
        for pair in combinations(values, 2)
        if is_within_hamming_radius(*pair, radius)
    ]
    assert find_connected_components(
        values, edges_df.collect()
    ) == find_connected_components(values, close_pairs)


def test_groups_and_drops_near_duplicates(spark):
    base_text = generate_text(5, 900)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 80) for n in range(20)),
        *[base_text] * 20,
        base_text.upper(),
    ]
    texts += [f"{base_text} {generate_text(n, n)}" for n in range(1, 12)]
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in enumerate(texts, -3)}
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if is_within_hamming_radius(*map(fingerprints.get, pair), 3)
    ]
    groups = find_connected_components(fingerprints, close_pairs)
    rows = [*enumerate(texts, -3), (5, texts[8])]
    docs_df = documents(spark, rows)
    expected = [(doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id, _ in rows]
    assert_same_rows(simhash.find_near_duplicate_groups(docs_df), expected)

    deduplicated_df = simhash.drop_near_duplicates(
        documents(spark, [*rows, (None, "no id")])
    )
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        set(groups.values())
    )
    assert len(set(groups.values())) < len(set(fingerprints.values()))


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
