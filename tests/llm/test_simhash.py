"""Compare SimHash near-duplicate grouping against a brute-force all-pairs search."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from opslake.llm import jobs, simhash
from opslake.llm.components import connected_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
)


def reference_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius=2):
    """Map each document ID to the smallest ID in its connected component."""
    components = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += [
                    doc_id
                    for doc_id in fingerprints
                    if (fingerprints[doc_id] ^ fingerprints[node]).bit_count() <= radius
                ]
    return components


def assert_components_match(rows, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    assert {doc_id: row.fingerprint for doc_id, row in rows.items()} == {
        doc_id: f"{bits:016x}" for doc_id, bits in fingerprints.items()
    }
    assert {
        doc_id: row.component_id for doc_id, row in rows.items()
    } == reference_components(fingerprints)


def test_groups_duplicates_near_duplicates_and_edge_case_texts(spark):
    base = random_words("base", 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base.upper(),
        *(f"{base} {random_words(n, 2)}" for n in range(30)),
    ]
    rows = collect_by_id(simhash.near_duplicate_groups(make_documents(spark, texts)))
    assert_components_match(rows, dict(enumerate(texts)))
    assert [rows[doc_id].component_id for doc_id in range(3)] == [0, 0, 0]


@pytest.mark.parametrize("radius, tile_size", [(2, 4), (3, 1024)])
def test_skewed_buckets_and_long_chains_match_reference(
    spark, monkeypatch, radius, tile_size
):
    rng = random.Random(radius)
    fingerprints = [
        0,
        3,
        2**64 - 1,
        2**63 - 2,
        *(2**bits - 1 for bits in range(8, 50, 2)),
    ]
    for centre in (rng.getrandbits(64) for _ in range(3)):
        bit_flips = (rng.sample(range(0, 64, 3), rng.randint(1, 6)) for _ in range(120))
        fingerprints += [
            centre ^ sum(1 << bit for bit in positions) for positions in bit_flips
        ]
    rng.shuffle(fingerprints)
    monkeypatch.setattr(simhash, "fingerprint", lambda text, _: text.cast("bigint"))
    docs = make_documents(
        spark, [str((bits + 2**63) % 2**64 - 2**63) for bits in fingerprints]
    )
    rows = collect_by_id(
        simhash.near_duplicate_groups(docs, radius=radius, tile_size=tile_size)
    )
    expected = reference_components(dict(enumerate(fingerprints)), radius)
    assert {doc_id: row.component_id for doc_id, row in rows.items()} == expected
    assert 5 < len(set(expected.values())) < len(fingerprints) - 100


def test_tile_pairs_are_bounded_by_size_and_popcount_difference(spark):
    fingerprints = [
        sum(1 << 4 * bit for bit in range(9) if n >> bit & 1) for n in range(512)
    ]
    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in fingerprints], "bits bigint"
    )
    pairs = simhash.candidate_tile_pairs(
        fingerprints_df, radius=2, tile_size=64
    ).collect()
    assert {pair.right[0].bit_count() - pair.left[0].bit_count() for pair in pairs} == {
        0,
        1,
        2,
    }
    assert max(len(pair.left) for pair in pairs) <= 64


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((2000, leaf) for leaf in range(1000, 1300))]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high int, low int"
    )
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(1001, 1300), 2000], 1000
    )
    assert dict(connected_components(edges_df).collect()) == expected


def test_handles_null_and_duplicate_ids_and_column_conflicts(spark):
    text_a, text_b, text_c = (random_words(seed, 50) for seed in range(3))
    docs = make_documents(
        spark,
        [text_a, text_a, text_a, text_b, text_b, text_c],
        [4, 4, 9, None, 7, None],
    )
    docs = docs.withColumns(
        dict.fromkeys(["_document", "bits", "component_id"], F.lit("mine"))
    )
    groups = (
        simhash.near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    )
    assert sorted(map(tuple, groups), key=str) == sorted(
        [(4, 4), (4, 4), (9, 4), (None, 7), (7, 7), (None, None)], key=str
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.text for row in deduplicated_df.collect()) == sorted(
        [text_a, text_b, text_c]
    )
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_job_matches_brute_force_search(spark, small_feeds):
    docs = jobs.read_table(spark, small_feeds, "documents")
    rows = collect_by_id(jobs.group_near_duplicates(spark, small_feeds))
    assert_components_match(rows, dict(docs.select("doc_id", "text").collect()))
