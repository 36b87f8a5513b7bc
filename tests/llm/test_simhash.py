import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import xxhash64

from cataloom.llm import queries, simhash
from cataloom.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_documents_df,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import sorted_rows


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, radius):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


def signed(bits):
    return bits - (bits >> 63 << 64)


def test_simhash_groups_query_matches_brute_force(spark, small_dir):
    docs = queries.read_documents(spark, small_dir).collect()
    fingerprints = {doc.doc_id: reference_fingerprint(doc.text) for doc in docs}
    groups = reference_groups(fingerprints, radius=2)
    assert len(set(groups.values())) < len(docs)
    assert sorted_rows(queries.simhash_groups(spark, small_dir)) == [
        (doc_id, f"{bits:016x}", groups[doc_id])
        for doc_id, bits in sorted(fingerprints.items())
    ]


def test_fingerprint_handles_short_texts_and_special_characters(spark):
    texts = [
        None,
        "",
        " \x0b",
        "One",
        "a\tB",
        "a b c",
        "a b c d",
        "É\xa0x \x1cy z",
        "a a a a a b",
    ]
    docs_df = make_documents_df(
        spark, [make_document(i, text) for i, text in enumerate(texts)]
    )
    result = sorted_rows(docs_df.select("doc_id", simhash.fingerprint()))
    assert result == [
        (i, signed(reference_fingerprint(text))) for i, text in enumerate(texts)
    ]


@pytest.mark.parametrize("radius", [0, 3])
def test_small_tiles_keep_chains_and_dense_clusters_connected(spark, radius):
    rng = random.Random(radius)

    def flip_random_bits(bits, n_flips):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))

    fingerprints = [rng.getrandbits(64) for _ in range(200)] + [0, 2**64 - 1]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randrange(3)) for _ in range(300)
    ]
    for _ in range(400):
        fingerprints.append(
            flip_random_bits(rng.choice(fingerprints), rng.randrange(6))
        )
    df = create_small_df(
        spark, enumerate(map(signed, fingerprints)), "id bigint, fingerprint bigint"
    )
    result_df = simhash.group_fingerprints(df, radius, tile_rows=16).select(
        "id", "component_id"
    )
    assert dict(result_df.collect()) == reference_groups(
        dict(enumerate(fingerprints)), radius
    )


def test_skewed_bucket_is_tiled_and_pairs_are_pruned_by_bit_count(spark):
    same_band = xxhash64("id").bitwiseAND(int("011" * 21, 2) << 1)
    pairs_df = simhash.assign_tile_pairs(
        spark.range(4000).select(same_band.alias("node")), 2, tile_rows=100
    )
    skewed_pairs = (
        pairs_df.filter("lane % 3 = 0").groupBy("lane", "low", "high").count().collect()
    )
    assert len({pair.lane for pair in skewed_pairs}) == 1
    assert max(pair["count"] for pair in skewed_pairs) < 300
    assert len(skewed_pairs) < 0.6 * 40 * 41 / 2


def test_groups_edge_case_documents(spark):
    result_df = simhash.group_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    )
    assert sorted_rows(result_df.select("doc_id", "component_id")) == [
        *[(None, None), (-8, -8), (1, 1), (1, 1), (2, 1)],
        *[(3, 3), (4, 4), (5, 4), (6, 6), (7, 7)],
    ]


def test_deduplication_keeps_one_unmodified_row_per_group(spark, spread_out):
    extra_docs = [
        make_document(None, EDGE_CASE_DOCUMENTS[3][1]),
        make_document(2, "the same id with another text"),
    ]
    deduped_df = simhash.drop_near_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, EDGE_CASE_DOCUMENTS + extra_docs)
        )
    )
    expected = [EDGE_CASE_DOCUMENTS[i] for i in (0, 3, 4, 6, 7, 8, 9)] + extra_docs[1:]
    assert sorted_rows(deduped_df) == sorted_rows(
        with_conflicting_columns(make_documents_df(spark, expected))
    )
    assert (
        "Exchange"
        not in deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Window")[0]
    )


def test_empty_input_produces_no_groups(spark):
    assert simhash.group_near_duplicates(make_documents_df(spark, [])).collect() == []
