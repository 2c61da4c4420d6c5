import random
import re
import string
from collections import Counter

import pytest
import xxhash

from farelake.llm.multi_index import hamming_components
from farelake.llm.queries import near_duplicate_classes
from farelake.llm.simhash import drop_near_duplicates, cluster_by_simhash
from tests.builders import make_dataframe
from tests.comparison import count_row_occurrences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    rows_of,
    with_conflicting_columns,
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

pytestmark = pytest.mark.concurrent


def compute_expected_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def brute_force_groups(
    fingerprints: set[int], max_distance: int
) -> set[frozenset[int]]:
    unvisited, groups = set(fingerprints), set()
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbors = {
                x
                for x in unvisited
                if ((x ^ member) % 2**64).bit_count() <= max_distance
            }
            group += neighbors
            unvisited -= neighbors
        groups.add(frozenset(group))
    return groups


def brute_force_classes(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    fingerprints = {
        doc_id: compute_expected_fingerprint(text) for doc_id, text in texts.items()
    }
    group_by_fingerprint = {
        x: group
        for group in brute_force_groups({*fingerprints.values()}, 3)
        for x in group
    }
    min_id_by_group = {
        group_by_fingerprint[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    return {
        doc_id: (fingerprint, min_id_by_group[group_by_fingerprint[fingerprint]])
        for doc_id, fingerprint in fingerprints.items()
    }


@pytest.mark.parametrize(
    "distance, bucket_rows", [(0, 2048), (3, 2048), (3, 1), (2, 4), (4, 40)]
)
def test_hamming_components_match_brute_force_across_bucket_sizes(
    spark, distance, bucket_rows
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(150):
        walk = [rng.getrandbits(64)]
        for _ in range(2):
            bits_to_flip = rng.sample(range(64), rng.randint(1, distance + 1))
            walk.append(walk[-1] ^ sum(1 << bit for bit in bits_to_flip))
        fingerprints.update(walk)
    fingerprints.update(rng.getrandbits(20) << 44 for _ in range(150))
    signed_fingerprints = {x - 2**63 for x in fingerprints}
    components_df = hamming_components(
        make_dataframe(spark, "fingerprint bigint", zip(signed_fingerprints)),
        distance,
        bucket_rows,
    )
    labels = collect_by_id(components_df, "component", "fingerprint")
    groups = {
        frozenset(x for x in labels if labels[x] == label) for label in labels.values()
    }
    assert groups == {
        group
        for group in brute_force_groups(signed_fingerprints, distance)
        if len(group) > 1
    }


def test_clusters_match_brute_force_for_edge_cases_and_near_duplicates(
    spark, nothing_is_small
):
    long_text = prose(1, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "two words",
        *(f"{long_text} {prose(n, n)}" for n in range(12)),
    ]
    clusters_df = cluster_by_simhash(with_conflicting_columns(documents(spark, texts)))
    rows = count_row_occurrences(
        clusters_df, "doc_id", "fingerprint", "component_id"
    ).elements()
    expected = brute_force_classes(dict(enumerate(texts)))
    assert sorted(
        (doc_id, (fingerprint % 2**64, component_id))
        for doc_id, fingerprint, component_id in rows
    ) == list(expected.items())
    assert len({component_id for _, component_id in expected.values()}) < len(
        {fingerprint for fingerprint, _ in expected.values()}
    )


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_null_ids(spark):
    a, b, c, d = map(prose, range(4))
    rows = [
        (7, a),
        (3, a),
        (3, a),
        (None, a),
        (None, b),
        (None, b),
        (5, c),
        (5, d),
        (8, None),
        (9, ""),
    ]
    docs_df = with_conflicting_columns(rows_of(spark, ((*row, None) for row in rows)))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_row_occurrences(deduplicated_df, "doc_id", "text") == Counter(
        [(3, a), (None, b), (5, c), (5, d), (8, None)]
    )


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    texts = collect_by_id(spark.read.parquet(f"{sample_dir}/documents.parquet"), "text")
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, (fingerprint, component_id) in brute_force_classes(texts).items()
    ]
    assert count_row_occurrences(near_duplicate_classes(spark, sample_dir)) == Counter(
        expected
    )
