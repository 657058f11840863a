import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from clipwise.llm import simhash
from clipwise.llm.components import to_star_edges
from clipwise.session import create_local_df
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_documents,
    prose,
    reference_component_ids,
    words,
)

CONFLICTING_COLUMNS = ("fingerprint", "component_id", "chosen", "_root")


def reference_fingerprint(text):
    tokens = [word.encode().lower() for word in words(text)]
    shingles = [
        b" ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def corpus():
    base_text = prose(7, 1500)
    variants = [(1000 + i, f"{base_text} {prose(i, i)}") for i in range(30)]
    return [
        *make_edge_case_documents(70_000),
        *variants,
        (2000, base_text.replace("ka", "KA").replace(" ", " \t")),
    ]


def test_components_match_all_pairs_reference(spark):
    ids, texts = zip(*corpus(), strict=True)
    fingerprints = [reference_fingerprint(text) for text in texts]
    component_ids = reference_component_ids(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    assert (
        len(
            {
                fingerprint
                for fingerprint, component_id in zip(
                    fingerprints, component_ids, strict=True
                )
                if component_id == 1000
            }
        )
        > 5
    )
    actual = simhash.near_duplicates(
        documents(spark, corpus(), CONFLICTING_COLUMNS)
    ).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == Counter(zip(ids, fingerprints, component_ids, strict=True))


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 4), (1, 256), (2, 256), (2, 8), (3, 32)]
)
def test_spanning_edges_preserve_components_with_oversized_buckets(
    spark, max_distance, max_bucket
):
    rng = random.Random(max_distance)
    fingerprints = set()
    for _ in range(150):
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre,
            centre
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(1, max_distance + 1))
            ),
        }
    fingerprints |= {
        centre ^ sum(1 << bit for bit in rng.sample(range(34, 64), rng.randint(3, 5)))
        for _ in range(500)
    }
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    expected = reference_component_ids(
        signed,
        lambda a, b: ((signed[a] ^ signed[b]) % 2**64).bit_count() <= max_distance,
    )

    edges = simhash.find_spanning_edges(
        create_local_df(spark, zip(signed), "fingerprint long"),
        max_distance,
        max_bucket,
    )
    roots = dict(
        zip(
            *to_star_edges(*(column.to_numpy() for column in edges.toArrow().columns)),
            strict=True,
        )
    )
    assert [roots.get(value, value) for value in signed] == expected


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (3, prose(0)),
        (1, prose(0)),
        (1, prose(0)),
        (2, prose(1)),
        (5, None),
        (4, ""),
        (None, prose(1)),
    ]
    docs = documents(spark, rows, CONFLICTING_COLUMNS)
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_row_counts(deduped_df.select("doc_id", "text")) == Counter(
        [(1, prose(0)), (2, prose(1)), (4, ""), (None, prose(1))]
    )
