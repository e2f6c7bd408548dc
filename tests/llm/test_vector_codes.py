import hashlib
import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from scanledger.llm import vector_codes
from scanledger.llm.queries import embedding_codes
from scanledger.llm.vector_blocks import VectorBlocks, hilbert_keys, hilbert_order
from scanledger.llm.vector_codes import (
    Quantiser,
    decode_vectors,
    encode_vectors,
    fit_codebooks,
)
from tests.llm.corpus import write_corpus
from tests.support.tables import to_multiset, make_df, read_records


def brute_force_report(rows):
    """Compute the expected report rows using arbitrary-precision Python integers."""
    rows = [
        row
        for row in rows
        if row[1] and None not in row[1] and np.isfinite(row[1]).all()
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    points = [[math.floor(4096 * float(np.float32(x))) for x in row[1]] for row in rows]
    sub_dim, codebooks = len(points[0]) // 8, []
    codes, errors = [""] * len(rows), [0] * len(rows)

    def find_nearest(vec, codebook):
        return min(
            (sum((a - b) ** 2 for a, b in zip(vec, c)), n)
            for n, c in enumerate(codebook)
        )

    for start in range(0, 8 * sub_dim, sub_dim):
        subvectors = [point[start : start + sub_dim] for point in points]
        codebook = subvectors[:16]
        for _ in range(6):
            clusters = {}
            for vec in subvectors:
                clusters.setdefault(find_nearest(vec, codebook)[1], []).append(vec)
            for cluster, members in clusters.items():
                codebook[cluster] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
        for i, (distance, cluster) in enumerate(
            find_nearest(vec, codebook) for vec in subvectors
        ):
            codes[i] += f"{cluster:02x}"
            errors[i] += distance
        codebooks += sum(codebook, [])
    digest = hashlib.sha256(",".join(map(str, codebooks)).encode()).hexdigest()
    by_label = Counter()
    for row, error in zip(rows, errors):
        by_label[row[2]] += error
    return [
        (
            row[0],
            code,
            *(n if n < 2**63 else None for n in (error, by_label[row[2]])),
            digest,
        )
        for row, code, error in zip(rows, codes, errors)
    ]


def random_rows(count, values, length=16):
    rng = np.random.default_rng(count)
    return [
        (count - n, rng.choice(values, length).tolist(), n % 3 or None)
        for n in range(count)
    ]


INVALID_VECTORS = [
    None,
    [],
    *([bad] + [0.0] * 15 for bad in (None, math.nan, math.inf, -math.inf)),
]
TABLES = {
    "ties": random_rows(300, np.arange(-2, 3) / 4096)
    + [(-1, vec, 1) for vec in INVALID_VECTORS],
    "too few, twice, null ids": [*random_rows(4, [-0.3, 0.7]), (None, [1.0] * 16, None)]
    * 2,
    "a hot vector": random_rows(99, [-1e-9, 0.5, 1])
    + [(-n, [0.1] * 16, 0) for n in range(60)],
    "huge": random_rows(40, [-3e5, 2e5, 0.5], 24)
    + random_rows(21, [-1e11, 1e9, 1e11], 24),
}


@pytest.mark.parametrize("name", TABLES)
def test_edge_case_tables_match_brute_force(spark, tmp_path, name):
    records = [dict(zip(("vec_id", "embedding", "label"), row)) for row in TABLES[name]]
    actual = embedding_codes(spark, write_corpus(tmp_path, embeddings=records))
    assert to_multiset(actual) == to_multiset(brute_force_report(TABLES[name]))


def test_sample_corpus_matches_brute_force(spark, corpus):
    rows = [tuple(row.values()) for row in read_records(corpus, "embeddings")]
    assert to_multiset(embedding_codes(spark, corpus)) == to_multiset(
        brute_force_report(rows)
    )


def test_block_size_invariance_and_reconstruction_error(spark, monkeypatch):
    valid_rows = random_rows(200, np.linspace(-1, 1, 99), 12)
    wrong_dim_rows = [(-1, [0.0] * 8, 0), (-2, [0.0] * 13, 0)]
    df = make_df(
        spark,
        "vec_id long, embedding array<float>, code int",
        valid_rows + wrong_dim_rows,
    )
    codebooks = fit_codebooks(
        df, Quantiser(parts=4, entries=5, rounds=2, block_size=1000)
    )
    monkeypatch.setattr(vector_codes, "SLAB_COMPONENTS", 1)
    refitted = fit_codebooks(df.repartition(7), Quantiser(4, 5, rounds=2, block_size=1))
    assert np.array_equal(refitted.entries, codebooks.entries)

    decoded_rows = decode_vectors(encode_vectors(df, codebooks), codebooks).collect()
    assert len(decoded_rows) == len(valid_rows)
    for row in decoded_rows:
        residuals = np.floor(np.multiply(row.embedding, 4096)) - np.multiply(
            row.decoded, 4096
        )
        assert (len(row.code), (residuals**2).sum()) == (4, row.error)
    assert (
        decode_vectors(make_df(spark, "code binary", [[None]]), codebooks)
        .first()
        .decoded
        is None
    )


@pytest.mark.parametrize("axes, bits", [(1, 8), (2, 5), (3, 3), (8, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_sorted_blocks_prune_candidates_without_losing_nearest_centroid():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-2000, 2000, (16, 8))
    points = centroids[rng.integers(0, 16, 20_001)] + rng.integers(
        -300, 300, (20_001, 8)
    )
    ordered = points[hilbert_order(points)]
    blocks = VectorBlocks.of(ordered, 32)
    assert blocks.shortlists(centroids).mean() < 0.2
    assert VectorBlocks.of(points, 32).shortlists(centroids).mean() > 0.9
    nearest = ((ordered[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.array_equal(blocks.assign(centroids)[0].ravel()[: len(points)], nearest)
    totals = [
        [*ordered[nearest == n].sum(axis=0), (nearest == n).sum()] for n in range(16)
    ]
    assert blocks.totals(centroids).tolist() == totals
