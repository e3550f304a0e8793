"""Tests for embedding deduplication, checked against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from caretier.llm import embedding_dedup
from caretier.llm.binary_codes import learn_codebook, learn_rotation
from caretier.llm.embedding_dedup import find_near_duplicate_vectors
from caretier.operators.frames import create_local_df
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import collect_sorted_tuples


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>, label int")
    )


def normalize_rows(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosines, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def test_learned_rotation_reduces_quantization_error_and_balances_bits():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 64)) * np.linspace(0.1, 3, 64)
    rotation = learn_rotation(points, rng)
    np.testing.assert_allclose(rotation @ rotation.T, np.eye(64), atol=1e-9)
    assert np.abs(points @ rotation).sum() > 1.1 * np.abs(points).sum()
    shifted_points = normalize_rows(normalize_rows(points) + 0.06)
    bits = (
        learn_codebook(shifted_points, 8, 0.93, 0.99, seed=0).encode(shifted_points) & 1
    )
    assert np.abs(bits.mean(axis=0) - 0.5).max() < 0.06


@pytest.mark.parametrize(("width", "offset"), [(64, 0.0), (200, 0.8)])
def test_high_recall_just_above_threshold_and_no_matches_below(spark, width, offset):
    rng = np.random.default_rng(width)
    anchors = normalize_rows(rng.normal(size=(1200, width)) + offset)
    cosines = np.where(np.arange(1200) < 900, 0.9301, 0.9299)
    vectors = np.vstack([anchors, rotate_vectors(anchors, cosines, rng)])
    expected = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate((7 * vectors).tolist())]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), sample_size=500, vectors_per_bucket=16
    )
    match_counts = np.array(
        [count for _, count in collect_sorted_tuples(result_df, "vec_id", "n_links")]
    )
    assert (
        match_counts <= expected
    ).all() and match_counts.sum() >= 0.95 * expected.sum() >= 1700


def test_match_counts_and_components_for_dense_cluster_with_duplicates_and_chain(spark):
    rng = np.random.default_rng(3)
    cluster = rotate_vectors(np.eye(16)[[5] * 120], np.full(120, 0.999), rng)
    angles = np.arange(8) * 0.2
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 14)])
    vectors = np.vstack(
        [cluster, cluster[[0] * 30], chain, normalize_rows(rng.normal(size=(80, 16)))]
    )
    labels = (np.arange(len(vectors)) % 50 == 7).astype(int)
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(
            make_embeddings_df(spark, rows), vectors_per_part=25
        )
    ) == [
        (vec_id, count - 1, components[vec_id], components[vec_id] == vec_id)
        for vec_id, count in enumerate(adjacency.sum(axis=1))
    ]


def test_loose_cluster_is_compared_pairwise_but_tight_cluster_scales_linearly(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    tight_cluster = rotate_vectors(np.eye(32)[[0] * 1500], np.full(1500, 0.9995), rng)
    loose_cluster = rotate_vectors(
        np.eye(32)[[1] * 150], rng.uniform(0.95, 0.995, 150), rng
    )
    vectors = np.vstack([tight_cluster, loose_cluster])
    tile_row_counts = []
    original_meet_in_tiles = embedding_dedup.meet_in_tiles

    def record_tile_row_counts(*args):
        tiles = original_meet_in_tiles(*args)
        tile_row_counts.append(
            tiles.filter("point < 1500").groupBy("table").count().collect()
        )
        return tiles

    monkeypatch.setattr(embedding_dedup, "meet_in_tiles", record_tile_row_counts)
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), vectors_per_part=40
    )
    match_counts = np.array(
        [count for _, count in collect_sorted_tuples(result_df, "vec_id", "n_links")]
    )
    expected = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    assert (match_counts[:1500] == 1499).all() and all(
        size <= 3000 for _, size in tile_row_counts[0]
    )
    assert (match_counts <= expected).all() and match_counts[
        1500:
    ].sum() >= 0.98 * expected[1500:].sum()


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    rows += [(23, [-1.0, -1.0], 1), (24, [1.0], 1), (25, [1.0] * 100_000, 1)]
    similar_rows = [
        (30, [1.0, 1.0], 1),
        (31, [1e300, 1e300], 1),
        (32, [1e-300, 1.1e-300], 1),
    ]
    actual = collect_sorted_tuples(
        find_near_duplicate_vectors(
            make_embeddings_df(
                spark, [*rows, *similar_rows, similar_rows[0], (None, [1.0], 1)]
            )
        )
    )
    assert actual[:-3] == [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    assert actual[-3:] == [(30, 2, 30, True), (31, 2, 30, False), (32, 2, 30, False)]


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [2.0], 1)]])
def test_handles_empty_and_single_row_input(spark, rows):
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows))
    ) == [(1, 0, 1, True)] * len(rows)
