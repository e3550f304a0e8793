"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caretier.llm import jaccard_join
from caretier.llm.common import parcels
from caretier.llm.count_tree import CountTree
from caretier.llm.jaccard_join import (
    JaccardSettings,
    find_similar_pairs,
    cluster_similar_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_documents_df,
    generate_words,
    split_words,
)
from tests.support import collect_sorted_tuples

SMALL_TILE_SETTINGS = JaccardSettings(shingles_per_group=100, sets_per_tile=4)


def make_shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(sets, percent):
    return [
        (left, right)
        for left, right in combinations(sorted(sets), 2)
        if 100 * len(sets[left] & sets[right])
        >= percent * len(sets[left] | sets[right])
        > 0
    ]


def make_near_duplicate_corpus(seed):
    """Build document clusters that straddle the similarity threshold, plus boilerplate texts."""
    rng, word_lists = random.Random(seed), []
    boilerplate = generate_words(rng, 40)
    for length in (8, 30, 70, 150):
        cluster = [generate_words(rng, length)]
        for _ in range(14):
            variant = rng.choice(cluster) + generate_words(rng, rng.randrange(4))
            variant[rng.randrange(len(variant))] += rng.choice(["", "x"])
            cluster.append(variant)
        word_lists += cluster
    word_lists += [
        boilerplate + generate_words(rng, rng.randrange(2, 16)) for _ in range(30)
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "b a",
        "A\tB",
        "É",
        "é",
    ]
    texts += ["1 2 3 4 5 6 7", "1 2 3 4 5 6 7 8", "z " * 9, "z " * 5, "z " * 4]
    return dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=60),
    st.integers(1, 100),
)
def test_count_tree_finds_all_pairs_or_spanning_forest(sets, percent):
    tokens = np.array([token for members in sets for token in members])
    tree = CountTree(tokens, np.array(list(map(len, sets))), percent)
    expected = brute_force_similar_pairs(dict(enumerate(sets)), percent)
    assert sorted(tree.links()) == [(a, b, len(sets[a] & sets[b])) for a, b in expected]
    forest = [edge[:2] for edge in tree.links(np.arange(len(sets)))]
    components = find_connected_components(range(len(sets)), forest)
    assert components == find_connected_components(range(len(sets)), expected)
    assert len(forest) == len(sets) - len(set(components.values()))


def test_dissimilar_sets_are_pruned_before_verification(monkeypatch):
    tree = CountTree(
        np.random.default_rng(1).integers(2**62, size=20_000), np.full(200, 100), 75
    )
    verified = []
    monkeypatch.setattr(
        tree, "_verify", lambda _, candidates: verified.extend(candidates) or ([], [])
    )
    assert list(tree.links()) == verified == []


@pytest.mark.parametrize(
    "chosen",
    [
        JaccardSettings(),
        SMALL_TILE_SETTINGS,
        SMALL_TILE_SETTINGS._replace(width=2, percent=90),
    ],
)
def test_clusters_match_brute_force(spark, monkeypatch, chosen):
    # The small-tile cases request more than MAX_GROUPS groups and are routed through relays.
    monkeypatch.setattr(parcels, "MAX_GROUPS", 30)
    monkeypatch.setattr(parcels, "MAX_DIRECT_GROUPS", 20)
    texts = make_near_duplicate_corpus(sum(chosen))
    sets = {doc_id: make_shingles(text, chosen.width) for doc_id, text in texts.items()}
    components = find_connected_components(
        sets, brute_force_similar_pairs(sets, chosen.percent)
    )
    assert collect_sorted_tuples(
        cluster_similar_documents(make_documents_df(spark, texts), chosen)
    ) == sorted((doc_id, len(sets[doc_id]), components[doc_id]) for doc_id in sets)


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = make_near_duplicate_corpus(1)
    sets = {doc_id: make_shingles(text, 5) for doc_id, text in texts.items()}
    min_id_by_set = {
        sets[doc_id]: doc_id for doc_id in sorted(sets, reverse=True) if sets[doc_id]
    }
    members_df, pairs_df = find_similar_pairs(
        make_documents_df(spark, texts), SMALL_TILE_SETTINGS
    )
    assert dict(collect_sorted_tuples(members_df, "doc_id", "set_id")) == {
        doc_id: min_id_by_set.get(sets[doc_id], doc_id) for doc_id in sets
    }
    assert collect_sorted_tuples(pairs_df) == [
        (left, right, len(sets[left] & sets[right]) / len(sets[left] | sets[right]))
        for left, right in brute_force_similar_pairs(
            {doc_id: sets[doc_id] for doc_id in min_id_by_set.values()}, 75
        )
    ]


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    rng = random.Random(2)
    shared_text = " ".join(generate_words(rng, 60))
    long_doc_words = generate_words(rng, 150_000)
    texts = {doc_id: f"{shared_text} copy{doc_id}" for doc_id in range(1000)}
    texts |= {
        -1: " ".join(long_doc_words),
        -2: " ".join(long_doc_words[:120_000]),
        -3: " ".join(long_doc_words[:80_000]),
    }
    join_tiles = jaccard_join._join_tiles
    tile_row_counts = []

    def join_tiles_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return join_tiles(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_join_tiles", join_tiles_spy)
    clusters_df = cluster_similar_documents(
        make_documents_df(spark, texts), JaccardSettings(sets_per_tile=20)
    )
    assert collect_sorted_tuples(clusters_df.groupBy("component_id").count()) == [
        (-3, 1),
        (-2, 2),
        (0, 1000),
    ]
    assert sum(tile_row_counts) < 1100


@pytest.mark.parametrize("texts", [{}, {1: None, 2: " ", 3: ""}])
def test_null_and_blank_texts_form_singleton_clusters(spark, texts):
    assert collect_sorted_tuples(
        cluster_similar_documents(make_documents_df(spark, texts))
    ) == [(doc_id, 0, doc_id) for doc_id in texts]
