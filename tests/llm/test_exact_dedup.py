"""Tests for quotient filters and exact deduplication, checked against in-memory references."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from caretier.llm.exact_dedup import QuotientFilter, find_exact_duplicates
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import collect_sorted_tuples


@given(st.sampled_from([1, 6, 60]), st.data())
def test_quotient_filters_of_any_size_merge_losslessly(bits, data):
    fingerprints = st.integers(0, 2**bits - 1) | st.integers(
        max(0, 2**bits - 9), 2**bits - 1
    )
    partitions = data.draw(st.lists(st.lists(fingerprints), min_size=1, max_size=4))
    partition_counts = (
        np.unique(np.array(partition, np.int64), return_counts=True)
        for partition in partitions
    )
    merged = QuotientFilter.merge(
        [QuotientFilter.of(*value_counts, bits) for value_counts in partition_counts],
        bits,
    )
    assert list(zip(*merged.entries())) == sorted(Counter(sum(partitions, [])).items())


@pytest.mark.parametrize(("bits", "per_filter"), [(60, 1000), (3, 5)])
def test_duplicates_match_brute_force_despite_fingerprint_collisions(
    spark, bits, per_filter
):
    whitespace_variants = [
        "a b",
        "a  b",
        "a\tb",
        "a \r\n\v\fb",
        " a b",
        "a b\n",
        "a b ",
        "A b",
        "a\xa0b",
        "ab",
    ]
    long_text = "word " * 300_000
    samples = [
        *EDGE_CASE_TEXTS,
        *whitespace_variants,
        long_text + "a",
        long_text + "b",
        long_text + "a",
        *["hot"] * 40,
        "last",
    ]
    texts = {50 - index: text for index, text in enumerate(samples)}
    ids_by_text = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()].append(
            doc_id
        )
    assert collect_sorted_tuples(
        find_exact_duplicates(make_documents_df(spark, texts), bits, per_filter)
    ) == sorted(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(content).hexdigest(),
        )
        for content, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_empty_input_has_no_duplicates(spark):
    assert find_exact_duplicates(make_documents_df(spark, {})).isEmpty()
