"""Near-duplicate detection for embeddings, using binary code retrieval and cosine reranking.

Each hash table (``binary_codes``) groups by one substring of the codes. A task processes one
bucket, or two partitions of a large one, and returns link counts and a spanning forest rather than
pairs. Only the codes are replicated to every table. A vector is shuffled only to the buckets where
it has a candidate. Vectors in a dense cluster are known to match without pairwise comparison, so
even a cluster holding a third of all rows is processed in linear time.
"""

import math
from collections.abc import Iterator
from operator import add, mul, truediv

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from caretier.llm.binary_codes import Codebook, learn_codebook, to_unit_vectors
from caretier.llm.common.arrays import (
    to_list_array,
    to_numpy_columns,
    lengths_to_offsets,
)
from caretier.llm.common.components import (
    connected_components,
    local_connected_components,
    with_component_id,
)
from caretier.llm.common.frames import (
    join_totals_skew_safe,
    checkpoint_and_clean_shuffles,
)
from caretier.llm.common.tasks import distribute_library
from caretier.llm.common.tiles import meet_in_tiles
from caretier.llm.common.words import to_binary_array, flatten_text_bytes
from caretier.operators.frames import create_local_df
from caretier.runtime import materialize

_MATCH_SCHEMA = "point long, linked long, root long"
_BUCKET_KEYS = ["label", "width", "table", "substring"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]

# Prevents rounding errors from incorrectly including a vector in a clique.
_CLIQUE_MARGIN = 1e-9


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    *,
    recall: float = 0.99,
    sample_size: int = 10_000,
    vectors_per_bucket: int = 64,
    vectors_per_part: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Find near-duplicate vectors and group them into connected components.

    Returns one row per vector with ``vec_id``, ``n_links``, ``component_id`` and ``kept``. Two rows
    are linked only if they share a ``label`` and their ``embedding`` columns have a cosine
    similarity of at least ``min_cosine``. Identical vectors are always linked. Pairs at the
    threshold are found with a probability of about ``recall``, and closer pairs more often. The
    codebook is trained on at most ``sample_size`` vectors, but every vector is indexed.

    ``component_id`` is the smallest id in the component, and that row is kept. A vector has no
    links if its label is null, or if it is null, empty, all zeros or has a null or non-finite
    element. Vectors of different lengths are never linked. Fully duplicate rows count as one
    vector, and rows with a null id and extra columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    rows = embeddings.filter(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"),
        "label",
        F.when(is_valid, vector).alias("embedding"),
    )
    rows = rows.distinct()
    points = rows.filter(F.col("label").isNotNull() & F.col("embedding").isNotNull())
    points = points.groupBy("label", "embedding")
    points = checkpoint_and_clean_shuffles(
        points.agg(F.min("vec_id").alias("point"), F.count("*").alias("copies"))
    )

    max_label_count = points.groupBy("label").count().agg(F.max("count")).first()[0]
    if max_label_count:
        sample = points.orderBy(F.xxhash64(F.lit(seed), "point")).limit(sample_size)
        sample = to_unit_vectors(sample.select("embedding").toArrow()["embedding"])
        bits = max(1, math.ceil(math.log2(max_label_count / vectors_per_bucket)))
        codebook = learn_codebook(sample, bits, min_cosine, recall, seed)
        matches = checkpoint_and_clean_shuffles(
            _search_hash_tables(points, codebook, min_cosine, vectors_per_part)
        )
    else:
        matches = create_local_df(embeddings.sparkSession, [], _MATCH_SCHEMA)

    link_counts = matches.groupBy("point").agg(F.sum("linked").alias("linked"))
    components = connected_components(matches.select("point", "root"))
    points = materialize(
        with_component_id(
            points.join(link_counts, "point", "left"), components, "point"
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    return rows.join(points, ["label", "embedding"], "left").select(
        "vec_id",
        (F.coalesce("linked", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _search_hash_tables(
    points: DataFrame, codebook: Codebook, min_cosine: float, vectors_per_part: int
) -> DataFrame:
    """Return the link count and smallest connected point id for each point in each tile."""
    distribute_library(points.sparkSession)
    codebook_bc = points.sparkSession.sparkContext.broadcast(codebook)
    vectors = points.drop("label")

    @F.arrow_udf("substrings array<long>, code binary")
    def encode_embeddings(embeddings: pa.Array) -> pa.Array:
        codes = codebook_bc.value.encode(
            to_unit_vectors(embeddings, len(codebook_bc.value.center))
        )
        lengths = np.full(*codes.shape)
        flat_codes = codes.ravel()
        packed = flat_codes.astype(codebook_bc.value.substring_type)
        fields = to_list_array(flat_codes, lengths), to_binary_array(
            packed, packed.itemsize * lengths_to_offsets(lengths)
        )
        return pa.StructArray.from_arrays(fields, ["substrings", "code"])

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.take(
            np.flatnonzero(
                np.bincount(np.append(*_find_candidate_pairs(tile, codebook_bc.value)))
            )
        )

    def rerank(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, codebook_bc.value, min_cosine)

    def search(tiles: DataFrame) -> DataFrame:
        candidates = _group_by_tile(tiles).applyInArrow(filter_candidates, tiles.schema)
        return _group_by_tile(candidates.join(vectors, "point")).applyInArrow(
            rerank, _MATCH_SCHEMA
        )

    single_tile_cols = dict.fromkeys(["part", "low", "high"], F.lit(0))
    coded = points.withColumns(
        {"coded": encode_embeddings("embedding"), "width": F.size("embedding")}
    )
    coded = materialize(coded.select("point", "label", "width", "coded.*"))
    bucket_sizes = (
        _explode_substrings(coded)
        .groupBy(*_BUCKET_KEYS)
        .agg(F.count("*").alias("crowd"))
    )
    hot_buckets = materialize(bucket_sizes.filter(F.col("crowd") > vectors_per_part))
    if hot_buckets.isEmpty():
        return search(
            _explode_substrings(coded).withColumns(
                {"root": F.col("point"), **single_tile_cols}
            )
        )

    largest_bucket = F.max(F.struct("crowd", *_BUCKET_KEYS)).alias("home")
    assignments = (
        _explode_substrings(coded).join(hot_buckets, _BUCKET_KEYS).groupBy("point")
    )
    assignments = materialize(
        assignments.agg(largest_bucket, F.collect_list("table").alias("crowded_tables"))
    )
    cliques = materialize(
        _find_clique_matches(
            materialize(vectors.join(assignments, "point")), min_cosine
        )
    )
    coded = coded.join(assignments.drop("home"), "point", "left")
    coded = coded.join(cliques.drop("linked"), "point", "left")
    entries = _explode_substrings(
        materialize(coded.withColumn("root", F.coalesce("root", "point")))
    )
    is_hot = F.array_contains("crowded_tables", F.col("table")).eqNullSafe(True)
    regular_rows, hot_rows = (
        entries.filter(condition).drop("crowded_tables")
        for condition in (~is_hot, is_hot)
    )
    tiled_rows = meet_in_tiles(
        hot_rows, _BUCKET_KEYS, "point", "root", F.lit(1 / vectors_per_part)
    )
    return search(
        regular_rows.withColumns(single_tile_cols).unionByName(tiled_rows)
    ).unionByName(cliques)


def _explode_substrings(coded: DataFrame) -> DataFrame:
    entry = F.posexplode("substrings").alias("table", "substring")
    return coded.select("*", entry).drop("substrings")


def _group_by_tile(rows: DataFrame) -> GroupedData:
    return rows.repartition(*_TILE_KEYS).groupBy(*_TILE_KEYS)


def _find_clique_matches(members: DataFrame, min_cosine: float) -> DataFrame:
    """Return matches for the points near the centroid of their largest bucket (``home``).

    A point qualifies if it is within half the maximum angle of the centroid, so any two such points
    match by the triangle inequality.
    """

    def dot(left: Column | str, right: Column | str) -> Column:
        return F.aggregate(F.zip_with(left, right, mul), F.lit(0.0), add)

    # Divide by the largest absolute value first to avoid overflow when computing the L2 norm.
    max_abs = F.array_max(F.transform("embedding", F.abs))
    for scale in (max_abs, F.sqrt(dot("embedding", "embedding"))):
        scales = F.array_repeat(scale, F.size("embedding"))
        members = members.withColumn(
            "embedding", F.zip_with("embedding", scales, truediv)
        )

    sums = members.select("home", F.posexplode("embedding")).groupBy("home", "pos")
    sums = sums.agg(F.struct("pos", F.sum("col").alias("total")).alias("axis"))
    centroid = F.sort_array(F.collect_list("axis"))["total"]
    centroids = sums.groupBy("home").agg(centroid.alias("center"))
    cosine = F.try_divide(dot("embedding", "center"), F.sqrt(dot("center", "center")))
    clique_points = join_totals_skew_safe(members, centroids, "home")
    clique_points = clique_points.filter(
        cosine >= math.sqrt((1 + min_cosine) / 2) + _CLIQUE_MARGIN
    )
    clique_points = materialize(clique_points.select("home", "point", "copies"))
    totals = clique_points.groupBy("home").agg(
        F.sum("copies").alias("all"), F.min("point").alias("root")
    )
    link_count = (F.col("all") - F.col("copies")).alias("linked")
    return join_totals_skew_safe(clique_points, totals, "home").select(
        "point", link_count, "root"
    )


def _search_tile(tile: pa.Table, codebook: Codebook, min_cosine: float) -> pa.Table:
    tile = tile.sort_by("point")
    points, copy_counts = to_numpy_columns(tile, "point", "copies")
    left, right = _find_candidate_pairs(tile, codebook)
    vectors = to_unit_vectors(tile["embedding"])
    is_similar = (vectors @ vectors.T)[left, right] >= min_cosine
    left, right = left[is_similar], right[is_similar]
    link_counts = np.zeros(len(points), np.int64)
    np.add.at(link_counts, np.append(left, right), copy_counts[np.append(right, left)])
    roots = points[local_connected_components(len(points), left, right)]
    return pa.table({"point": points, "linked": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _find_candidate_pairs(tile: pa.Table, codebook: Codebook) -> tuple[np.ndarray, ...]:
    """Return pairs in the Hamming radius not covered by a clique, earlier table or other tile."""
    parts, cliques, low, high, table = to_numpy_columns(
        tile, "part", "root", "low", "high", "table"
    )
    pair_mask = np.triu(cliques[:, None] != cliques) & (
        (parts[:, None] != parts) | (low == high)
    )
    distances = np.zeros(pair_mask.shape, np.uint16)
    content, _ = flatten_text_bytes(tile["code"].combine_chunks())
    for table_index, substrings in enumerate(
        content.view(codebook.substring_type).reshape(len(tile), -1).T
    ):
        substring_distances = np.bitwise_count(substrings[:, None] ^ substrings)
        distances += substring_distances
        if table_index < table[0]:
            pair_mask &= substring_distances > 0
    return np.nonzero(pair_mask & (distances <= codebook.radius))
