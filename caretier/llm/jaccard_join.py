"""Exact Jaccard similarity join of documents on their word shingles.

Sets are compared using R-trees of count vectors (``count_tree``), one tree per bounded-size tile.
A single corpus-wide tree would prune very little near its root, so tiles are built as follows:

1. Deduplicate identical sets, keeping the one with the smallest id.
2. For each rare shingle (``shingles``), use the smallest set containing it as a hub, and assign
   the candidate sets with that shingle to the hub's cell. Every similar pair shares some cell.
3. Split large cells into partitions. Each partition plus the hub forms a tile.
4. Compare each cell's partitions pairwise. When only clusters are needed, skip partitions that
   step 3 put in the same cluster, so a huge group of near duplicates takes linear time.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretier.llm.common.arrays import to_numpy_columns
from caretier.llm.common.components import connected_components, with_component_id
from caretier.llm.common.frames import (
    join_totals_skew_safe,
    select_document_texts,
    checkpoint_and_clean_shuffles,
    salt_groups,
    filter_texts_by_id,
)
from caretier.llm.common.tiles import meet_in_tiles
from caretier.llm.count_tree import CountTree
from caretier.llm.shingles import (
    select_prefix_shingles,
    compute_shingle_sets,
    compute_shingle_stats,
)
from caretier.runtime import materialize


class JaccardSettings(NamedTuple):
    """Similarity parameters and work unit sizes. The sizes never affect the result."""

    width: int = 5
    percent: int = 75
    shingles_per_group: int = 1_000_000
    shingles_per_tile: int = 500_000
    sets_per_tile: int = 200

    @property
    def tile_share(self) -> Column:
        """The fraction of a tile's capacity that a set uses."""
        size_fraction = F.col("n_shingles") / self.shingles_per_tile
        return F.least(
            F.greatest(size_fraction, F.lit(1 / self.sets_per_tile)), F.lit(1)
        )


class SimilarPairs(NamedTuple):
    """The result of a Jaccard similarity join.

    ``members``: ``doc_id``, ``n_shingles`` and ``set_id``, the smallest id with the same set.
    ``links``: every similar pair of distinct sets, as ``left_id`` < ``right_id`` and ``jaccard``.
    """

    members: DataFrame
    links: DataFrame


def cluster_similar_documents(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Cluster similar documents, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked if their shingle sets have a similarity of at least
    ``settings.percent``. ``component_id`` is the smallest id in the connected component.

    Words are split on spaces, tabs and ASCII line breaks, and A-Z are lowercased. A text shorter
    than the shingle width yields one shingle. A null or blank text has no shingles and no links.
    Exact duplicate rows count as one document, rows with a null id are dropped, and other columns
    are ignored.
    """
    members, cells, texts = _assign_sets_to_cells(docs, settings)
    hub_tiles = _build_hub_tiles(cells).withColumn("component_id", F.col("doc_id"))
    components = connected_components(
        _join_tiles(hub_tiles, texts, settings).drop("jaccard")
    )

    split_cells = with_component_id(
        cells.filter(F.col("parts") > 1), components, "doc_id"
    )
    split_cells = materialize(split_cells)
    spans_components = (F.min("component_id") < F.max("component_id")).alias("apart")
    if not split_cells.groupBy("hub").agg(spans_components).filter("apart").isEmpty():
        cross_edges = _join_tiles(
            _build_pairwise_tiles(split_cells, settings), texts, settings
        ).drop("jaccard")
        components = connected_components(components.union(cross_edges))
    return with_component_id(members, components, "set_id").select(
        "doc_id", "n_shingles", "component_id"
    )


def find_similar_pairs(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> SimilarPairs:
    """Find all similar pairs, using the same rules as ``cluster_similar_documents``.

    A group of n distinct near duplicates produces about n * n / 2 pairs.
    """
    members, cells, texts = _assign_sets_to_cells(docs, settings)
    split_cells = cells.filter(F.col("parts") > 1).withColumn(
        "component_id", F.col("doc_id")
    )
    tiles = _build_hub_tiles(cells.filter(F.col("parts") == 1))
    tiles = tiles.unionByName(
        _build_pairwise_tiles(split_cells, settings).drop("component_id")
    )
    return SimilarPairs(members, _join_tiles(tiles, texts, settings).distinct())


def _assign_sets_to_cells(
    docs: DataFrame, settings: JaccardSettings
) -> tuple[DataFrame, ...]:
    """Return the document-to-set mapping, the sets in each cell partition, and their texts."""
    if settings.width < 1 or not 1 <= settings.percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    texts = select_document_texts(docs)
    stats = compute_shingle_stats(texts, settings.width)
    distinct_sets = stats.sets.filter(F.col("n_shingles") > 0).groupBy(
        "digest", "n_shingles"
    )
    distinct_sets = materialize(distinct_sets.agg(F.min("doc_id").alias("doc_id")))
    set_ids = distinct_sets.withColumnRenamed("doc_id", "set_id")
    members = stats.sets.distinct().join(set_ids, ["digest", "n_shingles"], "left")
    members = members.select(
        "doc_id", "n_shingles", F.coalesce("set_id", "doc_id").alias("set_id")
    )

    prefixes = select_prefix_shingles(
        texts,
        stats,
        distinct_sets,
        settings.width,
        settings.percent,
        settings.shingles_per_group,
    )
    prefixes = checkpoint_and_clean_shuffles(prefixes)
    # Size filter: in a similar pair, the smaller set's maximum match size (``reach``) is at least
    # its own size, and that of both sets is at least the hub's size.
    size = F.col("n_shingles")
    max_match_size = F.col("reach")
    smallest = F.min(F.when(size <= max_match_size, F.struct(size, "doc_id"))).alias(
        "smallest"
    )
    hubs = prefixes.groupBy("shingle").agg(smallest, F.count("*").alias("sets"))
    hubs = hubs.filter(F.col("smallest").isNotNull() & (F.col("sets") > 1))
    cells = join_totals_skew_safe(prefixes, hubs, "shingle").filter(
        max_match_size >= F.col("smallest.n_shingles")
    )
    cells = checkpoint_and_clean_shuffles(
        cells.select(F.col("smallest.doc_id").alias("hub"), "doc_id", size).distinct()
    )
    cells = materialize(
        salt_groups(cells, ["hub"], F.col("doc_id"), settings.tile_share)
    )
    return (
        members,
        cells,
        checkpoint_and_clean_shuffles(filter_texts_by_id(texts, cells).distinct()),
    )


def _build_hub_tiles(cells: DataFrame) -> DataFrame:
    all_parts = F.sequence(F.lit(0), F.col("parts") - 1)
    parts = F.when(F.col("doc_id") == F.col("hub"), all_parts).otherwise(
        F.array("part")
    )
    exploded = cells.withColumn("part", F.explode(parts))
    return exploded.select(F.xxhash64("hub", "part").alias("tile"), "doc_id")


def _build_pairwise_tiles(cells: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Build tiles covering every pair of sets in a cell that are in different components."""
    sets = cells.drop("part", "parts")
    tiles = meet_in_tiles(sets, ["hub"], "doc_id", "component_id", settings.tile_share)
    return tiles.select(
        F.xxhash64("low", "high").alias("tile"), "doc_id", "component_id"
    )


def _join_tiles(
    tiles: DataFrame, texts: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Find similar pairs per tile; given ``component_id``, only those that merge components."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        shingles, sizes = compute_shingle_sets(
            tile["text"].combine_chunks(), settings.width
        )
        tile = tile.filter(sizes > 0)
        sizes = sizes[sizes > 0]
        doc_ids, *component_ids = to_numpy_columns(tile, *id_columns)
        links = list(CountTree(shingles, sizes, settings.percent).links(*component_ids))
        left, right, overlap = np.array(links, np.int64).reshape(-1, 3).T
        jaccard = overlap / (sizes[left] + sizes[right] - overlap)
        return pa.table(
            {"left_id": doc_ids[left], "right_id": doc_ids[right], "jaccard": jaccard}
        )

    id_columns = tiles.drop("tile").columns
    texts_by_tile = tiles.join(texts, "doc_id").groupBy("tile")
    return texts_by_tile.applyInArrow(
        join_tile, "left_id long, right_id long, jaccard double"
    )
