"""Verify candidate links and cluster the linked items without materializing pairs.

Candidate generation produces *cells*: groups of potentially linked items, each identified by its
minimum id. Every cell is compared exactly, in tiles of bounded size. A tile returns a link count
and one spanning edge per item. A pair that occurs in several cells is counted only in the first.

A large cell has a *core*, whose items are not compared with each other. When links are counted, the
core holds the items close enough to the centre that the triangle inequality guarantees every pair
is linked. Otherwise it holds all items connected through a sample of seeds. The remaining items are
compared with the entire cell.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_contains,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.llm.arrays import from_list_array, lengths_to_offsets, find_run_offsets
from starloom.llm.graphs import merge_components, compute_intersection_sizes
from starloom.llm.tasks import Columns, map_groups, map_chunks
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.scratch import stage

# A tile compares two blocks of a cell. Cells are hash-partitioned into blocks of about this size.
BLOCK_ROWS = 1024
BLOCK_BYTES = 4 << 20

# Approximate number of seeds per core. Seeds affect which pairs are compared, not which are linked.
SEED_ROWS = 256

# Margin for rounding error: borderline items are left out of the core and compared explicitly.
CORE_MARGIN = 1e-9


class Similarity(Protocol):
    """A similarity that decreases with a metric distance. Pairs link at or above ``threshold``."""

    threshold: float

    def are_linked(
        self, contents: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix of the links between the ``left`` and ``right`` indices."""

    def centre(self, contents: pa.Array) -> bytes:
        """Return a central point of the contents."""

    def to_centre(self, contents: pa.Array, centre: bytes) -> np.ndarray:
        """Return the similarity of each item to ``centre``."""

    def halfway(self) -> float:
        """Return the similarity at half the threshold distance."""


@dataclass(frozen=True)
class DeduplicatedItems:
    """Rows of ``id``, ``content`` and its size in ``bytes``, with exact duplicates collapsed.

    ``distinct`` has one row per ``digest``, with its minimum ``id``, ``copies`` and ``sketch``.
    """

    rows: DataFrame
    digests: DataFrame
    distinct: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, sketch_fn: Callable[[pa.Array], Columns], sketch_type: str
    ) -> DeduplicatedItems:
        """Deduplicate ``rows`` by content digest.

        ``sketch_fn`` returns digests and sketches. An item with a null digest is never linked.
        """
        rows = rows.where(col("id").isNotNull())
        sketches = map_chunks(
            rows.select("id", xxhash64("content").alias("version"), "content"),
            lambda batch: [batch["id"], batch["version"], *sketch_fn(batch["content"])],
            f"id long, version long, digest binary, sketch {sketch_type}",
        )
        chosen_version = max_by(struct("digest", "sketch"), "version").alias("chosen")
        sketches_by_id = stage(
            sketches.groupBy("id").agg(chosen_version).select("id", "chosen.*")
        )
        distinct_items = sketches_by_id.groupBy("digest").agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            any_value("sketch").alias("sketch"),
        )
        valid_items = stage(distinct_items.where(col("digest").isNotNull()))
        return cls(rows, sketches_by_id.select("id", "digest"), valid_items)

    def classes(
        self, cells: DataFrame, similarity: Similarity, count_links: bool = True
    ) -> DataFrame:
        """Return each ``id`` with ``n_links`` and ``class_id``, the minimum id in its component.

        ``cells`` has columns ``cell`` and ``id``. Exact duplicates are linked to each other and to
        every copy of their neighbours. If ``count_links`` is false, ``n_links`` is omitted and the
        same classes are computed with fewer comparisons.
        """
        links = _compute_links(self._members(cells), similarity, count_links)
        counts = links.groupBy(col("node").alias("id")).agg(
            F.sum("links").alias("links")
        )
        roots = connected_components(links).withColumnRenamed("node", "id")
        joined = self.distinct.join(counts, "id", "left").join(roots, "id", "left")
        digest_classes = joined.select(
            "digest",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("root", "id").alias("class_id"),
        )
        result = lookup(
            self.digests, stage(digest_classes.where(col("n_links") > 0)), "digest"
        ).select(
            "id",
            coalesce("n_links", lit(0)).alias("n_links"),
            coalesce("class_id", "id").alias("class_id"),
        )
        return result if count_links else result.drop("n_links")

    def _members(self, cells: DataFrame) -> DataFrame:
        """Return the items that belong to any cell, with their content and list of ``cells``.

        Each cell is merged into the first cell of the item that identifies it. A group of
        near-duplicates found in many slightly different cells is therefore compared only once.
        """
        cell_lists = stage(cells.groupBy("id").agg(collect_set("cell").alias("cells")))
        cell_mapping = cell_lists.where(array_contains("cells", col("id"))).select(
            col("id").alias("cell"), array_min("cells").alias("first")
        )
        entries = cell_lists.select("id", explode("cells").alias("cell"))
        remapped = lookup(
            entries, stage(cell_mapping.where(col("first") < col("cell"))), "cell"
        )
        cell_lists = remapped.groupBy("id").agg(
            collect_set(coalesce("first", "cell")).alias("cells")
        )
        joined = cell_lists.join(self.distinct.select("id", "copies"), "id").join(
            self.rows, "id"
        )
        chosen_version = max_by(
            struct("cells", "copies", "content", "bytes"), xxhash64("content")
        )
        return stage(
            joined.groupBy("id")
            .agg(chosen_version.alias("chosen"))
            .select("id", "chosen.*")
        )


def find_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Stage and return the ``size`` and minimum id (``cell``) of each multi-entry ``bucket``."""
    sizes = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("id").alias("cell")
    )
    return stage(sizes.where(col("size") > 1))


def components_to_cells(
    ids: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``cell`` and ``id`` of each row, excluding singleton components."""
    is_connected = np.bincount(labels)[labels] > 1
    return ids[labels[is_connected]], ids[is_connected]


def _compute_links(
    members: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Return rows of ``node``, a partial ``links`` count and the minimum id reached (``root``)."""
    entries = members.withColumn("cell", explode("cells"))
    size_aggs = _count_required_blocks(BLOCK_ROWS).alias(
        "blocks"
    ), _count_required_blocks(SEED_ROWS).alias("per_seed")
    large_cells = stage(
        entries.groupBy("cell").agg(*size_aggs).where(col("blocks") > 1)
    )
    if large_cells.isEmpty():
        single_tile_cells = entries.withColumns(
            dict.fromkeys(["block", "left", "right"], lit(0))
        )
        return _compared(single_tile_cells.withColumn("core", col("id")), similarity)
    # An item can only belong to a core in its first cell, so cores never overlap.
    core_candidates = lookup(
        members.withColumn("cell", array_min("cells")), large_cells, "cell", "inner"
    )
    seeded = core_candidates.withColumn(
        "is_seed", pmod(xxhash64("cell", "id"), "per_seed") == 0
    )
    core_links = (_link_central_cores if count_links else _link_connected_cores)(
        seeded, similarity
    )
    cores = core_links.select(col("node").alias("id"), col("root").alias("core"))
    return _compared(
        _assign_tiles(members.join(cores, "id", "left")), similarity
    ).unionByName(core_links)


def _count_required_blocks(rows_per_block: int) -> Column:
    """Return how many blocks a group needs, given ``rows_per_block`` and ``BLOCK_BYTES``."""
    return ceil(greatest(count("*") / rows_per_block, F.sum("bytes") / BLOCK_BYTES))


def _link_connected_cores(seeded: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare items with the seeds and link each connected item to the minimum id in its core."""
    block = when(col("is_seed"), 0).otherwise(1 + pmod(xxhash64("id"), "blocks"))
    right_blocks = when(col("is_seed"), sequence(lit(0), "blocks")).otherwise(
        array(block)
    )
    with_blocks = seeded.withColumns(
        {"block": block, "left": lit(0), "core": col("id")}
    )
    components = connected_components(
        _compared(with_blocks.withColumn("right", explode(right_blocks)), similarity)
    )
    roots = components.select(col("root").alias("node"), "root").distinct()
    return stage(components.unionByName(roots).withColumn("links", lit(1).cast("long")))


def _link_central_cores(seeded: DataFrame, similarity: Similarity) -> DataFrame:
    """Link all items that lie within half the threshold distance of the seeds' centre."""
    min_similarity = similarity.halfway() + CORE_MARGIN

    def find_centres(seeds: pa.RecordBatch) -> Columns:
        offsets = find_run_offsets(seeds["cell"].to_numpy())
        contents = seeds["content"]
        centres = [
            similarity.centre(contents[start:end]) for start, end in pairwise(offsets)
        ]
        return seeds["cell"].take(offsets[:-1]), centres

    def filter_core_items(batch: pa.RecordBatch) -> Columns:
        batch = batch.sort_by("cell")
        scores = [
            similarity.to_centre(
                batch["content"][start:end], batch["centre"][start].as_py()
            )
            for start, end in pairwise(find_run_offsets(batch["cell"].to_numpy()))
        ]
        return (
            batch.select(["cell", "id", "copies"])
            .filter(np.hstack(scores) >= min_similarity)
            .columns
        )

    seeds = seeded.where("is_seed").select("cell", "id", "content")
    centres = stage(
        map_groups(seeds, ["cell"], find_centres, "cell long, centre binary")
    )
    with_centres = lookup(
        seeded.select("cell", "id", "copies", "content"), centres, "cell", "inner"
    )
    core_items = stage(
        map_chunks(with_centres, filter_core_items, "cell long, node long, copies long")
    )
    totals = core_items.groupBy("cell").agg(
        F.min("node").alias("root"), F.sum("copies").alias("all")
    )
    link_count = (col("all") - col("copies")).alias("links")
    return stage(lookup(core_items, totals, "cell").select("node", "root", link_count))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each item to every tile that has its block on the ``left`` or ``right`` side.

    A cell's largest core (``main``) gets dedicated blocks, which are paired only with the cell's
    remaining (outer) blocks.
    """
    entries = members.withColumn("cell", explode("cells"))
    core_sizes = entries.groupBy("cell", "core").agg(
        _count_required_blocks(BLOCK_ROWS).alias("blocks")
    )
    main_core = F.max(when(isnotnull("core"), struct("blocks", "core"))).alias("main")
    layout = core_sizes.groupBy("cell").agg(F.sum("blocks").alias("blocks"), main_core)
    with_layout = lookup(
        entries, stage(layout.where("blocks > 1 OR main IS NOT NULL")), "cell"
    )
    num_blocks = coalesce("blocks", lit(1))
    id_hash = xxhash64("id")
    num_outer = num_blocks - zeroifnull("main.blocks")
    in_main = col("core") == col("main.core")
    block = when(in_main, num_outer + pmod(id_hash, "main.blocks")).otherwise(
        pmod(id_hash, num_outer)
    )
    num_tiles = when(in_main, num_outer).otherwise(num_blocks)
    return (
        with_layout.where(num_tiles > 0)
        .withColumn("block", block)
        .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        .withColumns(
            {"left": least("block", "other"), "right": greatest("block", "other")}
        )
        .withColumn("core", coalesce("core", "id"))
    )


def _compared(tiled: DataFrame, similarity: Similarity) -> DataFrame:
    tile_keys = ["cell", "left", "right"]
    rows = tiled.select(*tile_keys, "block", "id", "copies", "core", "cells", "content")
    schema = "node long, root long, links long"
    return stage(
        map_groups(
            rows, tile_keys, lambda tiles: _compare_tiles(tiles, similarity), schema
        )
    )


def _compare_tiles(tiles: pa.RecordBatch, similarity: Similarity) -> Columns:
    cell, left_block, right_block = (
        tiles[name].to_numpy() for name in ("cell", "left", "right")
    )
    ids = tiles["id"].to_numpy()
    copies = tiles["copies"].to_numpy()
    block = tiles["block"].to_numpy()
    core = tiles["core"].to_numpy()
    roots = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    for start, end in pairwise(find_run_offsets(cell, left_block, right_block)):
        tile = slice(start, end)
        left = np.flatnonzero(block[tile] == left_block[start])
        right = np.flatnonzero(block[tile] == right_block[start])
        is_new_pair = (left[:, None] < right) | (
            left_block[start] != right_block[start]
        )
        is_new_pair &= core[start + left, None] != core[start + right]
        cells, offsets = from_list_array(tiles["cells"][tile])
        if (is_earlier := cells < cell[start]).any():
            is_new_pair &= (
                compute_intersection_sizes(
                    (cells[is_earlier], lengths_to_offsets(is_earlier)[offsets]),
                    left,
                    right,
                )
                == 0
            )
        if not is_new_pair.any():
            continue
        is_linked = is_new_pair & similarity.are_linked(
            tiles["content"][tile], left, right
        )
        link_counts[start + left] += is_linked @ copies[start + right]
        link_counts[start + right] += copies[start + left] @ is_linked
        rows, columns = np.nonzero(is_linked)
        roots[tile] = ids[tile][
            merge_components(np.arange(end - start), left[rows], right[columns])
        ]
    return ids[link_counts > 0], roots[link_counts > 0], link_counts[link_counts > 0]
