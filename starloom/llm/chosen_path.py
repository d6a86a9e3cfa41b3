"""Jaccard similarity self-join of documents on word n-grams, using the Chosen Path algorithm.

See Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each set is
embedded as ``SIGNATURE_SIZE`` MinHash values. A bucket samples 1/threshold signature positions on
average and splits into one child per value found there, so a pair at the threshold shares one child
on average and less similar pairs are pruned. Small buckets are brute-forced, as are those too dense
in similar pairs to benefit from splitting. Candidates are verified on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from starloom.llm.arrays import (
    mix64,
    offsets_to_parent_indices,
    find_run_offsets,
    to_binary,
    to_matrix,
)
from starloom.llm.graphs import connect_in_buckets
from starloom.llm.links import (
    DeduplicatedItems,
    components_to_cells,
    find_candidate_buckets,
)
from starloom.llm.shingles import (
    JaccardSimilarity,
    build_shingle_sets,
    compute_minhash_signatures,
)
from starloom.llm.tasks import Columns, map_groups, map_partitions, sanitized_text
from starloom.operators.joins import lookup, union_all
from starloom.scratch import stage

SIGNATURE_SIZE = 128

# Number of splits at the start of every run, before any bucket sizes are computed.
INITIAL_DEPTH = 2

# Buckets too large for a task are expanded this many levels at a time.
LEVELS_PER_STEP = 4

# A batch has enough runs for paths of this depth. Sets on deeper paths may need another batch.
TYPICAL_DEPTH = 6

# A pair counts as close if its estimated similarity is at least this fraction of the threshold.
CLOSE_FRACTION = 0.9

# A bucket is dense if at least one in this many of its pairs is close.
PAIRS_PER_MATCH = 8

# Sample size for estimating the density of a bucket that is too large for a task.
DENSITY_SAMPLE = 128


@dataclass(frozen=True)
class ChosenPathJoin:
    """Find near-duplicate documents by Jaccard similarity.

    ``recall`` is the probability of finding a pair exactly at the threshold; it quickly approaches
    1 for more similar pairs. Buckets of up to ``task_rows`` rows finish their recursion within one
    task, and those of up to ``brute_force_rows`` rows are not split further.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    brute_force_rows: int = 64
    task_rows: int = 512

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be from 0.5 to 1, and recall between 0 and 1"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id`` (minimum id in its component), ``n_links`` and ``kept``.

        Texts are lowercased and split on ASCII whitespace. A text shorter than one shingle,
        including a null or empty text, matches only texts with the same words. Rows with a null id
        are dropped. Rows that share an id count as one document, using one of their texts.
        """
        clusters = self._classes(docs, count_links=True)
        is_kept = (col("doc_id") == col("class_id")).alias("kept")
        return clusters.select("doc_id", "class_id", "n_links", is_kept)

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep one row per cluster, the one with the minimum id, plus all rows with a null id."""
        kept_ids = (
            self._classes(docs, count_links=False)
            .where("doc_id = class_id")
            .select("doc_id")
        )
        kept_rows = docs.select("doc_id", struct("*").alias("row")).join(
            kept_ids, "doc_id", "semi"
        )
        deduped = kept_rows.groupBy("doc_id").agg(
            max_by("row", xxhash64("row.text")).alias("row")
        )
        return deduped.select("row.*").union(docs.where(col("doc_id").isNull()))

    def runs_needed(self, depth: int) -> int:
        """Return the number of runs needed to reach the target recall at the given path depth."""
        agreement = np.arange(SIGNATURE_SIZE + 1) / SIGNATURE_SIZE
        branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        survival = 1.0 * (np.arange(SIGNATURE_SIZE + 1) >= self._least_agreeing())
        for _ in range(depth):
            extinction = 1 - agreement * survival
            survival = 1 - extinction**branches * (
                1 - extra_branch_prob + extra_branch_prob * extinction
            )
        pmf = self._agreement_chances()
        return next(
            num_runs
            for num_runs in count(1)
            if pmf @ (1 - survival) ** num_runs < 1 - self.recall
        )

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial PMF of the number of MinHash matches for a pair at the threshold."""
        p, q = self.threshold, 1 - self.threshold
        counts = range(SIGNATURE_SIZE + 1)
        return np.array(
            [
                math.comb(SIGNATURE_SIZE, n) * p**n * q ** (SIGNATURE_SIZE - n)
                for n in counts
            ]
        )

    def _least_agreeing(self) -> int:
        """Return a candidate's minimum MinHash matches, using 10% of the false-negative budget."""
        return int(
            np.searchsorted(self._agreement_chances().cumsum(), (1 - self.recall) / 10)
        )

    def _sign(self, texts: pa.Array) -> Columns:
        hashes, offsets = shingle_sets = build_shingle_sets(texts, self.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets)
        ]
        return digests, to_binary(
            compute_minhash_signatures(shingle_sets, SIGNATURE_SIZE)
        )

    def _classes(self, docs: DataFrame, count_links: bool) -> DataFrame:
        rows = docs.select(
            col("doc_id").cast("long").alias("id"), sanitized_text().alias("content")
        )
        items = DeduplicatedItems.of(
            rows.withColumn("bytes", octet_length("content")), self._sign, "binary"
        )
        similarity = JaccardSimilarity(self.threshold, self.shingle_words)
        clusters = items.classes(self._cells(items.distinct), similarity, count_links)
        return clusters.withColumnRenamed("id", "doc_id")

    def _cells(self, sketches: DataFrame) -> DataFrame:
        """Generate candidate cells in batches of runs, retrying sets still below the target recall.

        Each run adds 1 / ``runs_needed(depth)`` to a set's coverage, where ``depth`` is that of the
        set's deepest path in the run. By Hölder's inequality, once its coverage reaches 1, each
        of its matches has been found with the target recall.
        """
        batch_size = self.runs_needed(TYPICAL_DEPTH)
        base_coverage = 1 / self.runs_needed(INITIAL_DEPTH)
        sketches = sketches.select("id", "sketch")
        batches = []
        for num_runs in count(batch_size, batch_size):
            batches.append(
                stage(self._descend(sketches, range(num_runs - batch_size, num_runs)))
            )
            results = union_all(batches)
            max_depth = results.agg(F.max("depth")).first()[0] or INITIAL_DEPTH
            if num_runs >= self.runs_needed(max_depth):
                break
            loss_by_depth = lit(
                [
                    base_coverage - 1 / self.runs_needed(depth)
                    for depth in range(max_depth + 1)
                ]
            )
            paths = (
                results.where(col("depth") > INITIAL_DEPTH)
                .repartition("id")
                .groupBy("id", "run")
            )
            losses = paths.agg(
                F.max(loss_by_depth[col("depth")]).alias("lost")
            ).groupBy("id")
            coverage = losses.agg(
                (num_runs * base_coverage - F.sum("lost")).alias("worth")
            )
            below_target = stage(coverage.where(col("worth") < 1))
            if below_target.isEmpty():
                break
            sketches = stage(sketches.join(below_target, "id", "left_semi"))
        return results.where(col("cell").isNotNull())

    def _descend(self, sketches: DataFrame, run_ids: range) -> DataFrame:
        """Split buckets across the cluster until each one fits in a task or is dense.

        Each step computes bucket sizes for several levels at once. Buckets only shrink with depth,
        so a path is assigned to a task exactly once: at the bucket that fits but whose parent
        does not.
        """
        roots = sketches.withColumn("run", explode(lit([*run_ids]))).withColumn(
            "bucket", col("run")
        )
        entries = stage(self._descendants(roots, 0, [INITIAL_DEPTH]))
        small_dfs = []
        dense_dfs = []
        for depth in count(INITIAL_DEPTH, LEVELS_PER_STEP):
            buckets = find_candidate_buckets(entries)
            large_buckets = stage(buckets.where(col("size") > self.task_rows))
            small_entries = lookup(entries, large_buckets, "bucket", "left_anti")
            with_parent = lookup(
                small_entries,
                large_buckets.withColumnRenamed("bucket", "parent"),
                "parent",
            )
            task_entries = with_parent.where(isnull("parent") | isnotnull("size"))
            small_dfs.append(task_entries.join(buckets, "bucket", "left_semi"))
            if large_buckets.isEmpty():
                break
            members = lookup(
                entries.where(col("depth") == depth), large_buckets, "bucket", "inner"
            )
            sparse_buckets = stage(self._sparse_buckets(members, sketches))
            dense_dfs.append(lookup(members, sparse_buckets, "bucket", "left_anti"))
            if sparse_buckets.isEmpty():
                break
            frontier = lookup(members, sparse_buckets, "bucket", "left_semi").join(
                sketches, "id"
            )
            next_depths = range(depth + 1, depth + 1 + LEVELS_PER_STEP)
            entries = stage(self._descendants(frontier, depth, next_depths))
        task_results = self._finish(union_all(small_dfs).join(sketches, "id"))
        return union_all([task_results, *dense_dfs]).select(task_results.columns)

    def _branches(self, buckets: np.ndarray) -> np.ndarray:
        """Return the number of signature positions that each bucket samples."""
        return np.floor(1 / self.threshold + mix64(buckets) / 2.0**64).astype(int)

    def _split(
        self, signatures: np.ndarray, rows: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign entries to child buckets. Sampling hashes the bucket id, so all tasks agree."""
        branch_counts = self._branches(buckets)
        branch_ids = np.arange(branch_counts.sum()) - np.repeat(
            branch_counts.cumsum(), branch_counts
        )
        rows = rows.repeat(branch_counts)
        seeds = mix64(mix64(buckets.repeat(branch_counts)) + mix64(branch_ids))
        return rows, mix64(seeds + signatures[rows, seeds % SIGNATURE_SIZE]).view(
            np.int64
        )

    def _descendants(
        self, entries: DataFrame, depth: int, output_depths: Sequence[int]
    ) -> DataFrame:
        """Expand entries to ``output_depths``, setting ``parent`` if its depth is also emitted."""

        def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                signatures = to_matrix(batch["sketch"], np.uint16)
                rows = np.arange(len(batch))
                buckets = batch["bucket"].to_numpy()
                for level in range(depth + 1, output_depths[-1] + 1):
                    parents = buckets.repeat(self._branches(buckets))
                    rows, buckets = self._split(signatures, rows, buckets)
                    if level in output_depths:
                        parents = (
                            parents
                            if level - 1 in output_depths
                            else pa.nulls(len(rows))
                        )
                        key_columns = batch.select(["id", "run"]).take(rows).columns
                        yield buckets, parents, *key_columns, np.full(len(rows), level)

        schema = "bucket long, parent long, id long, run int, depth int"
        return map_partitions(
            entries.select("bucket", "id", "run", "sketch"), split_partition, schema
        )

    def _is_dense(self, signatures: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Estimate which buckets are dense by comparing each member with a random other member."""
        bucket_indices = offsets_to_parent_indices(offsets)
        sizes = np.diff(offsets)
        positions = np.arange(len(signatures)) - offsets[bucket_indices]
        shifts = 1 + mix64(positions).view(np.int64) % np.maximum(
            sizes[bucket_indices] - 1, 1
        )
        paired_rows = (
            offsets[bucket_indices] + (positions + shifts) % sizes[bucket_indices]
        )
        is_close = (signatures == signatures[paired_rows]).mean(
            axis=1
        ) >= CLOSE_FRACTION * self.threshold
        return np.bincount(bucket_indices, is_close) * PAIRS_PER_MATCH >= sizes

    def _sparse_buckets(self, members: DataFrame, sketches: DataFrame) -> DataFrame:
        def select_sparse(batch: pa.RecordBatch) -> Columns:
            buckets = batch["bucket"].to_numpy()
            offsets = find_run_offsets(buckets)
            is_dense = self._is_dense(to_matrix(batch["sketch"], np.uint16), offsets)
            return [buckets[offsets[:-1][~is_dense]]]

        sample = members.where(pmod(xxhash64("bucket", "id"), "size") < DENSITY_SAMPLE)
        return map_groups(
            sample.join(sketches, "id"), ["bucket"], select_sparse, "bucket long"
        )

    def _finish(self, members: DataFrame) -> DataFrame:
        """Finish splitting each bucket within a task and return the candidate cells.

        Rows with a null ``cell`` record the depth that a set reached in a run.
        """
        min_matches = self._least_agreeing()

        def split_to_cells(batch: pa.RecordBatch) -> Columns:
            signatures = to_matrix(batch["sketch"], np.uint16)
            ids = batch["id"].to_numpy()
            rows = np.arange(len(ids))
            buckets = batch["bucket"].to_numpy()
            cell_chunks = []
            depths = batch["depth"].to_numpy() - 1
            while len(rows):
                order = np.lexsort([ids[rows], buckets])
                rows, buckets = rows[order], buckets[order]
                depths[rows] += 1
                offsets = find_run_offsets(buckets)
                is_small = np.diff(offsets) <= self.brute_force_rows
                is_leaf = (is_small | self._is_dense(signatures[rows], offsets))[
                    offsets_to_parent_indices(offsets)
                ]
                labels = _brute_force(
                    buckets[is_leaf], signatures[rows[is_leaf]], min_matches
                )
                cell_chunks.append(components_to_cells(ids[rows[is_leaf]], labels))
                rows, buckets = self._split(
                    signatures, rows[~is_leaf], buckets[~is_leaf]
                )
            cells = pa.table([*np.hstack(cell_chunks)], ["cell", "id"])
            paths = pa.table({"id": ids, "run": batch["run"], "depth": depths})
            tables = [cells, paths.filter(depths > INITIAL_DEPTH)]
            return pa.concat_tables(tables, promote_options="default").columns

        entries = members.select("bucket", "id", "run", "depth", "sketch")
        return map_groups(
            entries,
            ["bucket"],
            split_to_cells,
            "cell long, id long, run int, depth int",
        )


def _brute_force(
    buckets: np.ndarray, signatures: np.ndarray, min_matches: int
) -> np.ndarray:
    return connect_in_buckets(
        buckets,
        lambda left, right: np.count_nonzero(signatures[left] == signatures[right], 1)
        >= min_matches,
    )
