"""Mix data sources to target weights using only DataFrame operations.

Each source contributes as many full epochs as fit in its target. The remainder is filled by
weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document's sort key is
an exponential variate divided by its quality, and documents are selected in key order until the
target word count is reached.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    map_from_arrays,
    nanvl,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from starloom.operators.joins import lookup
from starloom.operators.ordering import range_partition_rows, number_rows, total
from starloom.scratch import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Minimum sampling weight. Documents with zero or unknown quality get it and are sampled last.
MIN_QUALITY = 1e-9

Weights = Mapping[str | None, float] | Sequence[float]


def word_variety(words: Column, row: Column) -> Column:
    """Return Herdan's C (log type-token ratio): near 1 for prose of any length, low for spam."""
    return try_divide(log1p(size(array_distinct(words))), log1p(size(words)))


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``. ``quotas`` has one row per source."""

    drawn: DataFrame
    sized: DataFrame
    quotas: DataFrame

    def _with_copies(self, df: DataFrame) -> DataFrame:
        in_sample = coalesce(col("turn") <= col("last_turn"), lit(False))
        copies = col("epochs") + in_sample.cast("long")
        return lookup(df, self.quotas, "origin").withColumn("copies", copies)

    def report(self) -> DataFrame:
        """Return each row's ``size`` and words ``taken``, with its source's size and ``target``."""
        words_taken = (col("size") * col("copies")).alias("taken")
        return self._with_copies(self.sized).select(
            "turn.doc_id",
            "size",
            "source_size",
            "target",
            words_taken,
            "origin.source",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset, repeating each input row as many times as it was selected."""
        explode_copies = explode(array_repeat(lit(True), col("copies").cast("int")))
        return (
            self._with_copies(self.drawn).select("row", explode_copies).select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 4,
    quality: Callable[[Column, Column], Column] = word_variety,
    seed: int = 0,
) -> MixResult:
    """Allocate ``budget_share`` times the total word count across ``source`` values by weight.

    ``weights`` is either a mapping by source name (unlisted sources get zero weight) or a sequence
    cycled over the sources in code point order, nulls last. Each target is capped at ``max_epochs``
    times the source's word count, and the excess is redistributed to the other sources by weight.
    Each source's output is within half a document of its target. ``quality`` receives a document's
    words and a struct of its columns.

    A null source is treated as a separate source, and a source with no words contributes nothing.
    Sampling depends only on ``seed``, id and text, so it is deterministic. Duplicate rows are all
    counted, and are included or excluded together.
    """
    tokenized = docs.select(
        struct("*").alias("row"),
        regexp_extract_all(coalesce("text", lit("")), lit(WORD_PATTERN), 0).alias(
            "words"
        ),
    )
    row_hash = xxhash64(lit(seed), "row.doc_id", "row.text")
    uniform = (shiftrightunsigned(row_hash, 11) + 1) / 2.0**53
    weight = nanvl(quality(col("words"), col("row")).cast("double"), lit(0.0))
    sort_key = -log(uniform) / greatest(weight, lit(MIN_QUALITY))
    source = col("row.source").cast("string")
    keyed_docs = tokenized.select(
        "row",
        struct(source.isNull().alias("unnamed"), source.alias("source")).alias(
            "origin"
        ),
        struct(sort_key.alias("key"), "row.doc_id").alias("turn"),
        size("words").cast("long").alias("size"),
    )
    doc_sizes = stage(keyed_docs.drop("row"))
    sources = _with_source_weights(
        doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size")), weights
    )
    return MixResult(
        keyed_docs,
        doc_sizes,
        _compute_quotas(
            doc_sizes, _with_word_targets(sources, budget_share, max_epochs)
        ),
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = map_from_arrays(
            lit([*named_weights]).cast("array<string>"), lit([*named_weights.values()])
        )
        weight = when(col("origin.unnamed"), weights.get(None)).otherwise(
            try_element_at(weight_map, "origin.source")
        )
        return stage(sources.withColumn("weight", coalesce(weight, lit(0.0))))
    weight_array = lit([float(weight) for weight in weights])
    source_index = col("place") - 1
    numbered = number_rows(sources, "place", ["origin"])
    return numbered.withColumn(
        "weight", weight_array[(source_index % len(weights)).cast("int")]
    ).drop("place")


def _with_word_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` word count using non-iterative water-filling.

    Sources reach their cap in order of words per unit weight. For each source, assuming all earlier
    sources are capped gives a candidate level (words per unit weight) for the rest. The maximum
    candidate is the actual level.
    """
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    max_words = (col("source_size") * max_epochs).cast("double")
    active_sources = sources.where(col("weight") > 0).withColumn(
        "full_at", max_words / col("weight")
    )
    ordered = range_partition_rows(active_sources, ["full_at", "origin"])
    running_totals = ordered.with_preceding(given=total(max_words)).with_following(
        later=total("weight")
    )
    candidate_levels = (budget - col("given")) / (col("weight") + col("later"))
    level = running_totals.rows().agg(F.max(candidate_levels)).first()[0] or 0.0
    return sources.withColumn("target", least(max_words, col("weight") * level))


def _compute_quotas(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's number of full ``epochs`` and its sampling cutoff, ``last_turn``."""
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - epochs * col("source_size")
    targets = targets.withColumns({"epochs": epochs, "rest": remainder})
    running_totals = (
        range_partition_rows(doc_sizes, ["turn"], ["origin"])
        .with_preceding(before=total("size"))
        .rows()
    )
    sampled = lookup(running_totals, targets.select("origin", "rest"), "origin").where(
        col("before") + col("size") / 2 < col("rest")
    )
    cutoffs = sampled.groupBy("origin").agg(F.max("turn").alias("last_turn"))
    return stage(targets.join(cutoffs, "origin", "left"))
