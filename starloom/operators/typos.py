"""Find all pairs of strings with an edit distance of one, using only equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    right,
    sequence,
    substr,
    when,
    xxhash64,
)

from starloom.operators.joins import lookup
from starloom.operators.planning import repartition_if_small
from starloom.scratch import stage

NUM_SEGMENTS = 4


def find_one_edit_pairs(df: DataFrame) -> DataFrame:
    """Return pairs ``text`` < ``other_text`` with one code point inserted, deleted or substituted.

    Two strings differ by a substitution exactly when deleting the same position from both makes
    them equal, and by an insertion when one is a deletion variant of the other. The hashes of the
    deletion variants therefore serve as the join key. Each hash has at most one string per position
    and alphabet character, regardless of the row count, and only matching positions are paired.
    """
    text = col("text")
    position = col("place")
    other_position = col("other_place")
    deletion_variant = concat(left(text, position - 1), substr(text, position + 1))
    candidates = _get_candidate_positions(
        repartition_if_small(stage(df.select(text).distinct()))
    )
    variants = stage(
        candidates.select(xxhash64(deletion_variant).alias("variant"), position, text)
    )
    is_substitution = (position == other_position) & (text < col("other_text"))
    is_insertion = (position == 0) & (other_position > 0)
    ordered_pair = least(text, "other_text"), greatest(text, "other_text")
    return (
        variants.join(variants.toDF("variant", "other_place", "other_text"), "variant")
        .where(
            (is_substitution | is_insertion) & (levenshtein(text, "other_text", 1) == 1)
        )
        .select(*ordered_pair)
        .toDF("text", "other_text")
        .distinct()
    )


def _get_candidate_positions(df: DataFrame) -> DataFrame:
    """Return each ``text`` with every ``place`` whose deletion may give a match; 0 deletes nothing.

    When the longer string of a pair is split into segments, the two match outside the segment with
    the edit. Each string therefore gets blocking keys that omit one segment at a time, both as the
    longer string of a pair and as the shorter. Most strings share none of these few keys with
    another string and are pruned here.
    """
    text = col("text")
    size = col("size")
    segment = col("segment")
    width = ceil(size / NUM_SEGMENTS).cast("int")
    start = segment * width
    end = least((segment + 1) * width, size)
    blocking_keys = (
        df.withColumn("size", explode(array(length(text), length(text) + 1)))
        .withColumn("segment", explode(lit(list(range(NUM_SEGMENTS)))))
        .where(start < size)
        .withColumn("rest", xxhash64(size, left(text, start), right(text, size - end)))
    )
    shared_keys = stage(blocking_keys.groupBy("rest").count().where(col("count") > 1))
    positions = when(size > length(text), array(lit(0))).otherwise(
        sequence(start + 1, end)
    )
    return lookup(blocking_keys, shared_keys, "rest", "left_semi").withColumn(
        "place", explode(positions)
    )
