from __future__ import annotations

from collections import Counter
from itertools import accumulate, combinations, product
from random import Random

import pytest
from pyspark.sql.functions import col, expr, least, lit, spark_partition_id

from starloom.operators.baskets import find_frequent_pairs
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.operators.ordering import (
    running_max,
    range_partition_rows,
    running_min,
    number_rows,
    split_into_ranges,
    total,
)
from starloom.operators.typos import find_one_edit_pairs
from tests.support import make_df, values


def test_running_aggregates_span_range_partitions(spark, at_scale):
    rng = Random(1)
    rows = [
        (rng.choice([None, "hot", "hot", "hot", f"g{n % 9}"]), n, n % 7)
        for n in range(300)
    ]
    ordered = range_partition_rows(
        make_df(spark, rows, "g string, n int, x int"), ["n"], ["g"]
    )
    assert ordered.sliced.where("g = 'hot'").select("_slice").distinct().count() > 3
    result = ordered.with_preceding(sum=total("x"), top=running_max("x"))
    result = result.with_following(next=running_min("n"))

    expected = []
    for group, n, _ in rows:
        preceding = [x for g, m, x in rows if g == group and m < n]
        following = [m for g, m, _ in rows if g == group and m > n]
        expected.append(
            (
                n,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert values(result.rows(), "n", "sum", "top", "next") == expected


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, at_scale):
    numbered = number_rows(spark.range(1000).repartition(5), "n", ["id"], after=10)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        spark_env.blockManager().blockManagerId().host()
    )
    assert values(numbered) == [(n, n + 11) for n in range(1000)]


def test_split_into_ranges_preserves_rows_and_order(spark):
    numbers = list(accumulate([-(2**62), *range(1, 50), 2**62, 1, 2**62 - 5000]))
    splits = split_into_ranges(
        make_df(spark, [(n,) for n in numbers], "n bigint"), "n", 3
    )
    actual = [values(split, "n") for split in splits]
    assert all(actual) and sum(actual, []) == numbers


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, at_scale, how):
    key = expr("if(id < 300, 1, if(id < 500, NULL, if(id < 700, 2, id)))")
    df = spark.range(900).select("id", key.cast("int").alias("key")).repartition(8)
    lookup_df = spark.range(1, 800, 2).select(
        col("id").alias("key"), (-col("id")).alias("label")
    )
    assert values(lookup(df, lookup_df, "key", how)) == values(
        df.join(lookup_df, "key", how)
    )


def test_lookup_distributes_identical_hot_key_rows_across_partitions(spark, at_scale):
    df = spark.range(0, 32_000, numPartitions=32).select(
        least("id", lit(8_000)).alias("key")
    )
    joined = lookup(df, spark.range(9_000).toDF("key"), "key")
    assert max(values(joined.groupBy(spark_partition_id()).count(), "count")) < 10_000


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (900, 900),
    ]
    roots = connected_components(make_df(spark, edges, "node int, root int"))
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in (*range(201, 400), 500)
    ]
    assert values(roots) == expected


def test_finds_all_pairs_at_edit_distance_one(spark, at_scale):
    def is_one_edit_apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))

    texts = [
        "".join(t)
        for size in range(5)
        for t in product("aé\N{PAW PRINTS}", repeat=size)
    ]
    word = "0123456789"
    for n in range(len(word) + 1):
        edits = (
            word[:n] + word[n + 1 :],
            word[:n] + "x" + word[n:],
            word[:n] + "y" + word[n + 1 :],
        )
        texts += [
            edit.translate({ord("5"): 0x100 + n}) for edit in {word, edits[n % 3]}
        ]
    texts = list(set(texts))
    texts += ["xy" * 1500 + suffix for suffix in ("", "a", "b", "ab", "ba")]
    pairs = find_one_edit_pairs(
        make_df(spark, [(text,) for text in texts * 2], "text string")
    )
    assert values(pairs) == [
        pair for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)
    ]


@pytest.mark.parametrize("part_size", [1, 4, 100])
def test_frequent_pair_counts_are_exact_for_any_large_basket_threshold(
    spark, part_size
):
    rng = Random(3)
    baskets = [
        rng.sample(range(40), size) for size in (40, 30, 30, 12, 5, 5, 4, 4, 3, 2, 1)
    ]
    baskets += [rng.sample(range(30, 90), size) for size in (35, 20, 20, 6, 5, 3, 3, 2)]
    items = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    pairs = find_frequent_pairs(
        make_df(spark, items, "basket int, product_id bigint"), part_size
    )
    assert values(pairs) == sorted((*pair, n) for pair, n in counts.items() if n > 1)


def test_large_basket_is_counted_without_enumerating_its_pairs(spark):
    # Enumerating every pair would produce 20 billion rows.
    large_basket = spark.range(200_000).select(
        lit(0).alias("basket"), col("id").alias("product_id")
    )
    small_basket = make_df(
        spark, [(1, 5), (1, 6), (1, -1)], "basket int, product_id bigint"
    )
    assert values(find_frequent_pairs(large_basket.unionByName(small_basket))) == [
        (5, 6, 2)
    ]
