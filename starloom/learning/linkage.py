"""Entity resolution for raw customer records, tolerating missing or mistyped emails.

A *match rule* is a set of attributes, such as last name and postal code. Records with an email are
used to learn which rules are reliable, meaning that different people rarely match. Records that
match on all attributes of a reliable rule are then linked by grouping rather than by pairwise
comparison, and each connected component is treated as one person.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    md5,
    nullif,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType

from starloom.functions.numbers import parse_number
from starloom.functions.text import fingerprint, normalized
from starloom.model import ARRIVAL_ORDER
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup, union_all
from starloom.scratch import stage

log = logging.getLogger(__name__)

MatchRule = tuple[str, ...]

TRAITS = ("first_name", "last_name", "postal_code", "pet_name", "pet_breed", "age")
CANDIDATE_RULES = [rule for size in (2, 3, 4) for rule in combinations(TRAITS, size)]

# Allowed collision rate above the baseline: the share of people a rule covers who match another.
MAX_CONFUSION = 0.002

# Cap on that baseline: the largest share of people assumed to use two unrelated email addresses.
MAX_MOVERS = 0.1

# Emails within this edit distance are treated as variants of the same address.
TYPO_EDITS = 3

# Grouping key for records that match under the same rule.
GROUP = ["values", "rule"]


def link_customers(raw: DataFrame) -> DataFrame:
    """Resolve each raw sale to a person.

    ``person_key`` is shared by all of a person's sales and ``person_email`` is their most frequent
    email. ``link`` is the match type: ``email`` (that same email), ``spelling`` (a variant of it),
    ``recovered`` (linked despite a blank email) or ``anonymous`` (not linked to any email).
    """
    sales = stage(_normalize_customer_records(raw))
    profiles = stage(
        sales.groupBy("node", "email", *TRAITS).agg(F.count("*").alias("sales"))
    )

    rules = learn_match_rules(profiles)
    log.info("linking customers by %s", rules)
    identities = _resolve_identities(
        profiles, connected_components(_build_match_edges(profiles, rules))
    )
    match_type = (
        when(isnull("person_email"), "anonymous")
        .when(isnull("email"), "recovered")
        .when(col("email") == col("person_email"), "email")
        .otherwise("spelling")
    )
    return lookup(sales.drop(*TRAITS), identities, "node").select(
        *ARRIVAL_ORDER,
        col("email").alias("email_key"),
        "person_key",
        "person_email",
        match_type.alias("link"),
    )


def _normalize_customer_records(raw: DataFrame) -> DataFrame:
    """Normalize each sale's email and attributes (blanks become null) and assign a graph ``node``.

    Sales share a node if they have the same email, or no email and identical attributes.
    """
    fields = {name: normalized(f"customer_{name}") for name in ("email", *TRAITS)}
    age = parse_number("customer_age", IntegerType())
    fields["age"] = when(age > 0, age.cast("string"))
    columns = (nullif(text, lit("")).alias(name) for name, text in fields.items())
    # Emails are lowercase, so they cannot collide with node IDs that have the uppercase prefix.
    node = coalesce("email", concat(lit("TRAITS"), F.hex(fingerprint(*TRAITS))))
    return raw.select(*ARRIVAL_ORDER, *columns).withColumn("node", node)


def learn_match_rules(profiles: DataFrame) -> list[MatchRule]:
    """Find the minimal attribute sets that distinguish customers with known emails.

    Collisions that no rule can resolve are attributed to one person using a new email, so the
    best rule's collision rate serves as the baseline for the others.
    """
    top_profile = F.max(struct("sales", *TRAITS)).alias("usual")
    with_email = profiles.where(isnotnull("email"))
    customers = with_email.groupBy("email").agg(top_profile).select("email", "usual.*")
    match_keys = _build_match_keys(stage(customers), CANDIDATE_RULES, "email")
    coverage = dict(match_keys.groupBy("rule").count().collect())
    ambiguous_groups = _find_match_groups(match_keys, col("size") > 1).where("is_mixed")
    collisions = dict(ambiguous_groups.groupBy("rule").agg(F.sum("size")).collect())
    collision_rates = {
        rule: collisions.get(rule, 0) / count for rule, count in coverage.items()
    }
    max_rate = (
        min(min(collision_rates.values(), default=0.0), MAX_MOVERS) + MAX_CONFUSION
    )
    accepted = [
        CANDIDATE_RULES[n]
        for n in sorted(collision_rates)
        if collision_rates[n] <= max_rate
    ]
    return [
        rule
        for rule in accepted
        if not any(set(other) < set(rule) for other in accepted)
    ]


def _build_match_keys(
    records: DataFrame, rules: Sequence[MatchRule], *keep_cols: str
) -> DataFrame:
    """Emit a ``rule`` index and ``values`` hash per record and rule with no null attributes."""
    hashes = (
        when(reduce(and_, map(isnotnull, rule)), xxhash64(*rule)) for rule in rules
    )
    exploded = posexplode(array(*hashes).cast("array<bigint>")).alias("rule", "values")
    return records.select(*keep_cols, exploded).where(isnotnull("values"))


def _find_match_groups(
    match_keys: DataFrame, condition: Column, *extra_aggs: Column
) -> DataFrame:
    """Return ``size``, ``extra_aggs`` and ``is_mixed`` for each group satisfying ``condition``.

    A group is mixed if any email is more than ``TYPO_EDITS`` edits from its minimum email. Checking
    the maximum email is nearly always enough, so only the few remaining groups are checked in full.
    """

    def exceeds_edit_distance(email_col: str) -> Column:
        return coalesce(levenshtein(email_col, "least", TYPO_EDITS) < 0, lit(False))

    email_bounds = F.min("email").alias("least"), F.max("email").alias("greatest")
    needs_check = (
        ~col("is_mixed") & (col("size") > 2) & (col("least") != col("greatest"))
    )
    groups = stage(
        match_keys.groupBy(GROUP)
        .agg(*email_bounds, F.count("*").alias("size"), *extra_aggs)
        .where(condition)
        .withColumn("is_mixed", exceeds_edit_distance("greatest"))
        .withColumn("least", when(needs_check, col("least")))
        .drop("greatest")
    )
    unresolved = stage(groups.where(isnotnull("least")).drop("is_mixed"))
    members = lookup(match_keys, unresolved.select(*GROUP, "least"), GROUP, "inner")
    checked = members.groupBy(GROUP).agg(
        bool_or(exceeds_edit_distance("email")).alias("is_mixed")
    )
    resolved = groups.where(isnull("least"))
    return union_all([resolved, unresolved.join(checked, GROUP)]).drop("least")


def _build_match_edges(profiles: DataFrame, rules: Sequence[MatchRule]) -> DataFrame:
    """Link nodes to the minimum node of each match group, skipping groups with email conflicts."""
    match_keys = _build_match_keys(profiles, rules, "node", "email")
    node_bounds = F.min("node").alias("root"), F.max("node").alias("last_node")
    groups = _find_match_groups(
        match_keys, col("root") != col("last_node"), *node_bounds
    )
    group_roots = stage(groups.where(~col("is_mixed")).select(*GROUP, "root"))
    return lookup(match_keys, group_roots, GROUP, "inner").select("node", "root")


def _resolve_identities(profiles: DataFrame, components: DataFrame) -> DataFrame:
    """Map each node to its ``person_key`` and ``person_email``."""
    nodes = stage(
        profiles.groupBy("node", "email")
        .agg((-F.sum("sales")).alias("commonest_first"))
        .join(components, "node", "left")
        .withColumn("person_key", md5(coalesce("root", "node")))
    )
    top_email = F.min(struct("commonest_first", "email"))["email"].alias("person_email")
    emails = nodes.where(isnotnull("email")).groupBy("person_key").agg(top_email)
    return stage(
        lookup(nodes, emails, "person_key").select("node", "person_key", "person_email")
    )
