"""Fuzzy matching of entrant name variants that prevent qualifying and race rows from joining."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.functions import names
from rankcast.functions.shipping import pickle_module_by_value
from rankcast.operators.components import connected_components
from rankcast.operators.joins import disable_broadcast
from rankcast.operators.ordered import number_rows
from rankcast.operators.panel import join_sessions, unmatched_results
from rankcast.schemas import QUALI, RACE, RACE_KEY, RESULT_KEY
from rankcast.sources.tables import repartition_if_small
from rankcast.sources.workspace import (
    materialize,
    materialize_steps,
    short_lived_shuffles,
)

pickle_module_by_value(names)


def entrant_name_groups(quali: DataFrame, race: DataFrame) -> DataFrame:
    """Group name variants, using each group's most frequent spelling as ``canonical``.

    Unmatched qualifying and race names from the same race are linked if their edit distance is at
    most 1 after normalization. Groups are the connected components of these links across races.
    """
    unmatched = _find_unmatched_names(quali, race)
    name_counts = _count_name_occurrences(quali, race).join(
        unmatched.select("entrant").distinct(), "entrant", "semi"
    )
    # This ordering gives the canonical spelling the lowest node ID in its component.
    spellings = number_rows(name_counts, ["-n_rows", "entrant"], "node").rows
    members = connected_components(
        _build_edges(repartition_if_small(unmatched).join(spellings, "entrant"))
    )
    groups = members.groupBy("root").agg(F.expr("count(*) AS group_size"))
    groups = groups.join(
        spellings.selectExpr("node AS root", "entrant AS canonical"), "root"
    )
    grouped = members.join(spellings, "node").join(materialize(groups), "root")
    return grouped.select("entrant", "canonical", "n_rows", "group_size")


def recovered_pairs(quali: DataFrame, race: DataFrame) -> DataFrame:
    """Recover panel rows dropped by spelling mismatches, using the most frequent spelling.

    Within a race, unmatched names are first matched on their normalized form. Remaining names at
    edit distance 1 are paired only if neither has another candidate match.
    """
    with short_lived_shuffles(quali.sparkSession):
        canonical_names = materialize_steps(
            quali.sparkSession, lambda: _find_canonical_names(quali, race)
        )

    def canonicalize_names(df: DataFrame, kind: str) -> DataFrame:
        lookup = canonical_names.filter(f"kind = '{kind}'").select(*RESULT_KEY, "usual")
        return (
            df.join(lookup, list(RESULT_KEY))
            .withColumn("entrant", F.col("usual"))
            .drop("usual")
        )

    return join_sessions(
        canonicalize_names(quali, QUALI), canonicalize_names(race, RACE)
    )


def _find_canonical_names(quali: DataFrame, race: DataFrame) -> DataFrame:
    """Map unmatched names with a candidate in the same race to a canonical spelling, ``usual``."""

    @F.arrow_udf("string")
    def normalize_names(entrants: pa.Array) -> pa.Array:
        return pa.array(map(names.fold, entrants.to_pylist()), pa.string())

    unmatched = materialize(
        repartition_if_small(_find_unmatched_names(quali, race)).withColumn(
            "folded", normalize_names("entrant")
        )
    )
    name_key = [*RACE_KEY, "folded"]
    person_key = [*RACE_KEY, "person"]
    source_flags = F.expr(f"min(kind) = '{RACE}' AS raced"), F.expr(
        "min(kind) != max(kind) AS paired"
    )
    normalized = unmatched.filter("folded != ''").groupBy(*name_key).agg(*source_flags)
    normalized = materialize(
        normalized.withColumn("node", F.monotonically_increasing_id())
    )
    exact_matches = normalized.filter("paired").selectExpr(
        *name_key, "array(node) AS person"
    )
    matches = disable_broadcast(
        exact_matches.union(_find_unique_matches(normalized.filter("NOT paired")))
    )
    variants = materialize(
        unmatched.join(matches, name_key).join(
            _count_name_occurrences(quali, race), "entrant"
        )
    )
    canonical = variants.groupBy(*person_key).agg(
        F.expr("min(struct(-n_rows, entrant)).entrant AS usual")
    )
    return variants.join(disable_broadcast(canonical), person_key).select(
        "kind", *RESULT_KEY, "usual"
    )


def _find_unmatched_names(quali: DataFrame, race: DataFrame) -> DataFrame:
    """Return names that appear in one table but are missing from the same race in the other."""
    unmatched = unmatched_results(quali, race).filter("reason = 'entrant_missing'")
    return materialize(unmatched.select("kind", *RESULT_KEY).dropna().distinct())


def _count_name_occurrences(quali: DataFrame, race: DataFrame) -> DataFrame:
    entrants = quali.select("entrant").union(race.select("entrant"))
    return entrants.groupBy("entrant").agg(F.expr("count(*) AS n_rows"))


def _find_unique_matches(normalized: DataFrame) -> DataFrame:
    """Return ``folded`` names with exactly one fuzzy match in the other table, and both node IDs.

    Each name produces two patterns per character, so pattern rows store its ``node``, not its text.
    """
    candidates = _filter_by_prefix_or_suffix(normalized)
    patterns = materialize(
        candidates.select(*RACE_KEY, "node", "raced", _explode_patterns("folded"))
    )
    match_bounds = patterns.groupBy(*RACE_KEY, "pattern", F.expr("NOT raced AS raced"))
    match_bounds = match_bounds.agg(
        F.expr("min(node) AS least"), F.expr("max(node) AS greatest")
    )
    return (
        patterns.join(
            disable_broadcast(materialize(match_bounds)),
            [*RACE_KEY, "pattern", "raced"],
        )
        .groupBy("node")
        .agg(
            F.expr("min(least) AS partner"),
            F.expr("min(least) = max(greatest) AS sole"),
        )
        .filter("sole")
        .join(disable_broadcast(normalized), "node")
        .selectExpr(*RACE_KEY, "folded", "sort_array(array(node, partner))")
    )


def _filter_by_prefix_or_suffix(normalized: DataFrame) -> DataFrame:
    """Keep names sharing a prefix or suffix with a similar-length name in the race's other table.

    A single edit leaves half of the shorter name unchanged, so this blocking step drops no matches.
    """
    blocking_keys = (
        F.xxhash64(
            *RACE_KEY,
            F.lit(side),
            F.expr(length),
            F.expr(f"{side}(folded, int({length} / 2))"),
        )
        for length in ("length(folded)", "(length(folded) - 1)")
        for side in ("left", "right")
    )
    affixes = normalized.select(
        "node", "raced", F.explode(F.array(*blocking_keys)).alias("half")
    )
    other_affixes = disable_broadcast(affixes.selectExpr("half", "NOT raced AS raced"))
    candidate_nodes = affixes.join(other_affixes, ["half", "raced"], "semi").select(
        "node"
    )
    return normalized.join(disable_broadcast(candidate_nodes), "node", "semi")


def _explode_patterns(name_col: str) -> Column:
    @F.arrow_udf("array<binary>")
    def generate_patterns(entrants: pa.Array) -> pa.Array:
        return pa.array(
            map(names.wildcard_patterns, entrants.to_pylist()), pa.list_(pa.binary())
        )

    return F.explode(generate_patterns(name_col)).alias("pattern")


def _build_edges(unmatched: DataFrame) -> DataFrame:
    """Build edges that connect matching names without enumerating every pair.

    Names in a race that share a wildcard pattern are within edit distance 1 of each other. If they
    span both tables they are connected, so each needs only an edge to the lowest node ID.
    """
    bucket_key = [*RACE_KEY, "pattern"]
    patterns = materialize(
        unmatched.select(
            *RACE_KEY,
            "node",
            F.expr(f"kind = '{RACE}' AS raced"),
            _explode_patterns("entrant"),
        )
    )
    hubs = patterns.groupBy(*bucket_key).agg(
        F.expr("min(node) AS hub"), F.expr("min(raced) != max(raced) AS from_both")
    )
    return patterns.join(materialize(hubs.filter("from_both")), bucket_key).select(
        "node", "hub"
    )
