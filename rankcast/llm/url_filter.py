"""Allow or block URLs by host and path rules, without joining against the rules.

Each URL generates a few lookup keys: host suffixes combined with path prefixes, at the lengths used
by the rules. The keys of all URLs form the universe of a Bloom filter cascade, which determines
exactly which keys match a rule. A second cascade identifies the blocking rules.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.errors import RankcastError
from rankcast.llm.arrays import to_list_array, parent_indices
from rankcast.llm.batches import value_sizes, apply_sliced_udf
from rankcast.llm.bloom_cascade import BloomCascade
from rankcast.llm.expressions import ascii_lower, null_to_empty
from rankcast.llm.urls import url_host, url_path

RULES_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")
# Under 60 bits per rule even against 10**15 keys, so each broadcast stays below 150 MB.
RULES_PER_CASCADE = 20_000_000

# Fields are ordered so that the maximum struct is the highest-precedence rule.
_MATCHING_RULES_SCHEMA = (
    "array<struct<n_chars: int, host_chars: int, rule: string, blocks: boolean>>"
)


def apply_url_rules(
    rows: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each row's ``url``.

    ``rules`` follows ``RULES_SCHEMA``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest rule takes precedence, with ties going to the longer host;
    a rule listed with both verdicts blocks. If no rule matches, as for a null or malformed URL,
    ``rule`` is null and the verdict is ``default``. Existing columns with these four names are
    replaced. More than ``rules_per_cascade`` rules are hash-partitioned across several cascades,
    which does not affect the result.
    """
    if default not in VERDICTS:
        raise RankcastError(f"The default verdict must be one of {VERDICTS}")
    rules = rules.withColumns(
        {"host": ascii_lower("host"), "path": null_to_empty("path")}
    )
    shapes, n_rules = _collect_rule_shapes(rules)
    rows = rows.withColumns({"host": url_host("url"), "path": url_path("url")})
    keys = _lookup_keys(shapes)
    universe = rows.select(F.explode(keys).alias("key"))
    keyed_rules = rules.select(F.concat("host", "path").alias("key"), "verdict")
    n_shards = max(1, math.ceil(n_rules / rules_per_cascade))
    shards = (
        keyed_rules.filter(f"pmod(xxhash64(key), {n_shards}) = {i}")
        for i in range(n_shards)
    )
    best_match = F.array_max(
        F.concat(*(_match_rules(keys, shard, universe) for shard in shards))
    )
    is_blocked = F.coalesce(F.col("rule.blocks"), F.lit(default == "block"))
    return rows.withColumn("rule", best_match).withColumns(
        {
            "rule": F.col("rule.rule"),
            "verdict": F.when(is_blocked, "block").otherwise("allow"),
        }
    )


def _collect_rule_shapes(rules: DataFrame) -> tuple[list[list[int]], int]:
    """Validate rules and return the distinct (host label count, path length) and the rule count."""
    is_valid_rule = (
        F.col("verdict").isin(*VERDICTS)
        & F.col("host").rlike(r"^[^/?#]+\z")
        & F.col("path").rlike(r"^(/|\z)")
    )
    n_labels = F.size(F.split("host", r"\."))
    shapes = rules.groupBy(is_valid_rule, n_labels, F.length("path")).count().collect()
    if not all(is_valid for is_valid, *_ in shapes):
        raise RankcastError(
            f"A rule needs a verdict out of {VERDICTS}, a host, and a path that is empty or "
            "starts with /"
        )
    return sorted([labels, chars] for _, labels, chars, _ in shapes), sum(
        row[3] for row in shapes
    )


def _lookup_keys(shapes: Sequence[list[int]]) -> Column:
    keys = (
        f"substring_index(host, '.', -{n}) || left(path, {chars})"
        for n, chars in shapes
    )
    return F.expr(f"array({', '.join(keys)})").cast("array<string>")


def _match_rules(keys: Column, rules: DataFrame, universe: DataFrame) -> Column:
    """Return the row's keys that match ``rules``, and whether each matching rule blocks."""
    rule_cascade = BloomCascade.build(rules, universe)
    block_cascade = BloomCascade.build(rules.filter("verdict = 'block'"), rules)
    cascades = rules.sparkSession.sparkContext.broadcast((rule_cascade, block_cascade))

    def match_keys(key_lists: pa.ListArray) -> pa.ListArray:
        rule_filter, block_filter = cascades.value
        encoded = key_lists.flatten().dictionary_encode()
        is_match = rule_filter.contains(encoded.dictionary)[encoded.indices.to_numpy()]
        matched_keys = key_lists.flatten().filter(is_match).cast(pa.string())
        hosts = pc.list_element(pc.split_pattern(matched_keys, "/", max_splits=1), 0)
        fields = [
            pc.utf8_length(matched_keys),
            pc.utf8_length(hosts),
            matched_keys,
            block_filter.contains(matched_keys),
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["n_chars", "host_chars", "rule", "blocks"]
        )
        return to_list_array(
            matches,
            np.bincount(
                parent_indices(value_sizes(key_lists))[is_match],
                minlength=len(key_lists),
            ),
        )

    return apply_sliced_udf(match_keys, keys, _MATCHING_RULES_SCHEMA, size=200_000)
