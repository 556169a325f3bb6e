"""Joins and unions shared by the other operators.

Only the size-bounded Bloom filter uses a broadcast hint. Otherwise, Spark broadcasts a side only
when its measured size is below ``spark.sql.autoBroadcastJoinThreshold``. Larger inputs are
shuffled, and adaptive query execution (AQE) splits skewed partitions. AQE does this only when both
sides come directly from a shuffle, so an aggregate is materialized before it is joined to a large
table on its grouping key.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.sources.workspace import materialize

# Target number of rows per salt bucket on each side of a skewed many-to-many join.
ROWS_PER_SALT_BUCKET = 250
# Above this many skewed key prefixes, skip the prefix filter and count all keys.
MAX_LISTED_PARTS = 10_000
# The Bloom filter has at most 2**21 64-bit words, enough for about 30 million keys.
_FILTER_WORD_BITS = 21


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join."""
    renamed = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in renamed.items())
    )
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that both sides are shuffled.

    Spark estimates a stored table's size from its files. Keys and positions compress so well that
    millions of rows can fall under the broadcast threshold and be decompressed on the driver.
    """
    return rows.hint("merge")


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], ids: Sequence[str]
) -> DataFrame:
    """Perform a null-safe inner join, salting skewed many-to-many keys.

    These keys have few input rows but many output rows, and AQE only considers the input. Each
    side is hashed into salt buckets by its column in ``ids``, and each pair of buckets is joined
    separately. If lightweight counts find no skewed keys, this falls back to a regular join.
    """
    if not _has_skewed_keys(left, keys):
        return _join_hash_first(left, right, keys)
    n_buckets = F.expr(f"int(ceil(count(*) / {ROWS_PER_SALT_BUCKET}))")
    skewed_keys = (
        left.groupBy(*keys).agg(n_buckets.alias("_across")).filter("_across > 1")
    )
    bucket_counts = join_null_safe(
        skewed_keys, right.groupBy(*keys).agg(n_buckets.alias("_down")), keys
    )
    bucket_counts = materialize(bucket_counts)
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(
        rows: DataFrame, id_col: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return (
            join_null_safe(rows, bucket_counts, keys)
            .withColumn(salt_col, F.pmod(F.hash(id_col), salt_col))
            .withColumn(
                other_salt_col, F.expr(f"explode(sequence(0, {other_salt_col} - 1))")
            )
            .withColumn(
                "_tile", F.struct(*bucket_counts.columns).cast(bucket_counts.schema)
            )
            .drop("_across", "_down")
            # An explicit partition count stops AQE from coalescing the small salted partitions.
            .repartition(n_partitions, "_tile")
        )

    salted_left = add_salt(left, ids[0], "_across", "_down")
    salted_join = salted_left.join(
        add_salt(right, ids[1], "_down", "_across").drop(*keys), "_tile"
    )
    unsalted_join = _join_hash_first(
        join_null_safe(left, bucket_counts, keys, "anti"), right, keys
    )
    return unsalted_join.unionByName(salted_join.drop("_tile"))


def probably_among(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``lookup``, plus some false positives.

    The lookup keys are broadcast as a Bloom filter to avoid shuffling ``rows``. Its size is
    bounded, so more keys raise the false positive rate.
    """
    word_index = F.expr(f"xxhash64({key}) >>> {64 - _FILTER_WORD_BITS}")
    mask = F.expr(
        " | ".join(f"shiftleft(1L, hash({key}, {seed}) & 63)" for seed in range(3))
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain).drop("_word", "_bits")


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_by_kind(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables, adding a ``kind`` column with each row's source table name."""
    return stack(
        df.select(F.lit(kind).alias("kind"), "*") for kind, df in tables.items()
    )


def _has_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has more than ``ROWS_PER_SALT_BUCKET`` rows.

    Counting all keys would shuffle nearly every row. A key cannot have more rows than its prefix,
    and prefixes have low cardinality, so full keys are counted only within skewed prefixes.
    """
    prefix_hash = F.xxhash64(*(keys[:-1] or keys))
    is_skewed = f"count > {ROWS_PER_SALT_BUCKET}"
    skewed_prefixes = (
        rows.groupBy(prefix_hash).count().filter(is_skewed).take(MAX_LISTED_PARTS + 1)
    )
    if not skewed_prefixes:
        return False
    if len(skewed_prefixes) <= MAX_LISTED_PARTS:
        rows = rows.filter(prefix_hash.isin([prefix for prefix, _ in skewed_prefixes]))
    return not rows.groupBy(F.xxhash64(*keys)).count().filter(is_skewed).isEmpty()


def _join_hash_first(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe inner join with a hash of the keys as the leading sort key.

    Spark sorts quickly only when the first key has high cardinality, which a season does not.
    """
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        # Equal values of different types have different hashes.
        return join_null_safe(left, right, keys)
    hashed = (df.withColumn("_hash", F.xxhash64(*keys)) for df in (left, right))
    return join_null_safe(*hashed, ["_hash", *keys]).drop("_hash")
