"""Bloom filter cascade for exact membership tests within a known universe of keys.

The first filter holds the member keys, the second the first filter's false positives from the
universe, the third the members that match the second, and so on until no false positives remain
(Larisch et al., "CRLite", 2017). A key is a member if it passes an odd number of filters. The size
is O(members * log(universe / members)) bits, so it scales with the list and barely with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rankcast.llm.arrays import mix64
from rankcast.llm.batches import map_slices
from rankcast.sources.workspace import materialize, scratch_scope

# Deep levels hold few keys. Oversizing them slightly terminates the cascade many levels earlier.
MIN_LEVEL_BITS = 64


@dataclass(frozen=True)
class BloomLevel:
    """A Bloom filter whose hashes are seeded by depth, so levels have independent false positives."""

    depth: int
    n_bits: int
    n_probes: int
    words: np.ndarray | None = None

    def probes(self, digests: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each hash function, yield every key's 64-bit word index and bit mask."""
        for probe in range(self.n_probes):
            seeded = mix64(digests[:, 0] + np.uint64(self.depth << 32 | probe))
            positions = mix64(seeded ^ digests[:, 1]) % np.uint64(self.n_bits)
            yield (positions >> 6).astype(np.int64), (
                np.uint64(1) << (positions & 63)
            ).view(np.int64)

    def passes(self, digests: np.ndarray) -> np.ndarray:
        """Return a mask that is true for every inserted key and for any false positives."""
        matches = np.ones(len(digests), bool)
        for word_index, bit_mask in self.probes(digests):
            matches &= self.words[word_index] & bit_mask != 0
        return matches


@dataclass(frozen=True)
class BloomCascade:
    """A set of strings with exact lookups for member keys and keys in the universe."""

    levels: tuple[BloomLevel, ...]

    @classmethod
    def build(cls, members_df: DataFrame, universe_df: DataFrame) -> BloomCascade:
        """Build from the ``key`` columns of two DataFrames, allowing empty input, duplicates and nulls.

        The universe is scanned twice but never shuffled: only keys matching a filter go downstream.
        """
        members_df, universe_df = (
            df.select("key").dropna() for df in (members_df, universe_df)
        )
        levels = []
        with scratch_scope(members_df.sparkSession):
            include_df, exclude_df = materialize(members_df.distinct()), universe_df
            n_excluded = universe_df.agg(F.approx_count_distinct("key")).first()[0]
            while n_included := include_df.count():
                levels.append(
                    _populate_level(
                        _create_level(len(levels), n_included, n_excluded), include_df
                    )
                )
                false_positives_df = materialize(
                    _filter_by_level(levels[-1], exclude_df).exceptAll(include_df)
                )
                include_df, exclude_df, n_excluded = (
                    false_positives_df,
                    include_df,
                    n_included,
                )
        return cls(tuple(levels))

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Test each key for membership. Keys must be non-null."""
        digests = _hash_keys(keys)
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.passes(digests[candidates])]
            is_member[candidates] = level.depth % 2 == 0
        return is_member


def _create_level(depth: int, n_included: int, n_excluded: int) -> BloomLevel:
    """Size a level to minimize total cascade size, which gives fewer false positives than keys."""
    error_rate = min(0.5, n_included / (math.sqrt(2) * max(n_excluded, 1)))
    n_bits = max(
        MIN_LEVEL_BITS, math.ceil(-n_included * math.log(error_rate) / math.log(2) ** 2)
    )
    return BloomLevel(
        depth, n_bits, min(16, max(1, round(n_bits / n_included * math.log(2))))
    )


def _populate_level(level: BloomLevel, keys_df: DataFrame) -> BloomLevel:
    def compute_probes(batch: pa.RecordBatch) -> dict:
        word_indices, bit_masks = zip(
            *level.probes(_hash_keys(batch["key"])), strict=True
        )
        return {"word": np.concatenate(word_indices), "bits": np.concatenate(bit_masks)}

    probes_df = map_slices(keys_df, compute_probes, "word long, bits long", by="key")
    merged = probes_df.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(level.n_bits // 64 + 1, np.int64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return replace(level, words=words)


def _filter_by_level(level: BloomLevel, keys_df: DataFrame) -> DataFrame:
    broadcast_level = keys_df.sparkSession.sparkContext.broadcast(level)

    def filter_batch(batch: pa.RecordBatch) -> dict:
        unique_keys = batch["key"].unique()
        return {
            "key": unique_keys.filter(
                broadcast_level.value.passes(_hash_keys(unique_keys))
            )
        }

    return map_slices(keys_df, filter_batch, "key string", by="key").distinct()


def _hash_keys(keys: pa.Array) -> np.ndarray:
    key_bytes = keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.frombuffer(b"".join(map(xxh3_128_digest, key_bytes)), np.uint64).reshape(
        -1, 2
    )
