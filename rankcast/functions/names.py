"""Fuzzy name matching, implemented in Python because Spark has no Unicode normalisation."""

import unicodedata
from itertools import accumulate

# A polynomial hash with a modulus this large does not collide in practice.
_PRIME = 2**127 - 1
_BASE = 0x1E3779B97F4A7C15F39CC0605CEDC835


def fold(name: str) -> str:
    """Normalise a name to lowercase letters and digits, with accents removed."""
    decomposed = unicodedata.normalize("NFKD", name).lower()
    return "".join(char for char in decomposed if char.isalpha() or char.isdecimal())


def wildcard_patterns(name: str) -> list[bytes]:
    """Hash every variant of the normalised name with one wildcard substituted or inserted.

    Two names share a pattern if and only if their normalised forms are within edit distance 1.
    All hashes are derived from one prefix sum, so the cost is linear in the length of the name.
    """
    normalised = fold(name)
    if not normalised:
        return []
    # The wildcard is treated as code point 1, so its term is just the power for its position.
    powers = list(
        accumulate(normalised, lambda power, _: power * _BASE % _PRIME, initial=1)
    )
    terms = [ord(char) * power for char, power in zip(normalised, powers)]
    prefixes = list(accumulate(terms, initial=0))
    total = prefixes[-1]
    substitutions = [total - term + power for term, power in zip(terms, powers)]
    insertions = [
        prefix + power + (total - prefix) * _BASE
        for prefix, power in zip(prefixes, powers)
    ]
    return [(pattern % _PRIME).to_bytes(16) for pattern in substitutions + insertions]
