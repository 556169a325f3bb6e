"""Rule-based quality filtering, with thresholds compiled into a single Spark projection.

Requires no UDFs, joins or shuffles, and runs in O(n log n) for a text of n words. The metrics
follow Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training Gopher".
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.errors import RankcastError
from rankcast.llm.expressions import bind_once, null_to_empty


class Rule(NamedTuple):
    """A quality rule that fails if ``measure`` is below ``least`` or above ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None


# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = tuple(
    dict.fromkeys(count for pair in RATIOS.values() for count in reversed(pair))
)

DEFAULT_RULES = (
    Rule("n_words", least=50, most=100_000),
    Rule("mean_word_length", least=3, most=10),
    Rule("symbol_ratio", most=0.1),
    Rule("letterless_word_ratio", most=0.2),
    Rule("stop_word_ratio", least=0.02),
    Rule("repeat_word_ratio", most=0.5),
    Rule("dup_line_ratio", most=0.3),
    Rule("bullet_line_ratio", most=0.9),
    Rule("ellipsis_line_ratio", most=0.3),
)

# The most common function words per language. Natural prose is expected to contain some.
STOP_WORDS = {
    "en": "the be to of and a in that have it for with is",
    "de": "der die das und in den von zu mit ist nicht ein",
    "fr": "le la les de des du et un une est que pour",
    "es": "el la los las de y en que un por con para",
}

_WHITESPACE = r"\x20\x09-\x0D"
_NGRAM_SIZE = 3


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and the ``quality_report`` fields for every row of ``docs``."""
    report = quality_report("text", rules, stop_words)
    return docs.select("doc_id", report.alias("report")).select("doc_id", "report.*")


def quality_report(
    text: Column | str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> Column:
    """Return a struct of ``COUNTS``, ``failed_rules`` (metric names) and ``kept`` (no failures).

    Words are split on ASCII whitespace, and blank lines are ignored. Null text is treated as empty,
    a ratio with a zero denominator is 0, and thresholds are inclusive.
    """

    def build_report(counts: Column) -> Column:
        failures = [_violates_rule(rule, counts) for rule in rules]
        names = [
            F.when(failed, rule.measure)
            for rule, failed in zip(rules, failures, strict=True)
        ]
        failed_rules = F.array_compact(F.array(*names).cast("array<string>"))
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    all_stop_words = sorted(
        {word for words in stop_words.values() for word in words.split()}
    )
    return bind_once(_compute_counts(null_to_empty(text), all_stop_words), build_report)


def _violates_rule(rule: Rule, counts: Column) -> Column:
    if rule.measure in RATIOS:
        numerator, denominator = RATIOS[rule.measure]
        value = counts[numerator] / F.greatest(counts[denominator], F.lit(1))
    elif rule.measure in COUNTS:
        value = counts[rule.measure]
    else:
        raise RankcastError(
            f"Unknown measure {rule.measure}; choose from {[*COUNTS, *RATIOS]}"
        )
    return F.coalesce(
        (value < F.lit(rule.least)) | (value > F.lit(rule.most)), F.lit(False)
    )


def _compute_counts(text: Column, stop_words: Sequence[str]) -> Column:
    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_letterless_words": _count_matching(
                words, lambda word: ~word.rlike(r"\p{L}")
            ),
            "n_stop_words": _count_matching(
                words, lambda word: F.lower(word).isin(stop_words)
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - _distinct_strings(lines),
            "n_bullet_lines": _count_matching(
                lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s")
            ),
            "n_ellipsis_lines": _count_matching(
                lines, lambda line: line.rlike(r"(\.\.\.|…)\s*+\z")
            ),
        }
        return F.struct(*(counts[name].cast("long").alias(name) for name in COUNTS))

    words = F.array_remove(F.split(text, f"[{_WHITESPACE}]"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]"))
    return bind_once(F.struct(words.alias("words"), lines.alias("lines")), build_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram, sorting to make duplicates adjacent."""

    def count_covered_words(ngrams: Column) -> Column:
        def get_indices(ngram: Column, rank: Column) -> Column:
            next_ngram = F.get(ngrams, rank + 1)
            indices = [
                x["start"] + i for x in (ngram, next_ngram) for i in range(_NGRAM_SIZE)
            ]
            return F.when(ngram["text"] == next_ngram["text"], F.array(*indices))

        return F.size(
            F.array_distinct(
                F.flatten(F.array_compact(F.transform(ngrams, get_indices)))
            )
        )

    def build_ngram(word: Column, start: Column) -> Column:
        ngram = F.concat_ws(
            " ", word, *(words[start + i] for i in range(1, _NGRAM_SIZE))
        )
        # The hash comes first only because integers sort faster; equality is checked on the text.
        return bind_once(
            ngram, lambda t: F.struct(F.hash(t), t.alias("text"), start.alias("start"))
        )

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_NGRAM_SIZE - 1), F.lit(0))
    )
    return bind_once(
        F.sort_array(F.transform(first_words, build_ngram)), count_covered_words
    )


def _distinct_strings(strings: Column) -> Column:
    def count_distinct(sorted_values: Column) -> Column:
        return F.size(
            F.filter(
                sorted_values, lambda x, i: ~x.eqNullSafe(F.get(sorted_values, i - 1))
            )
        )

    return bind_once(F.sort_array(strings), count_distinct)


def _count_matching(values: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(values, predicate))
