"""Small synthetic test corpora, and edge cases that every operator must handle."""

import random
import re
from collections.abc import Iterable, Mapping
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.sources.tables import create_local_df

SYLLABLES = {
    "en": "th he in er an re on at ing tion ed ly".split(),
    "de": "sch ung keit ein ver ge ach lich ä ü tz pf".split(),
    "fr": "eau ment que é è ou ier ai tre elle eux ç".split(),
}
# Column names that operators use internally.
CONFLICTING_COLUMNS = (
    "fingerprint component_id node root id score spans cuts doc cut shard topic ids start toxic"
    " report tree n_words first_word turn"
).split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate random words from the syllables of ``lang``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the word at each of ``positions`` with ``mark`` followed by its index."""
    return " ".join(
        f"{mark}{i}" if i in positions else w for i, w in enumerate(text.split(" "))
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two WORDS",
    "123 456 !!!",
    "no\u00a0break\u2003space \x00 \x1c\u0085",
    "İSTANBUL ΟΔΟΣ straße J\u030c e\u0301 \u0301",
    "😀 𝒳 漢字かな <|endoftext|> it's",
    "x" * 30_000,
    "again " * 3_000,
    "\n".join(generate_text(line, 20) for line in range(1_000)),
]


def create_documents_df(spark: SparkSession, texts: Iterable | Mapping) -> DataFrame:
    """Create a documents DataFrame with extra columns that expose column name collisions."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    docs_df = create_local_df(spark, rows, "doc_id bigint, text string")
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other")))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded_words(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in split_words(text)]


def reference_component_ids(items: Mapping, is_linked) -> dict:
    """Map each key to the minimum key in its connected component, comparing all pairs of values."""
    components = {key: {key} for key in items}
    for a, b in combinations(items, 2):
        if components[a] is not components[b] and is_linked(items[a], items[b]):
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {key: min(component) for key, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
