"""Tests for grouping entrant name variants, checked against a brute-force pairwise comparison."""

import random
import unicodedata
from collections import Counter, defaultdict
from itertools import pairwise, product

from hypothesis import given, settings
from hypothesis import strategies as st

from rankcast.functions.names import fold, wildcard_patterns
from rankcast.operators.components import connected_components
from rankcast.operators.name_groups import recovered_pairs
from rankcast.queries.panel import entrant_name_groups
from rankcast.schemas import TABLE_SCHEMAS
from rankcast.sources.tables import create_local_df
from tests.helpers import assert_rows_equal, read_records


def folded(name):
    chars = unicodedata.normalize("NFKD", name).lower()
    return "".join(c for c in chars if unicodedata.category(c).startswith(("L", "Nd")))


def is_fuzzy_match(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return bool(shorter) and sum(a != b for a, b in zip(shorter, longer)) <= 1
    return bool(shorter) and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def find_connected_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return components


def reference_name_groups(data_dir):
    name_counts = Counter()
    entrants_by_race = defaultdict(lambda: (set(), set()))
    for side, table in enumerate(("quali_results", "race_results")):
        for row in read_records(data_dir, table):
            name_counts[row["entrant"]] += 1
            if None not in (row["season"], row["event"], row["entrant"]):
                entrants_by_race[row["season"], row["event"]][side].add(row["entrant"])
    edges = [
        pair
        for quali, race in entrants_by_race.values()
        for pair in product(quali - race, race - quali)
        if is_fuzzy_match(*map(folded, pair))
    ]
    return [
        (
            name,
            min(group, key=lambda member: (-name_counts[member], member)),
            name_counts[name],
            len(group),
        )
        for name, group in find_connected_components(edges).items()
    ]


def test_fold_normalizes_unicode_case_and_punctuation():
    assert fold("Ｊosé  d'Ávila-2†") == fold("Jose\u0301 DAVILA 2") == "josedavila2"


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(*[st.text("abÁ -", max_size=5)] * 2)
def test_names_share_wildcard_pattern_iff_fuzzy_match(left, right):
    shared = set(wildcard_patterns(left)) & set(wildcard_patterns(right))
    assert bool(shared) == is_fuzzy_match(folded(left), folded(right))


def test_name_groups_match_reference(spark, folder):
    assert_rows_equal(entrant_name_groups(spark, folder), reference_name_groups(folder))


def test_only_unambiguous_spellings_are_paired(spark):
    def create_results(kind, *rows):
        padded = [
            (src_order, 2024, event, "1", None, name, *[None] * 5)
            for src_order, event, name in rows
        ]
        return create_local_df(spark, padded, TABLE_SCHEMAS[f"{kind}_results"])

    quali = create_results(
        "quali",
        *[
            (1, "Alfa", "Mario Lima"),
            (2, "Alfa", "Maria Lima"),
            (3, "Alfa", "Zoe Reis"),
        ],
        *[
            (4, "Beta", "Mario Lima"),
            (5, "Beta", "Maria Lima"),
            (6, "Beta", "Zoe Reis"),
        ],
        *[(7, "Gama", "Mario Lima"), (8, "Gama", "?"), (9, None, "Bo")],
    )
    race = create_results(
        "race",
        *[
            (11, "Alfa", "MARIO LIMA"),
            (12, "Alfa", "MARIA LIMA"),
            (13, "Alfa", "Zoé Rais"),
        ],
        *[(14, "Beta", "Marie Lima"), (16, "Beta", "Zoe Reis")],
        *[(17, "Gama", "mario lima"), (18, "Gama", "Maria Lima"), (20, "Gama", "!")],
        (19, None, "BO"),
    )
    pairs = recovered_pairs(quali, race).select("quali_order", "race_order", "entrant")
    expected_names = {1: "Mario Lima", 2: "Maria Lima", 3: "Zoe Reis", 7: "Mario Lima"}
    assert_rows_equal(
        pairs, [(order, order + 10, name) for order, name in expected_names.items()]
    )


def create_single_entrant_results(spark, kind, entrants):
    rows = [
        (i, 2024, str(i), "1", None, name, *[None] * 5)
        for i, name in enumerate(entrants)
    ]
    return create_local_df(spark, rows, TABLE_SCHEMAS[f"{kind}_results"])


def test_recovers_all_pairs_at_edit_distance_one(spark):
    spellings = [
        "".join(chars) for size in range(1, 6) for chars in product("aж", repeat=size)
    ]
    quali_names, race_names = zip(*product(spellings, repeat=2), strict=True)
    quali = create_single_entrant_results(spark, "quali", quali_names)
    race = create_single_entrant_results(spark, "race", race_names)
    expected = [
        (i, i)
        for i, (a, b) in enumerate(zip(quali_names, race_names))
        if a != b and is_fuzzy_match(a, b)
    ]
    assert_rows_equal(
        recovered_pairs(quali, race).select("quali_order", "race_order"), expected
    )


def test_storage_is_linear_in_name_length(spark, stored_sizes):
    long_name = "".join(random.Random(3).choices("abcdefgh", k=2_000))
    quali = create_single_entrant_results(spark, "quali", [long_name])
    race = create_single_entrant_results(
        spark, "race", [f"{long_name[:700]}z{long_name[700:]}"]
    )
    assert recovered_pairs(quali, race).count() == 1
    assert sum(stored_sizes) < 1_000 * len(long_name)


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(2).sample(range(100), 100)
    edges = [*pairwise(path_nodes), *((300, leaf) for leaf in range(200, 260))]
    edges += [(400, 401), (401, 402), (402, 400), (401, 400), (401, 401)]
    actual = connected_components(create_local_df(spark, edges, "a bigint, b bigint"))
    assert_rows_equal(
        actual,
        [
            (node, min(group))
            for node, group in find_connected_components(edges).items()
        ],
    )
