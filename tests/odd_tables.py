"""Small input tables covering edge cases. All names, results and malformed text are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rankcast import racing
from rankcast.schemas import FIELDS, KINDS, TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}

SEASONS = [2021, 2022, 2023, 2024, 2025, None]
# The last two names sort differently by code point and by UTF-16 code unit.
EVENTS = ["Alfa", "Zeta", "Água", None, "Ａrena", "\U0001d400rena"]
POSTPONED_DATE = date(2030, 1, 1)
GUEST = "Convidado"
ENTRANTS = [
    "Ana Lima",
    "Bo",
    "Caio d'Sá",
    "Édi",
    "Zoe",
    "ana lima",
    "Ana  Límas",
    "Bob",
    "",
    None,
]
TEAMS = ["Azul", "azul", "Azul[a]", "Azul<a]", "Ébano", "", None]
EDGE_CASE_NUMBERS = [
    "Ret",
    "17†",
    "3.0",
    " +3 ",
    "3d",
    "1_0",
    "NaN",
    "１",
    "1e1",
    ".5",
    "1e999",
    "",
    None,
]
LAP_TIMES = [
    "53.900",
    "1.23.456",
    "1:23.4",
    "1:23",
    "1:23,456",
    " 1 : -2 . 3 ",
    "83",
    "",
    None,
]
CSV_EDGE_CASE_STRINGS = [
    ' a, "b" ',
    "line\nbreak",
    "c\r\nd",
    "back\\",
    "N/A",
    "#1",
    "\ufeffx",
    "\r",
    '"',
    " ",
]
HEADERS = {
    "race": [
        [
            "Pos.",
            "Nº",
            "Piloto",
            "Equipe",
            "Voltas",
            "Tempo/retirada",
            "Tempo/Retirada",
            "Pontos",
        ],
        [
            "('Pos', '')",
            "('No',)",
            "Driver",
            "Construtor",
            "Equipe",
            "(\"Voltas'\", '')",
            "Grade",
        ],
        [
            "Equipe",
            "Construtor",
            "Pilotos",
            "Pos",
            "No",
            "No",
            "('x', 'Voltas\\'', 'y')",
            "pos.",
        ],
    ],
    "quali": [
        [
            "Pos",
            "N°",
            "Piloto",
            "Construtor",
            "('Tempos', 'Q1')",
            "('Tempos', 'Q2')",
            "Grade",
        ],
        [
            "('Pos.', 'Pos.')",
            "('Nº', ",
            "Driver",
            "Equipe",
            "Q1",
            "Q3",
            "Grid",
            "Grid final",
        ],
        ["Grid final", "Grid", "Piloto", "No.", "Pos."],
    ],
}

RACE_HEADER_HTML = "<tr><th>Pos.<th>Nº<th>Piloto<th>Equipe<th>Voltas<th>Tempo<th>Pontos<sup>1</sup><th>Construtor"
QUALI_HEADER_HTML = (
    "<TR><TH rowspan=2>Pos</TH><th rowspan='2'>No.</th><th rowspan=\"2\">Piloto</th>"
    "<th rowspan=2>Construtor<th colspan=2>Tempos<th>Grid<br>final<th>Equipe</TR><tr><th>Q1<th>Q2"
)
EDGE_CASE_PAGES = [
    None,
    "",
    "1 < 2, and no table </table></td>",
    '<!-- <table class="wikitable"> --><script>"<table class=wikitable><th>x"</script>',
    '<table class="Wikitable"><td>a</table><table class="wikitable-x"><td>b</table>',
    '<a title="<table class=wikitable>">x</a><table data-class=wikitable class=x class=wikitable>',
    "<h2>Own <i>text</i></h2><table class=wikitable></table><h3>x<span> First </span><span>y</h3>"
    "<table class='a wikitable'><tr><td>1<td>out <table class=wikitable><tr><th>In<tr><td>side"
    "</table> again<tr><tr><th>row\nhead<td>&nbsp;a &amp;\n b<span style='display: none'>no</span>",
    "<table class=wikitable><tfoot><tr><th colspan=3>Foot</tfoot><thead><tr><td>A<td colspan=x>B"
    "</thead><tr><td rowspan=99>r<td colspan=0>s<td>t<td rowspan=2>u<tr style=display:none><td>no"
    "<tr><td>v<sup>[1]</sup><style>p{}</style><td style='display:none'>no</table>",
]


def write_table(
    output_dir: Path, table_name: str, rows: list[tuple], file_name: str | None = None
) -> None:
    """Write ``rows`` as a Parquet file using the schema declared for ``table_name``."""
    columns = [column.split() for column in TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, output_dir / f"{file_name or table_name}.parquet")


def write_all_tables(output_dir: Path, seed: int = 7) -> None:
    """Write every input table with its rows in random order."""
    rng = random.Random(seed)
    tables = {
        "event_calendar": _build_calendar(),
        "event_pages": _generate_pages(rng),
        "header_aliases": [
            (alias, kind, field)
            for kind in KINDS
            for field, aliases in racing.HEADER_ALIASES[kind].items()
            for alias in aliases
        ],
        "raw_exports": _generate_exports(rng),
        "event_schedule": _generate_schedule(rng),
        "past_forecasts": _forecasts(rng),
        **{f"raw_{kind}": _generate_raw_rows(rng, kind) for kind in KINDS},
        **{f"{kind}_results": _results(rng, kind) for kind in KINDS},
    }
    for table_name, rows in tables.items():
        write_table(output_dir, table_name, rng.sample(rows, len(rows)))


def _assign_random_ids(rng, rows):
    """Prepend a random, non-sequential ID to each row. IDs may be negative or exceed 32 bits."""
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(-(2**40), 2**41), len(rows)), rows)
    ]


def _maybe_inject_edge_case(rng, default, edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.25 else default


def _generate_value(rng, field):
    if field == "entrant":
        return rng.choice(
            [*ENTRANTS, *[GUEST] * 6, "Test Driver", "Piloto", "piloto reserva", " "]
        )
    if field == "team":
        return rng.choice(TEAMS)
    if field in ("q1", "q2", "q3"):
        return _maybe_inject_edge_case(
            rng, f"1:{rng.randrange(10, 40)}.{rng.randrange(1000):03}", LAP_TIMES
        )
    if field in ("laps", "time_or_status"):
        return _maybe_inject_edge_case(rng, "57", CSV_EDGE_CASE_STRINGS)
    return _maybe_inject_edge_case(
        rng, str(rng.randrange(1, 15)), [*EDGE_CASE_NUMBERS, *["N/A", None] * 4]
    )


def _results(rng, kind):
    rows = []
    for season in SEASONS:
        for event in EVENTS:
            if rng.random() < 0.85:
                for entrant in rng.sample(ENTRANTS, 7) + [GUEST] * rng.randrange(1, 4):
                    values = (
                        entrant if f == "entrant" else _generate_value(rng, f)
                        for f in FIELDS[kind]
                    )
                    rows.append((season, event, *values))
    return _assign_random_ids(rng, rows + rng.sample(rows, 15))


def _generate_cells(rng, headers):
    field_by_keyword = {
        "Pilot": "entrant",
        "Driver": "entrant",
        "Equipe": "team",
        "Constr": "team",
        "Q": "q1",
    }
    fields = (
        next((f for keyword, f in field_by_keyword.items() if keyword in h), "pos")
        for h in headers
    )
    return [_generate_value(rng, field) for field in fields]


def _generate_season_text(rng):
    edge_cases = ["2023.0", " 2023", "2024", "2023.5", "3e9", "2023–24", "N/A", None]
    return _maybe_inject_edge_case(rng, "2023", edge_cases)


def _generate_raw_rows(rng, kind):
    rows = [("2023", "Alfa", [], []), ("2023", "Alfa", [None, "Pos"], ["x", "1"])]
    for _ in range(250):
        headers = rng.choice(HEADERS[kind])
        cells = _generate_cells(rng, headers)
        cells = _maybe_inject_edge_case(
            rng, cells, [cells[:3], [*cells, "extra"], [None, *cells[1:]], [""] * 8]
        )
        rows.append(
            (
                _generate_season_text(rng),
                _maybe_inject_edge_case(rng, "Alfa", [*EVENTS, "nan"]),
                headers,
                cells,
            )
        )
    return _assign_random_ids(rng, rows + rng.sample(rows, 10))


def _generate_exports(rng):
    files = [
        ("race", None),
        ("race", ""),
        ("quali", "\ufeffOnly,Header\r\n\r\n"),
        (
            "race",
            'Pos,Piloto,,Ano,GP\n1,a"b,c\rd\n\n""\n,,,,\n2,"x"y,3,4,5,6\n3,"Cut, off\n4,Bo',
        ),
    ]
    for kind in KINDS * 6:
        headers = rng.choice(HEADERS[kind])
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow(
            [*headers, *rng.choice([["Ano", "GP"], ["('Ano', '')", "('GP', '')"]])]
        )
        for _ in range(12):
            cells = [
                *_generate_cells(rng, headers),
                _generate_season_text(rng),
                rng.choice(EVENTS),
            ]
            writer.writerow(
                _maybe_inject_edge_case(
                    rng, cells, [cells, cells[:4], [*cells, "extra"], []]
                )
            )
        files.append((kind, rng.choice(["", "\ufeff"]) + buffer.getvalue()))
    return _assign_random_ids(rng, files + files[-2:])


def _build_calendar():
    return [
        (2**40, "Taça Alfa", [2024, None, 2023, 2023]),
        (5, "Taça_Alfa", [2022, 2024]),
        (7, "Zeta%s", [2021, 2022, 2023, 2024, 2025]),
        (9, "Empty", []),
        (11, "Unlisted", None),
        (-3, "Tricky", list(range(2000, 2003 + len(EDGE_CASE_PAGES)))),
    ]


def _generate_result_page(rng):
    def generate_table_html(header_html):
        fields = ["pos", "car_no", "entrant", "team", "q1", "q2", "grid", "team"]
        rows = (
            "".join(
                f"<td>{(_generate_value(rng, f) or '').replace('<', '&lt;')}</td>"
                for f in fields
            )
            for _ in range(rng.randrange(8, 14))
        )
        return f"<table class='wikitable'>{header_html}<tr>{'<tr>'.join(rows)}{header_html}</table>"

    swapped_header_html = RACE_HEADER_HTML.replace("Construtor", "Equipe").replace(
        "Equipe", "Construtor", 1
    )
    return "".join(
        map(
            generate_table_html,
            rng.sample(
                [
                    QUALI_HEADER_HTML,
                    QUALI_HEADER_HTML,
                    RACE_HEADER_HTML,
                    swapped_header_html,
                ],
                3,
            ),
        )
    )


def _generate_pages(rng):
    def build_page_row(event, season, status, html, offset_hours=None):
        offset_hours = rng.randrange(4) * 13 if offset_hours is None else offset_hours
        return (
            racing.PAGE_URL % (event, season),
            status,
            base_time + timedelta(hours=offset_hours),
            html,
        )

    base_time = datetime(2025, 9, 1, 23, 30)
    next_season = 2000 + len(EDGE_CASE_PAGES)
    rows = [
        build_page_row("Tricky", 2000 + i, 200, html)
        for i, html in enumerate(EDGE_CASE_PAGES)
    ]
    rows += [build_page_row("Tricky", 2000, 200, _generate_result_page(rng), -1)]
    rows += [
        build_page_row("Tricky", next_season, 404, _generate_result_page(rng), 1),
        build_page_row("Tricky", next_season, None, None, 2),
    ]
    rows += [
        build_page_row("Tricky", next_season + 1, 503, ""),
        build_page_row("tricky", next_season + 2, 200, _generate_result_page(rng)),
    ]
    for event in ("Taça_Alfa", "Zeta%s"):
        for season in (2021, 2022, 2023, *[2024] * 9):
            status = _maybe_inject_edge_case(rng, 200, [200, 304, None])
            rows.append(
                build_page_row(event, season, status, _generate_result_page(rng))
            )
    rows_with_ids = _assign_random_ids(rng, rows)
    return rows_with_ids + rng.sample(rows_with_ids, 8)


def _generate_schedule(rng):
    return [
        (
            event,
            season,
            _maybe_inject_edge_case(
                rng, date(season, rng.randrange(3, 6), 1), [None, POSTPONED_DATE]
            ),
        )
        for season in filter(None, SEASONS)
        for event in filter(None, EVENTS)
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]


def _forecasts(rng):
    nan, infinity = float("nan"), float("inf")
    rows = [
        (
            rng.choice(["ash", "ash", "Elm", "élan"]),
            rng.choice([2023, 2024, 2024, None]),
            _maybe_inject_edge_case(rng, "Alfa", EVENTS),
            rng.choice([*ENTRANTS, GUEST, GUEST]),
            _maybe_inject_edge_case(
                rng, float(rng.randrange(1, 15)), [1.0, 2.0, None, nan]
            ),
            _maybe_inject_edge_case(
                rng,
                rng.uniform(0, 15),
                [1.5, 2.5, -0.4, 0.0, -60.5, None, nan, infinity],
            ),
        )
        for _ in range(400)
    ]
    rows += [("perfect", 2024, event, "Bo", 0.1, 0.1) for event in EVENTS]
    rows += [("winners", 2024, event, "Bo", 1.0, 1.5) for event in EVENTS]
    rows += [
        ("single", 2024, "Alfa", None, 3.0, 4.0),
        ("unscored", 2024, "Alfa", "Bo", None, 1.0),
    ]
    return _assign_random_ids(rng, rows + rng.sample(rows[:400], 10))
