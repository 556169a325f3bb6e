"""Default motor-racing configuration for the operators."""

from rankcast.functions.headers import TableSignature
from rankcast.schemas import QUALI, RACE

# URL template for an event's page in a given season, and the CSS class of its data tables.
PAGE_URL = "https://wiki.example/wiki/%s_de_%d"
TABLE_CLASS = "wikitable"

# Header signatures used to classify a table as race or qualifying results.
SIGNATURES = {
    RACE: TableSignature(
        one_of_each=(("Voltas", "Voltas'", "Laps"), ("Pontos", "Pts.", "Points")),
        one_starting=("Tempo", "Time"),
    ),
    QUALI: TableSignature(one_of_each=(("Q1",), ("Q2",), ("Piloto", "Driver"))),
}

# Matches the entrant cell of a header row that is repeated within the data.
REPEATED_HEADER_PATTERN = "Piloto|Driver"

# Header aliases for the season and event columns in exported CSV files.
PROVENANCE_ALIASES = {"season": ("Ano",), "event": ("GP",)}

# Default header aliases for each field, used when no alias table is provided.
HEADER_ALIASES = {
    RACE: {
        "pos": ("Pos", "Pos."),
        "car_no": ("No", "No.", "Nº", "N.º", "N°", "Nu.", "Num.", "Não."),
        "entrant": ("Piloto", "Pilotos", "Driver", "Motorista"),
        "team": ("Construtor", "Construtora", "Constructor", "Equipe"),
        "laps": ("Voltas", "Voltas'", "Laps"),
        "time_or_status": (
            "Tempo",
            "Tempo/Retirado",
            "Tempo/Retirada",
            "Tempo/retirada",
            "Tempo/Aposentado",
            "Tempo/Abandono",
            "Tempo/Diferença",
            "Time/Retired",
        ),
        "points": ("Pontos", "Points", "Pts."),
        "grid": ("Grid", "Grade", "Grid final", "Final grid", "Grid 1", "Grid 2"),
    },
    QUALI: {
        "pos": ("Pos", "Pos."),
        "car_no": ("No", "No.", "Nº", "N.º", "N°", "Nu."),
        "entrant": ("Piloto", "Driver"),
        "team": ("Construtor", "Construtora", "Constructor", "Equipe"),
        "q1": ("Q1",),
        "q2": ("Q2",),
        "q3": ("Q3",),
        "grid": ("Grid", "Grid final", "Final grid"),
    },
}

# Headers of the ten columns in externally produced clean CSV files, in table column order.
_SHARED_HEADERS = ("Ano", "GP", "Pos", "No", "Piloto", "Construtor")
CLEAN_HEADERS = {
    RACE: (*_SHARED_HEADERS, "Voltas", "Tempo/Retirado", "Pontos", "Grid"),
    QUALI: (*_SHARED_HEADERS, "Q1", "Q2", "Q3", "Grid"),
}

# Season held out for forecasting and evaluation; earlier seasons are used for training.
HOLDOUT_SEASON = 2024

# Number of previous results in the rolling window for recent form.
FORM_LENGTH = 3

# Sentinel for a missing lap time or feature, chosen to be worse than any real value.
MISSING_TIME_SENTINEL = 999.0

# Top-k cutoffs used to evaluate a predicted ranking.
TOP_PLACES = {"winner": 1, "podium": 3, "top10": 10}
