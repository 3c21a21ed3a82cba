"""Edge-case rows for each input table. All rows, including the malformed text, are synthetic test data."""

from __future__ import annotations

from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import create_arrow_table, make_ring, make_square
from zonesense.columns import CENSUS_COUNTS, SATELLITE_FEATURES
from zonesense.sources.schemas import INPUT_TABLES

_LOADED = datetime(2024, 2, 11)
_LOADED_LATE = datetime(2024, 3, 9)
_CALL_TIMES = [
    "20240205000000",
    "20240304000000",
    "202403040",
    "20240210",
    "2024021",
    "202402102",
    "20240210+123",
    "20240210 123",
    "20240210123\n",
    "20240210٢٣٠٠00",
    "2024021?230000",
    "20240230230000",
    "20240210235960",
    "20240210230000\n",
    "20240209000000",
    "20240208235959",
    "20240301120000",
]
_PHONE_NUMBERS = ["", " ", "NA", "café", "café", "CAFÉ", 'a,"b"', "x" * 2000, None]
_TOWER_IDS = ["", " 7", "007", "NA", 'a,"b"', "two\nlines", None]

_VOICE_RECORDS = [
    *(
        (2, "clock", "friend", "c0", call_time, 10, _LOADED)
        for call_time in _CALL_TIMES
    ),
    *(
        (key, "caller", number, "c1", "20240210220000", 30, _LOADED)
        for number in _PHONE_NUMBERS
        for key in (1, 2, None, 7)
    ),
    *(
        (2, f"resident{i}", "friend", f"c{i}", "20240211020000", 60, _LOADED)
        for i in range(len(_TOWER_IDS))
    ),
    *(
        (2, "traveller", f"friend{i}", f"c{i}", "20240222230000", i, _LOADED_LATE)
        for i in range(len(_TOWER_IDS))
    ),
    *(
        (2, "negative", f"friend{i}", f"c{i}", "20240210120000", duration, _LOADED)
        for i, duration in enumerate([-5, -3, 2])
    ),
    *(
        (2, "balanced", f"friend{i}", f"c{i}", "20240210120000", duration, _LOADED)
        for i, duration in enumerate([-1, 1])
    ),
    *(
        (1, f"friend{i}", "untimed", f"c{i}", "20240210230000", None, _LOADED)
        for i in range(2)
    ),
    *(
        (None, None, None, None, None, None, loaded_at)
        for loaded_at in (_LOADED_LATE, _LOADED, _LOADED)
    ),
]
_CORNER = {"x": 349_000.0, "y": 99_000.0}
_GEOMETRIES = [
    None,
    [],
    [[]],
    [[[]]],
    [None, [[_CORNER]]],
    [[None, [_CORNER]]],
    [[[None, _CORNER]]],
    [[[{"x": nan, "y": 1.0}, _CORNER]]],
    [[[{"x": None, "y": inf}, _CORNER]]],
    [[[_CORNER]]],
    [[], [make_square(349_000, 99_000, 100), [], make_square(349_010, 99_010, 10)]],
    [
        [
            make_ring(
                (349_100, 99_000),
                (349_200, 99_100),
                (349_200, 99_000),
                (349_100, 99_100),
            )
        ]
    ],
]
_EDGE_CASE_ROWS = {
    "voice_records": _VOICE_RECORDS,
    "cell_map": [(f"c{i}", tower_id) for i, tower_id in enumerate(_TOWER_IDS)]
    + [("c1", " 7"), ("c2", None)],
    "tower_locations": [
        ("", "1e0", "+80."),
        (" 7", " .95 ", "79.7"),
        ("007", "1d", "79.8"),
        ("NA", "NaN", "1e999"),
        ('a,"b"', "95", "-200"),
    ],
    "cell_sites": [
        ("c0", nan, 80.0),
        ("c0", 0.0, 0.0),
        ("c1", 0.92, 79.66),
        ("c1", 0.92, 79.66),
        ("c1", 0.96, 79.7),
    ],
    "intersection_areas": [
        *((i + 1, tower_id, 50.0) for i, tower_id in enumerate(_TOWER_IDS[:-1])),
        *((i + 7, " 7", area) for i, area in enumerate([nan, inf, -5.0, None, 0.0])),
        (-12, "no such tower", 0.0),
    ],
    "gnd_areas": list(
        enumerate([100.0, 50.0, 25.0, 50.0, nan, inf, 1.0, 1.0, -10.0, 1.0, 0.0], 1)
    ),
    "zone_polygons": list(enumerate(_GEOMETRIES, 1)),
    "census_features": [
        (zone_id, *[count] * len(CENSUS_COUNTS))
        for zone_id, count in enumerate([None, 0, -1, 5], 1)
    ],
    "satellite_features": [
        (zone_id, *[value] * len(SATELLITE_FEATURES))
        for zone_id, value in [(1, nan), (2, inf), (-12, None)]
    ],
}


def write_edge_case_tables(source: str, target: Path) -> str:
    """Copy the input tables from ``source`` to ``target``, appending the edge-case rows to each."""
    for name, schema in INPUT_TABLES.items():
        edge_cases = create_arrow_table(_EDGE_CASE_ROWS[name], schema)
        base_table = pq.read_table(f"{source}/{name}.parquet").cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([base_table, edge_cases]), target / f"{name}.parquet"
        )
    return str(target)
