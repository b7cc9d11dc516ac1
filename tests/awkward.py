"""Generate a small source dataset with many edge cases.

All data is synthetic, and much of it is deliberately malformed. Low key cardinality produces many
duplicates and ties, and arrival order is independent of the drop dates.
"""

import random
from datetime import date
from pathlib import Path

from meterlake.model import INTERVALS
from meterlake.sources.feeds import FEEDS, Feed
from tests.feeds import APRIL, FEBRUARY, JANUARY, write_source

_MISSING = [None, "", "null", "N/A", "#N/A N/A", "-1.#IND"]
_SERVICE_POINTS = ["SP-1"] * 5 + [
    "SP-2",
    "42",
    "042",
    " SP-2",
    "sp-2",
    "\uff5e",
    "\U0001f50c",
]
_METERS = ["77"] * 4 + ["MTR-1", "MTR-2", "78", "78.0", "42"]
_DAYS = [f"2024-02-{day}" for day in range(25, 30)] + [
    f"2024-03-{day:02d}" for day in (1, 2, 15)
]

_CELLS = {
    "service_point_id": _SERVICE_POINTS,
    "meter_id": _METERS,
    "channel": ["KWH 15M"] * 4 + ["kwh 15m", "KVARH 15M", "kWh ", "EXPORT KWH 5M"],
    "value": [
        "1.5",
        "1.500",
        "2",
        "+2.",
        " 3 ",
        "-4.25",
        "0",
        "-0",
        ".125",
        "1e2",
        "999999",
    ]
    * 2
    + ["1d", "1,204.5", " ", "1e999", "Infinity", "0x1F", "\u22124.5", "7\n", "\u0663"],
    "duration_seconds": ["900", "3600", "86400.0"] * 2
    + ["604800", "0.5", "-1", "1e13", "PT1H"],
    "zip": [
        "01234",
        "01299",
        "12",
        " 1234",
        "99999-1234",
        "\U0001f3e0\U0001f3e1ab",
        "123**",
    ],
    "street": ['1 "Old" Mill, rear', "2 Back\\\nfloor\r3\r\n\\", "***MASKED***", " \0"],
    "installed_at": ["20240227", "20240230", "2024-02-27", "19991231"],
    "removed_at": ["20240301", "20240226", "20240301.0"],
}
_TIMES = {
    "utility1": [f"{day}T{hour}:00:00Z" for day in _DAYS for hour in ("00", "10", "23")]
    + [
        "2024-02-29T05:00:00-05:00",
        "2024-02-29 10:00:00",
        "2024-02-29T15:30:00.000+05:30",
    ]
    + [
        "2024-02-29T22:00:00-05:00",
        "2024-03-10 02:30:00",
        "2024-03-01T23:59:59.999999Z",
    ]
    + ["1969-12-31T23:30:00Z", "2024-12-31T10:00:00Z", "2024-01-31T10:00:00Z"]
    + [
        "2024-02-30T10:00:00Z",
        "2024-03-01T24:00:00Z",
        "2024-03-01",
        "2024-3-1T10:00:00Z",
    ],
    "utility2": [day.replace("-", "") for day in _DAYS] * 3
    + [
        "20240131",
        "19691231",
        "20240405",
        "20240230",
        "2024-03-01",
        "20240301.0",
        " 20240301",
    ],
}


def write_edge_case_source(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    tables = {feed.name: _feed_rows(rng, feed) for feed in FEEDS}
    tables["utility1_intervals"] += _zero_usage_week()
    for rows in tables.values():
        for row, arrival_seq in zip(
            rows, rng.sample(range(-5000, 5000), len(rows)), strict=True
        ):
            row["arrival_seq"] = arrival_seq
    return write_source(folder, inbox_lines=_inbox(rng), **tables)


def _feed_rows(rng: random.Random, feed: Feed) -> list[dict]:
    return [
        {
            "drop_date": rng.choice([JANUARY, FEBRUARY, date(2024, 2, 28), APRIL]),
            "drop_kind": rng.choice(["original", "original", "corrected", "Corrected"]),
            **_random_cells(rng, feed),
        }
        for _ in range(900 if feed.entity == INTERVALS else 14)
    ]


def _random_cells(rng: random.Random, feed: Feed) -> dict:
    choices = {**_CELLS, "interval_start_ts": _TIMES[feed.utility]}
    return {
        source_col: rng.choice(
            _MISSING if rng.random() < 0.1 else choices.get(model_col, "aAb")
        )
        for model_col, source_col in reversed(feed.mapping.items())
    }


def _zero_usage_week() -> list[dict]:
    values = ["0", "0", "0", "0", None, "0", "0", "0"]
    return [
        {
            "service_delivery_point_id": "SP-9",
            "timestamp": f"{day} 12:00:00",
            "value": value,
        }
        for day, value in zip(_DAYS, values, strict=True)
    ]


def _inbox(rng: random.Random) -> list[dict]:
    """Generate inbox rows with lines interleaved across files, to simulate concurrent transfers."""
    files = {
        "notes.txt": ["transfer finished"],
        "a/xutility1_meters.csv": ["meter_id", "MTR-1"],
        "b/utility1_meters.csv": ["", None],
        "c/utility1_meters.csv": ['"meter_id', "MTR-1"],
        "d/utility1_meters.csv": ["meter_id, METER_ID,route,route", "MTR-1"],
        "utility2_meters.csv": ["meter_id,,colour", "77,,red"],
        **{
            f"{n} %/{feed.file_name}": _csv_lines(rng, feed)
            for feed in FEEDS
            for n in range(3)
        },
    }
    line_paths = [path for path, lines in files.items() for _ in lines]
    rng.shuffle(line_paths)
    return [{"file_path": path, "line_text": files[path].pop(0)} for path in line_paths]


def _csv_lines(rng: random.Random, feed: Feed) -> list[str | None]:
    def format_field(cell: str | None) -> str:
        text = (cell or "").replace("\n", " ")
        skip_quoting = not set(text) & set('",') and rng.random() < 0.8
        return text if skip_quoting else '"' + text.replace('"', '""') + '"'

    names = [
        *feed.required,
        *(name for name in [*feed.optional, "route"] if rng.random() < 0.5),
    ]
    rng.shuffle(names)
    header = ",".join(
        format_field(rng.choice([name, f" {name.upper()} "])) for name in names
    )
    lines = ["", rng.choice(["", "\ufeff"]) + header]
    for _ in range(80 if feed.entity == INTERVALS else 6):
        cells = _random_cells(rng, feed)
        line = ",".join(format_field(cells.get(name)) for name in names)
        malformed = [
            None,
            "",
            " ",
            line + ",",
            line + '"',
            line[: len(line) // 2],
            '"x"y,' + line,
        ]
        lines.append(rng.choice(malformed) if rng.random() < 0.2 else line)
    return lines
