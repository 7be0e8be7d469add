"""Small source tables of edge-case rows. All cards, names and corrupted lines are synthetic test data.

Values are sampled from short lists so that ties, duplicates and boundary values are common. Every nullable column
contains some nulls. The data is skewed: one card, one stop and one corridor each account for over a third of the rows.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from math import inf, nan
from random import Random

from tapmart.schemas import STAGED_NAMES

HEADER = ",".join(STAGED_NAMES)

_CARDS = [9100000000000001, *range(9244573401857436, 9244573401857476), -1]
_BANKS = ["north", "North", "south", "", "süd"]
_GENDERS = ["F", "M", "f", " F", "", "X"]
_BIRTH_YEARS = [1990, 1916, 1915, 2025, 2099, 0, -(2**31)]
_CORRIDORS = ["1", "T1", "007", "3F", "", "-1"]
_STOPS = ["S1", "S2", "S3", "S4", "S5", "S6", "s1", "-1", ""]
# The last two names sort differently by code point than by UTF-16 code unit.
_NAMES = [
    "Quay",
    "quay ",
    "Mill, East",
    'The "Gate"',
    "S2",
    "",
    "Évry",
    "站",
    "￮",
    "\U0001f68c",
]
_POSITIONS = [
    (-12.4, 78.3),
    (-12.401, 78.3),
    (-12.403, 78.3),
    (-12.45, 78.35),
    (78.3, -12.4),
    (0.0, 0.0),
    (-0.0, 0.001),
    (10.0, 179.9995),
    (10.0, -179.9996),
    (89.9995, 20.0),
    (89.9996, -160.0),
    (91.0, 0.0),
    (nan, 78.3),
    (1.0, inf),
]
_FARES = [
    4000.0,
    2500.0,
    0.0,
    2666.8,
    -4001.2,
    -0.5,
    2147483647.0,
    2147483648.0,
    nan,
    inf,
]
# The second date is the Central European DST transition, when clocks skip from 02:00 to 03:00.
_DAYS = [
    "2025-04-07",
    "2025-03-30",
    "2025-03-31",
    "2025-04-05",
    "2025-05-03",
    "2025-05-18",
    "2024-04-30",
    "2000-01-01",
]
_MINUTES = [480, 495, 510, 540, 570, 600, 660, 105, 135, 150, 195, 0, 1435, 1020]
_RIDE_MINUTES = [15, 0, 30, 45, 60, 180, 181, -10, 1500]


def make_edge_case_tables(seed: int = 1, num_trips: int = 700) -> dict[str, list[dict]]:
    """Generate rows for every source table, using staged column names."""
    generator = _RowGenerator(seed, transactions=num_trips * 2 // 3)
    return {
        "trips_raw": generator.records(num_trips),
        "trip_feed": generator.feed(num_trips // 2),
        "landing_lines": generator.landed_lines(num_trips // 4),
        "card_register": [generator.card_entry(record_id) for record_id in range(120)],
        "stop_register": generator.with_copies(
            [generator.listed_stop() for _ in range(12)]
        ),
        "route_stops": generator.with_copies(generator.plan()),
    }


def csv_line(record: Mapping) -> str:
    """Format a record with staged column names as a CSV export line, leaving missing columns empty."""
    values = [record.get(column) for column in STAGED_NAMES.values()]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        value.isoformat(" ", "seconds") if isinstance(value, datetime) else value
        for value in values
    )
    return buffer.getvalue()


class _RowGenerator(Random):
    def __init__(self, seed: int, transactions: int) -> None:
        super().__init__(seed)
        self.transactions = transactions

    def pick(self, values: Sequence, null_rate: float = 0.08):
        """Sample from ``values``, skewed towards the first, or return None with probability ``null_rate``."""
        if self.random() < null_rate:
            return None
        return values[0] if self.random() < 0.36 else self.choice(values)

    def moment(self) -> datetime:
        jitter = self.choice(
            [
                timedelta(),
                timedelta(),
                timedelta(),
                timedelta(seconds=1),
                timedelta(microseconds=5),
            ]
        )
        return (
            datetime.fromisoformat(self.pick(_DAYS, 0))
            + timedelta(minutes=self.choice(_MINUTES))
            + jitter
        )

    def holder(self) -> dict:
        return {
            "card_id": self.pick(_CARDS),
            "card_bank_name": self.pick(_BANKS),
            "card_holder_name": self.pick(_NAMES, 0.5),
            "customer_gender": self.pick(_GENDERS, 0.3),
            "customer_birthdate": self.pick(_BIRTH_YEARS, 0.6),
        }

    def record(self) -> dict:
        start = self.moment()
        record = self.holder() | {
            "transaction_id": (
                None
                if self.random() < 0.03
                else f"T{self.randrange(self.transactions)}"
            ),
            "corridor_id": self.pick(_CORRIDORS),
            "corridor_name": self.pick(_NAMES, 0.2),
            "direction": self.pick([0, 1, 1, 2]),
            "payment_amount": self.pick(_FARES),
        }
        for prefix, timestamp in (
            ("tap_in", start),
            ("tap_out", start + timedelta(minutes=self.pick(_RIDE_MINUTES, 0))),
        ):
            latitude, longitude = self.pick(_POSITIONS, 0)
            record |= {
                f"{prefix}_id": self.pick(_STOPS, 0.2),
                f"{prefix}_name": self.pick(_NAMES, 0.3),
                f"{prefix}_latitude": self.pick([latitude]),
                f"{prefix}_longitude": self.pick([longitude]),
                f"{prefix}_sequence": self.pick([1, 2, 3, 4, 6, -1, 2**31 - 1]),
                f"{prefix}_timestamp": self.pick(
                    [timestamp], 0.02 if prefix == "tap_in" else 0.2
                ),
            }
        return record

    def records(self, count: int) -> list[dict]:
        """Generate new records, exact duplicates and, for each column, re-sent records with only that column changed."""
        records = [self.record() for _ in range(count)]
        updates = [
            self.choice(records) | {column: self.record()[column]}
            for column in list(STAGED_NAMES.values()) * 3
        ]
        return self.with_copies(records + updates)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def feed(self, count: int) -> list[dict]:
        deliveries = []
        for feed_id, record in enumerate(self.records(count)):
            delay = timedelta(minutes=self.choice([0, 15, 60, 120, 135, 1440, 1441]))
            received_at = (record["tap_in_timestamp"] or self.moment()) + delay
            deliveries.append(record | {"feed_id": feed_id, "received_at": received_at})
        return self.with_copies(deliveries)

    def landed_lines(self, count: int) -> list[dict]:
        invalid_values = [
            {"card_id": "n/a"},
            {"card_id": 2**63},
            {"direction": 2**31},
            {"payment_amount": "free"},
            {"tap_in_timestamp": "2025-02-30 08:00:00"},
            {"tap_out_timestamp": "2025-04-07 24:00:00", "direction": "up"},
        ]
        lines = [csv_line(record) for record in self.records(count)]
        lines += [csv_line(self.record() | overrides) for overrides in invalid_values]
        lines += [
            "",
            " ",
            HEADER,
            "T1,2,cut short",
            lines[0] + ",extra",
            lines[1] + lines[2],
            "#" * 40_000,
            "," * 21,
        ]
        self.shuffle(lines)
        files = {
            "week 1.csv": lines[::2],
            "week_2=b%.csv": lines[1::2],
            "_empty.csv": [],
        }
        numbered_lines = [
            (name, *line)
            for name, body in files.items()
            for line in enumerate([HEADER, *body], start=1)
        ]
        return [
            {"line_id": line_id, "file_name": name, "line_no": line_no, "line": line}
            for line_id, (name, line_no, line) in enumerate(numbered_lines)
        ]

    def card_entry(self, record_id: int) -> dict:
        return self.holder() | {"record_id": record_id, "updated_at": self.moment()}

    def listed_stop(self) -> dict:
        lat, lon = self.pick(_POSITIONS) or (None, None)
        return {
            "stop_id": self.pick(_STOPS),
            "stop_name": self.pick(_NAMES),
            "stop_lat": lat,
            "stop_lon": lon,
        }

    def plan(self) -> list[dict]:
        routes = {
            "1": ["S1", "S2", "S3"],
            "T1": ["S3", "S4", ""],
            "007": ["S4", "S5"],
            "island": ["S8", "S9"],
        }
        return [
            {
                "corridor_id": corridor,
                "direction": direction,
                "stop_seq": stop_seq,
                "stop_id": stop,
            }
            for corridor, stops in routes.items()
            for direction, ordered_stops in enumerate([stops, stops[::-1]])
            for stop_seq, stop in enumerate(ordered_stops, start=1)
        ]
