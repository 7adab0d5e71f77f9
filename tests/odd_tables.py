"""Generate small tables of edge-case rows. All names, ids and malformed lines are synthetic.

Ticks cluster around the boundaries of the blocks used to process long recordings, with many ties. Nullable
columns contain some nulls, some rows are duplicated, and each table is missing some of the matches.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from tests.support import compute_match_id
from tickbook.operators.ordered import BLOCK_TICKS
from tickbook.schemas import MATCH_START, TABLE_FIELDS

PLAYERS = [70_000_000_000_000_001 + index for index in range(9)]
NAMES = [
    "ash",
    "ash",
    "Ash",
    " a, b ",
    'say "hi"',
    "back\\slash",
    "null",
    "1e5",
    "",
    "\ufeffｗ😀/",
]
WEAPONS = ["ak47", "AK47", "m4a1", "awp", "smg9", "hegrenade", "inferno"]
DATES = [
    "2023-12-31",
    "2024-01-05",
    "2024-01-05",
    "2024-03-09",
    "2024-11-02",
    "2024-02-30",
    "2024-1-5",
    "junk",
]
MARKERS = [
    MATCH_START,
    "begin_new_match",
    "round_freeze_end",
    "round_freeze_end",
    "round_start",
    "cs_round_start_beep",
]
ACTIONS = [
    "bomb_planted",
    "bomb_defused",
    "bomb_exploded",
    "round_mvp",
    "player_connect_full",
    "player_disconnect",
]
GRENADES = [
    *["smokegrenade_detonate"] * 4,
    "smokegrenade_expired",
    "inferno_startburn",
    "inferno_expire",
    "decoy_started",
    "decoy_detonate",
    "flashbang_detonate",
    "hegrenade_detonate",
]
MALFORMED_LINES = [
    "",
    "  ",
    "[4,1]",
    "skipped",
    '{"event_name":"player_death","ti',
    '{"event_name":""}',
    '{"tick":3}',
]
BASE_TIMESTAMP = datetime(2024, 3, 31, 12)


class _RandomDataGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.06 else self.choice(values)

    def player(self):
        return self.maybe([0, *PLAYERS])

    def tick(self):
        block_boundary = self.choice([0, 1, 2, 5, 5000]) * BLOCK_TICKS
        return block_boundary + 64 * self.randint(-6, 6) + self.choice([-1, 0, 0, 1])

    def with_repeats(self, rows):
        return rows + self.sample(rows, len(rows) // 12)

    def events(self, match_id, max_events, make_fields):
        count = 0 if self.random() < 0.08 else self.randint(max_events // 3, max_events)
        return self.with_repeats(
            [(match_id, self.tick(), *make_fields()) for _ in range(count)]
        )


def _generate_match(
    rng: _RandomDataGenerator, match_id: str, max_deaths: int
) -> dict[str, list[tuple]]:
    choice_or_null = rng.maybe
    random_player = rng.player
    damage_values = [-5, 0, 8, 27, 60, 100, 140]
    coordinates = [*range(-400, 900, 61), -0.5, 1e6, float("nan")]
    header = (
        match_id,
        choice_or_null(["dune", "DUNE", "all", "unknown"]),
        choice_or_null(["north", "south"]),
        choice_or_null(DATES),
    )
    roster = [
        (
            match_id,
            rng.choice([0, *PLAYERS]),
            user_id,
            choice_or_null(NAMES),
            choice_or_null(["T", "CT"]),
            1,
            choice_or_null([-1, 3, 9, 18]),
        )
        for user_id in range(rng.choice([0, 9, 11, 12, 12]))
    ]
    return {
        "parse_header": [header] if rng.random() < 0.9 else [],
        "parse_players": roster,
        "player_death": rng.events(
            match_id,
            max_deaths,
            lambda: (
                random_player(),
                random_player(),
                choice_or_null(range(14)),
                choice_or_null([True, False]),
                choice_or_null(WEAPONS),
            ),
        ),
        "player_hurt": rng.events(
            match_id,
            4 * max_deaths,
            lambda: (
                random_player(),
                random_player(),
                choice_or_null(WEAPONS),
                choice_or_null([1, 2]),
                *map(choice_or_null, [damage_values] * 2),
            ),
        ),
        "round_end": rng.events(
            match_id,
            42,
            lambda: (
                choice_or_null([0, 1, *[2, 3] * 6]),
                choice_or_null([1, 7, 8, 9, 10, 12]),
            ),
        ),
        "round_markers": rng.events(match_id, 24, lambda: (rng.choice(MARKERS),)),
        "player_events": [
            *rng.events(
                match_id,
                70,
                lambda: (
                    rng.choice(ACTIONS),
                    random_player(),
                    None,
                    choice_or_null([1, 2]),
                ),
            ),
            *rng.events(
                match_id,
                60,
                lambda: (
                    "player_team",
                    random_player(),
                    None,
                    None,
                    None,
                    choice_or_null([1, 2, 2, 3, 3]),
                ),
            ),
        ],
        "grenade_events": rng.events(
            match_id,
            300,
            lambda: (
                rng.choice(GRENADES),
                random_player(),
                None,
                choice_or_null([1, 2]),
                choice_or_null(coordinates),
                choice_or_null(coordinates[:6]),
            ),
        ),
    }


def _generate_log_records(rng: _RandomDataGenerator) -> list[dict]:
    """Generate decoder log records for one match, with some numbers in unusual formats."""
    records = []
    for name, rows in _generate_match(rng, "unused", 30).items():
        for row in rows[:40]:
            record = {"event_name": name, **dict(zip(TABLE_FIELDS[name], row))}
            record = {
                key: value
                for key, value in record.items()
                if key not in ("match_id", "match_date", "x", "y")
            }
            for key in [
                key
                for key in ("tick", "steamid", "user_id", "attacker_steamid")
                if record.get(key)
            ]:
                number = record[key]
                record[key] = rng.choice(
                    [*[number] * 12, str(number), f"{number}.0", "n/a", "7.04e+16"]
                )
            records.append(record)
    notice = {"event_name": "addon/../notice", "tick": 5.0, "zero": 0, "blank": ""}
    records += [notice | {"mixed": empty_value} for empty_value in (0, None)]
    records += [
        {
            "event_name": "other_death",
            "otherid": 2**40,
            "weapon_fauxitemid": 18_000_000_000_000_000_001,
        }
    ]
    records += [
        {"event_name": "parse_header", "map_name": "second header"}
    ] * rng.randint(0, 1)
    return rng.sample(records, len(records))


def _generate_recordings_and_logs(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    # "plumless" and "buckeroo" have the same CRC-32.
    contents = {
        "cup_2024-05-19_01.dem": b"first",
        "copy of cup_2024-05-20_01.dem": b"first",
        "_été_2024-02-30_02.dem": b"second",
        "g.dem": b"",
        "clash_2024-01-01_01.dem": b"plumless",
        "upper_2024-01-01_01.DEM": b"third",
    }
    contents_without_logs = {
        "older copy.dem": b"second",
        "other clash.dem": b"buckeroo",
    }
    stored_files = (contents_without_logs | contents).items()
    recordings = [
        (name, BASE_TIMESTAMP + timedelta(hours=index), data)
        for index, (name, data) in enumerate(stored_files)
    ]
    log_rows = []
    for name in (*contents, "orphan.dem"):
        lines = [
            json.dumps(record, ensure_ascii=rng.random() < 0.5)
            for record in _generate_log_records(rng)
        ] + MALFORMED_LINES
        for seq, line in enumerate(lines):
            landed_at = BASE_TIMESTAMP + timedelta(
                hours=rng.randint(-2, 40), microseconds=rng.choice([-1, 0, 1])
            )
            log_rows.append((f"{name}.jsonl", 3 * seq, line, landed_at))
    listed_names = [
        *contents,
        "new.dem",
        "New.dem",
        "late.dem",
        "new.dem ",
        "server.cfg",
    ]
    listing = [
        (
            rng.choice(listed_names),
            rng.choice("ab"),
            BASE_TIMESTAMP + timedelta(hours=rng.randint(0, 3)),
            rng.maybe([4, 6, 900]),
        )
        for _ in range(90)
    ]
    return {
        "recordings": recordings,
        "event_log": rng.with_repeats(log_rows),
        "server_listing": listing,
    }


def _generate_csv_exports(
    rng: _RandomDataGenerator, folder: str, match_id: str
) -> list[tuple]:
    files = [(folder, "empty.csv", "\r\n"), (folder, "round_end.CSV", "tick\n1\n")]
    records = [
        record
        for record in _generate_log_records(rng)
        if "/" not in record["event_name"]
    ]
    for name in sorted({record["event_name"] for record in records}):
        event_records = [record for record in records if record["event_name"] == name]
        rows = [
            record | {"match_id": rng.maybe([*[match_id] * 9, "0bad"])}
            for record in event_records
        ]
        columns = [
            column for column in rows[0] if column == "match_id" or rng.random() < 0.93
        ]
        rng.shuffle(columns)
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        csv_rows = [[row.get(column) for column in columns] for row in rows]
        writer.writerows([[], columns, *csv_rows, [], [*columns, "extra"]])
        files.append((folder, f"{name}.csv", buffer.getvalue()))
    return files


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table in a data directory, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    tables = {name: [] for name in TABLE_FIELDS} | _generate_recordings_and_logs(rng)
    match_ids = [
        "00000012",
        "1234e567",
        compute_match_id(b"first"),
        *(f"{rng.getrandbits(30):08x}" for _ in range(27)),
    ]
    for index, match_id in enumerate(match_ids):
        for name, rows in _generate_match(rng, match_id, 60 if index else 600).items():
            tables[name] += rows
    for folder, match_id in [
        ("a", "00000012"),
        ("b é", "00000012"),
        ("_c", "1234e567"),
        ("d", ""),
        ("e", "77"),
    ]:
        tables["csv_files"] += _generate_csv_exports(rng, folder, match_id)
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
