"""Pure-Python reference implementation of the per-match reports, used to validate the Spark jobs."""

import csv
import json
import re
from collections import Counter, defaultdict

from tests.support import connect_duckdb, run_reference_sql

_INTEGER_FIELDS = (
    "tick",
    "steamid",
    "user_id",
    "attacker_steamid",
    "player_steamid",
    "assister",
    "winner",
)
_DAMAGE_COLUMNS = ("dmg_health", "dmg_armor")


def _cast_fields(fields: dict) -> defaultdict:
    row = defaultdict(lambda: None, fields)
    for name in (*_INTEGER_FIELDS, *_DAMAGE_COLUMNS):
        int_match = re.fullmatch(r"(-?\d+)(\.0)?", str(row[name]))
        row[name] = int_match and int(int_match[1])
    row["headshot"] = str(row["headshot"]).lower() == "true"
    return row


def _sort_rows(rows: list[dict], *columns: str) -> list[dict]:
    return sorted(
        rows, key=lambda row: [(row[column] is None, row[column]) for column in columns]
    )


def _build_scoreboard(roster: list[dict], deaths: list[dict]) -> list[dict]:
    sides = {
        row["steamid"]: row["starting_side"]
        for row in reversed(_sort_rows(roster, "user_id"))
    } | {None: None}
    scoreboard = []
    for row in _sort_rows(roster, "steamid", "user_id"):
        player, side = row["steamid"], sides[row["steamid"]]
        kills = [
            death for death in deaths if player and death["attacker_steamid"] == player
        ]
        player_deaths = [
            death
            for death in deaths
            if player is not None and death["player_steamid"] == player
        ]
        team_kills = sum(
            side is not None and sides.get(death["player_steamid"]) == side
            for death in kills
        )
        headshot_deaths = sum(
            death["headshot"] and death["attacker_steamid"] != 0
            for death in player_deaths
        )
        scoreboard.append(
            {
                "steamid": player,
                "name": row["name"],
                "user_id": row["user_id"],
                "kill_teammates": team_kills if kills else None,
                "headshot_kills": (
                    sum(death["headshot"] for death in kills) if kills else None
                ),
                "kills": len(kills) - 2 * team_kills if kills else None,
                "death": len(player_deaths) or None,
                "headshot_deaths": headshot_deaths if player_deaths else None,
                "assist": sum(
                    death["assister"] == row["user_id"]
                    for death in deaths
                    if death["assister"]
                )
                or None,
            }
        )
    return scoreboard


def _sum_damage(hits: list[dict], column: str) -> list[dict]:
    totals = Counter()
    for hit in hits:
        if hit["attacker_steamid"]:
            totals[hit["attacker_steamid"]] += min(hit[column] or 0, 100)
    return [
        {"attacker_steamid": player, f"tot_{column}": total}
        for player, total in sorted(totals.items())
    ]


def _count_half_wins(rounds: list[dict], labels: dict) -> list[dict]:
    wins = Counter(row["winner"] for row in rounds if row["winner"] is not None)
    return [
        {"winner_starting_side": labels.get(code), "rounds": count}
        for code, count in sorted(wins.items())
    ]


def _build_reports(
    tables: defaultdict, match_map: str, match_date: str | None, round_order: list[str]
) -> list[tuple]:
    def to_json(records: list[dict]) -> str:
        return json.dumps(records, separators=(",", ":"), ensure_ascii=False)

    def get_events_after_start(name: str) -> list[dict]:
        starts = [
            row["tick"]
            for row in tables["round_announce_match_start"]
            if row["tick"] is not None
        ]
        return [
            row
            for row in tables[name]
            if starts and row["tick"] is not None and row["tick"] > min(starts)
        ]

    rounds = _sort_rows(tables["round_end"], *round_order)
    halves = to_json(_count_half_wins(rounds[:15], {2: "t", 3: "ct"})), to_json(
        _count_half_wins(rounds[15:], {2: "ct", 3: "t"})
    )
    report_data = {
        "scoreboard": _build_scoreboard(
            tables["parse_players"], get_events_after_start("player_death")
        ),
        "health_damage": _sum_damage(
            get_events_after_start("player_hurt"), "dmg_health"
        ),
        "armor_damage": _sum_damage(get_events_after_start("player_hurt"), "dmg_armor"),
    }
    return [
        (report, *halves, match_map, match_date, to_json(data))
        for report, data in report_data.items()
    ]


def reports_from_logs(data_dir: str) -> list[tuple]:
    """Return the expected reports for accepted logs in ``data_dir``. Each row ends with its log's event count."""
    conn, expected = connect_duckdb(data_dir), []
    for file_name, match_id, date, status in run_reference_sql(
        "log_admission", data_dir
    ):
        tables = defaultdict(list)
        lines = conn.execute(
            "SELECT DISTINCT seq, line FROM event_log WHERE file_name = ? ORDER BY 1",
            [file_name],
        )
        for _, line in lines.fetchall():
            try:
                record = json.loads(line, parse_float=str)
            except ValueError:
                continue
            if isinstance(record, dict) and record.get("event_name"):
                tables[record["event_name"]].append(_cast_fields(record))
        if status == "accepted" and tables["parse_header"]:
            reports = _build_reports(
                tables,
                tables["parse_header"][0]["map_name"],
                date and str(date),
                ["tick"],
            )
            expected += [
                (match_id, *report, sum(map(len, tables.values())))
                for report in reports
            ]
    return expected


def reports_from_csv(data_dir: str) -> list[tuple]:
    """Return the expected reports for the CSV exports in ``data_dir``."""
    folders = defaultdict(lambda: defaultdict(list))
    expected = []
    for folder, file_name, body in (
        connect_duckdb(data_dir)
        .execute("FROM csv_files WHERE file_name LIKE '%.csv'")
        .fetchall()
    ):
        lines = list(csv.reader(filter(None, re.split(r"\r?\n", body))))
        for cells in lines[1:]:
            if len(cells) == len(lines[0]):
                fields = dict.fromkeys(
                    (*_INTEGER_FIELDS, *_DAMAGE_COLUMNS), "0"
                ) | dict(zip(lines[0], (c or None for c in cells)))
                folders[folder][file_name.removesuffix(".csv")].append(
                    _cast_fields(fields)
                )
    for folder, tables in folders.items():
        header = next(iter(tables["parse_header"]), None)
        if header and (match_id := header["match_id"]):
            match_tables = {
                name: [row for row in rows if row["match_id"] == match_id]
                for name, rows in tables.items()
            }
            reports = _build_reports(
                defaultdict(list, match_tables),
                header["map_name"],
                None,
                ["tick", "winner"],
            )
            expected += [(folder, match_id, *report) for report in reports]
    return expected
