"""Explicit event and table schemas. Types are never inferred, because IDs such as ``00731942`` must stay strings."""

Fields = dict[str, str]

ROSTER = "parse_players"
HEADER = "parse_header"
MATCH_START = "round_announce_match_start"

_TICK_FIELDS = {"tick": "bigint"}
_PLAYER_FIELDS = {**_TICK_FIELDS, "player_steamid": "bigint", "player_name": "string"}
_COMBAT_FIELDS = {
    **_TICK_FIELDS,
    "attacker_steamid": "bigint",
    "player_steamid": "bigint",
}
_POSITION_FIELDS = {"entityid": "bigint", "x": "double", "y": "double", "z": "double"}


def _int_fields(*names: str) -> Fields:
    return dict.fromkeys(names, "int")


# Event types whose only field is the tick.
_MARKER_EVENTS = (
    "announce_phase_end",
    "begin_new_match",
    "buytime_ended",
    "cs_pre_restart",
    "cs_round_final_beep",
    "cs_round_start_beep",
    "cs_win_panel_match",
    "round_announce_last_round_half",
    "round_announce_match_point",
    MATCH_START,
    "round_announce_warmup",
    "round_freeze_end",
    "round_officially_ended",
    "round_poststart",
    "round_prestart",
    "round_time_warning",
)
_PLAYER_ACTIONS = ("bomb_pickup", "weapon_reload", "weapon_zoom")
_BOMB_SITE_ACTIONS = (
    "bomb_beginplant",
    "bomb_defused",
    "bomb_exploded",
    "bomb_planted",
)
_FIRE_EVENTS = ("inferno_expire", "inferno_startburn")
_GRENADE_EVENTS = (
    "decoy_detonate",
    "decoy_started",
    "flashbang_detonate",
    "hegrenade_detonate",
    "smokegrenade_detonate",
    "smokegrenade_expired",
)

# The schema of each known record type. The same field name can have different data types across events:
# ``reason`` is a code in round_end and free text in player_disconnect.
EVENT_FIELDS: dict[str, Fields] = {
    HEADER: {"map_name": "string", "server_name": "string"},
    ROSTER: {
        "steamid": "bigint",
        "user_id": "bigint",
        "name": "string",
        "starting_side": "string",
        "entity_id": "bigint",
        "rank_id": "int",
        "rank_name": "string",
        "comp_wins": "int",
        "crosshair_code": "string",
    },
    **dict.fromkeys(_MARKER_EVENTS, _TICK_FIELDS),
    **dict.fromkeys(_PLAYER_ACTIONS, _PLAYER_FIELDS),
    **dict.fromkeys(_BOMB_SITE_ACTIONS, {**_PLAYER_FIELDS, "site": "int"}),
    **dict.fromkeys(_FIRE_EVENTS, {**_TICK_FIELDS, **_POSITION_FIELDS}),
    **dict.fromkeys(_GRENADE_EVENTS, {**_PLAYER_FIELDS, **_POSITION_FIELDS}),
    "bomb_begindefuse": {**_PLAYER_FIELDS, "haskit": "boolean"},
    "bomb_dropped": {**_PLAYER_FIELDS, "entindex": "int"},
    "cs_win_panel_round": {
        **_TICK_FIELDS,
        "show_timer_defend": "boolean",
        "show_timer_attack": "boolean",
        "funfact_token": "string",
        **_int_fields(
            "timer_time",
            "final_event",
            "funfact_player",
            "funfact_data1",
            "funfact_data2",
        ),
    },
    "hltv_chase": {
        **_TICK_FIELDS,
        **_int_fields("distance", "phi", "theta", "ineye", "target1", "target2"),
    },
    "hltv_fixed": {
        **_TICK_FIELDS,
        "fov": "double",
        **_int_fields("posx", "posy", "posz", "phi", "theta"),
    },
    "hltv_message": {**_TICK_FIELDS, "text": "string"},
    "hltv_status": {
        **_TICK_FIELDS,
        **_int_fields("slots", "clients", "proxies"),
        "master": "string",
    },
    "other_death": {
        **_TICK_FIELDS,
        "attacker_steamid": "bigint",
        "attacker_name": "string",
        "otherid": "int",
        "othertype": "string",
        "penetrated": "int",
        "weapon": "string",
        "weapon_itemid": "bigint",
        "weapon_fauxitemid": "decimal(20,0)",
        "weapon_originalowner_xuid": "bigint",
    },
    "player_connect": {
        **_PLAYER_FIELDS,
        "index": "int",
        "address": "string",
        "name": "string",
        "networkid": "string",
    },
    "player_connect_full": {**_PLAYER_FIELDS, "index": "int"},
    "player_death": {
        **_COMBAT_FIELDS,
        "assister": "bigint",
        "headshot": "boolean",
        "weapon": "string",
    },
    "player_disconnect": {
        **_PLAYER_FIELDS,
        "reason": "string",
        "name": "string",
        "networkid": "string",
    },
    "player_falldamage": {**_PLAYER_FIELDS, "damage": "double"},
    "player_hurt": {
        **_COMBAT_FIELDS,
        "weapon": "string",
        **_int_fields("hitgroup", "dmg_health", "dmg_armor"),
    },
    "player_spawn": {**_PLAYER_FIELDS, "teamnum": "int"},
    "player_team": {
        **_PLAYER_FIELDS,
        **_int_fields("team", "oldteam"),
        **dict.fromkeys(("silent", "disconnect", "isbot"), "boolean"),
    },
    "round_end": {
        **_TICK_FIELDS,
        **_int_fields("winner", "reason"),
        "message": "string",
        **_int_fields("player_count", "nomusic"),
    },
    "round_mvp": {**_PLAYER_FIELDS, **_int_fields("reason", "nomusic")},
    "round_start": {
        **_TICK_FIELDS,
        "objective": "string",
        "timelimit": "double",
        "fraglimit": "double",
    },
}

_MATCH_FIELDS = {"match_id": "string"}
_MIXED_EVENT_FIELDS = {**_MATCH_FIELDS, **_TICK_FIELDS, "event_name": "string"}

# The schema of each table in a data folder: raw input tables first, then the match tables extracted from them.
TABLE_FIELDS: dict[str, Fields] = {
    "server_listing": {
        "file_name": "string",
        "server_name": "string",
        "listed_at": "timestamp",
        "size_bytes": "bigint",
    },
    "recordings": {
        "file_name": "string",
        "modified_at": "timestamp",
        "content": "binary",
    },
    "event_log": {
        "file_name": "string",
        "seq": "bigint",
        "line": "string",
        "landed_at": "timestamp",
    },
    "csv_files": {"folder": "string", "file_name": "string", "body": "string"},
    HEADER: {**_MATCH_FIELDS, **EVENT_FIELDS[HEADER], "match_date": "string"},
    ROSTER: {**_MATCH_FIELDS, **EVENT_FIELDS[ROSTER]},
    "player_death": {**_MATCH_FIELDS, **EVENT_FIELDS["player_death"]},
    "player_hurt": {**_MATCH_FIELDS, **EVENT_FIELDS["player_hurt"]},
    "round_end": {**_MATCH_FIELDS, **EVENT_FIELDS["round_end"]},
    "round_markers": _MIXED_EVENT_FIELDS,
    "player_events": {
        **_MIXED_EVENT_FIELDS,
        **_PLAYER_FIELDS,
        "site": "int",
        "haskit": "boolean",
        **_int_fields("team", "oldteam"),
    },
    "grenade_events": {**_MIXED_EVENT_FIELDS, **_PLAYER_FIELDS, **_POSITION_FIELDS},
}

# The record types that make up each match table of a data folder.
EVENTS_BY_TABLE: dict[str, tuple[str, ...]] = {
    **{
        name: (name,)
        for name in (HEADER, ROSTER, "player_death", "player_hurt", "round_end")
    },
    "round_markers": (*_MARKER_EVENTS, "round_start"),
    "player_events": (
        *_PLAYER_ACTIONS,
        *_BOMB_SITE_ACTIONS,
        "bomb_begindefuse",
        "bomb_dropped",
        "player_connect_full",
        "player_disconnect",
        "player_team",
        "round_mvp",
    ),
    "grenade_events": (*_FIRE_EVENTS, *_GRENADE_EVENTS),
}


def to_ddl(fields: Fields) -> str:
    """Convert a field mapping to a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
