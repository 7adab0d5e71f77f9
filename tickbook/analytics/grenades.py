"""Grenade metrics: lifetimes, landing positions and effectiveness."""

from pyspark.sql import DataFrame, SparkSession

from tickbook.functions.expressions import aliased_exprs, sum_columns
from tickbook.functions.rules import TICKS_PER_SECOND, cap_damage
from tickbook.operators.components import label_grid_components
from tickbook.operators.filters import after_warmup
from tickbook.operators.headers import attach_map_and_month
from tickbook.operators.joins import lookup, union_all
from tickbook.operators.ordered import (
    TickRangeSearch,
    Timeline,
    add_lag_lead_values,
    distinct_by_block,
    flag_nearby,
)
from tickbook.operators.sides import attach_victim_side, filter_enemy_kills
from tickbook.sources.tables import read_table, read_tables
from tickbook.storage import checkpoint

# Start and end event names for each grenade type that has a duration.
GRENADE_START_END_EVENTS = {
    "smoke": ("smokegrenade_detonate", "smokegrenade_expired"),
    "fire": ("inferno_startburn", "inferno_expire"),
    "decoy": ("decoy_started", "decoy_detonate"),
}
DETONATION_EVENTS = (
    "flashbang_detonate",
    "hegrenade_detonate",
    *(start for start, _ in GRENADE_START_END_EVENTS.values()),
)
MAP_EXTENT = 100_000


def grenade_lifetimes(grenades: DataFrame) -> DataFrame:
    """Return the start, end and duration of each smoke, fire and decoy, with nulls if the end event is missing.

    The game reuses entity IDs, so a start and an end are paired only if they are consecutive events for that ID.
    """
    kind_cases = " ".join(
        f"WHEN event_name IN {events} THEN '{kind}'"
        for kind, events in GRENADE_START_END_EVENTS.items()
    )
    start_events, end_events = zip(*GRENADE_START_END_EVENTS.values())
    events = grenades.filter(
        f"event_name IN {start_events + end_events} AND entityid IS NOT NULL"
    ).selectExpr(
        "match_id",
        f"CASE {kind_cases} END AS kind",
        "entityid",
        "tick",
        f"event_name IN {end_events} AS is_end",
    )
    entity_timeline = Timeline(
        ["match_id", "kind", "entityid"], "tick, is_end", "block"
    )
    return (
        add_lag_lead_values(
            distinct_by_block(events, ["match_id"]),
            entity_timeline,
            end_tick=("if(is_end, tick, NULL)", 1),
        )
        .filter("NOT is_end")
        .selectExpr(
            *entity_timeline.keys,
            "tick AS start_tick",
            "end_tick",
            f"(end_tick - tick) / {TICKS_PER_SECOND} AS seconds",
        )
    )


def _assign_grid_cells(
    grenades: DataFrame, header: DataFrame, cell_size: int
) -> DataFrame:
    """Filter to grenades with in-bounds coordinates and add their map and grid cell."""
    binned_grenades = grenades.filter(
        f"abs(x) <= {MAP_EXTENT} AND abs(y) <= {MAP_EXTENT}"
    ).selectExpr(
        "*",
        *(f"cast(floor({axis} / {cell_size}) AS int) AS cell_{axis}" for axis in "xy"),
    )
    return attach_map_and_month(binned_grenades, header)


def _with_total(cells: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Join the sum of ``column`` by ``keys`` as ``total``. A window would put all of a map's cells in one task."""
    cells = checkpoint(cells)
    return lookup(
        cells,
        cells.groupBy(*keys).agg(*aliased_exprs(total=f"sum({column})")),
        keys,
        "inner",
    )


def grenade_heatmap(
    grenades: DataFrame, header: DataFrame, cell_size: int = 256
) -> DataFrame:
    """Count detonations per map, grenade type and grid cell, with each cell's share of that map and type."""
    cells = (
        _assign_grid_cells(
            grenades.filter(f"event_name IN {DETONATION_EVENTS}"), header, cell_size
        )
        .groupBy("map_name", "event_name", "cell_x", "cell_y")
        .agg(*aliased_exprs(grenades="count(*)", matches="count(DISTINCT match_id)"))
    )
    cells_with_total = _with_total(cells, ["map_name", "event_name"], "grenades")
    return cells_with_total.selectExpr(*cells.columns, "grenades / total AS share")


def grenade_spots(
    grenades: DataFrame,
    header: DataFrame,
    cell_size: int = 64,
    min_smokes: int = 3,
    share_denominator: int = 1000,
) -> DataFrame:
    """Find each map's common smoke spots as connected components of dense cells that share an edge or a corner.

    A dense cell has at least ``min_smokes`` smokes and at least ``1 / share_denominator`` of its map's total. This
    limits each map to ``share_denominator`` dense cells, few enough to label the components in one task.
    """
    cells = (
        _assign_grid_cells(
            grenades.filter("event_name = 'smokegrenade_detonate'"), header, cell_size
        )
        .groupBy("map_name", "cell_x", "cell_y")
        .agg(*aliased_exprs(smokes="count(*)", sum_x="sum(x)", sum_y="sum(y)"))
    )
    dense_cells = _with_total(cells, ["map_name"], "smokes").filter(
        f"smokes >= {min_smokes} AND smokes * {share_denominator} >= total"
    )
    return (
        label_grid_components(dense_cells, ["map_name"])
        .groupBy("map_name", "area")
        .agg(
            *aliased_exprs(
                cell_x="min(cell_x)",
                cell_y="min(struct(cell_x, cell_y)).cell_y",
                cells="count(*)",
                smokes="sum(smokes)",
                centre_x="sum(sum_x) / sum(smokes)",
                centre_y="sum(sum_y) / sum(smokes)",
            )
        )
        .drop("area")
    )


def grenade_damage(
    grenades: DataFrame, hits: DataFrame, markers: DataFrame
) -> DataFrame:
    """Aggregate post-warm-up flash, smoke and HE grenade counts, plus HE and fire damage, per player and match.

    An HE grenade counts as a hit if its thrower dealt HE damage on the tick it detonated.
    """
    events_by_metric = {
        "flashes": "flashbang_detonate",
        "smokes": "smokegrenade_detonate",
        "explosives": "hegrenade_detonate",
    }
    detonations = grenades.filter(
        f"event_name IN {tuple(events_by_metric.values())}"
    ).selectExpr("match_id", "tick", "player_steamid AS steamid", "event_name")
    grenade_hits = hits.filter("weapon IN ('hegrenade', 'inferno')").select(
        "match_id",
        "tick",
        *aliased_exprs(steamid="attacker_steamid"),
        "weapon",
        cap_damage("dmg_health").alias("damage"),
    )
    per_tick_exprs = {
        **{
            name: f"count_if(event_name = '{event}')"
            for name, event in events_by_metric.items()
        },
        "explosives_that_hit": "if(bool_or(weapon = 'hegrenade'), count_if(event_name = 'hegrenade_detonate'), 0)",
        "explosive_damage": "sum(if(weapon = 'hegrenade', damage, 0))",
        "fire_damage": "sum(if(weapon = 'inferno', damage, 0))",
    }
    return (
        after_warmup(
            union_all(detonations, grenade_hits).filter("steamid != 0"), markers
        )
        .groupBy("match_id", "steamid", "tick")
        .agg(*aliased_exprs(**per_tick_exprs))
        .groupBy("match_id", "steamid")
        .agg(*sum_columns(*per_tick_exprs))
    )


def flash_followup_kills(
    grenades: DataFrame,
    deaths: DataFrame,
    roster: DataFrame,
    markers: DataFrame,
    window_ticks: int = 3 * TICKS_PER_SECOND,
) -> DataFrame:
    """Compute the share of each player's post-warm-up flashbangs after which their side killed an enemy.

    The kill must occur within ``window_ticks`` of the detonation (three seconds by default).
    """
    detonations = grenades.filter(
        "event_name = 'flashbang_detonate' AND player_steamid != 0"
    )
    live_detonations = after_warmup(
        detonations.select("match_id", "tick", "player_steamid"), markers
    )
    flashes = (
        attach_victim_side(live_detonations, roster)
        .filter("player_side IS NOT NULL")
        .selectExpr(
            "match_id",
            "tick",
            "player_side AS side",
            "player_steamid AS steamid",
            "false AS is_kill",
        )
    )
    kills = filter_enemy_kills(deaths, roster).selectExpr(
        "match_id", "tick", "attacker_side AS side", "true AS is_kill"
    )
    return (
        flag_nearby(
            union_all(flashes.distinct(), kills),
            ["match_id", "side"],
            followed=TickRangeSearch("is_kill", 0, window_ticks),
        )
        .filter("NOT is_kill")
        .groupBy("steamid")
        .agg(*aliased_exprs(flashes="count(*)", followed_flashes="count_if(followed)"))
        .selectExpr("*", "followed_flashes / flashes AS follow_rate")
    )


def grenade_lifetimes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`grenade_lifetimes` on the tables in ``data_dir``."""
    return grenade_lifetimes(read_table(spark, data_dir, "grenade_events"))


def grenade_heatmap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`grenade_heatmap` on the tables in ``data_dir``."""
    return grenade_heatmap(
        *read_tables(spark, data_dir, "grenade_events", "parse_header")
    )


def grenade_spots_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`grenade_spots` on the tables in ``data_dir``."""
    return grenade_spots(
        *read_tables(spark, data_dir, "grenade_events", "parse_header")
    )


def grenade_damage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`grenade_damage` on the tables in ``data_dir``."""
    return grenade_damage(
        *read_tables(spark, data_dir, "grenade_events", "player_hurt", "round_markers")
    )


def flash_followup_kills_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`flash_followup_kills` on the tables in ``data_dir``."""
    table_names = ("grenade_events", "player_death", "parse_players", "round_markers")
    return flash_followup_kills(*read_tables(spark, data_dir, *table_names))
