"""Game constants and scoring rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TICKS_PER_SECOND = 64
FULL_HEALTH = 100
HALF_LENGTH = 15

# Team codes: T attacks and CT defends.
T = 2
CT = 3

# The ``hitgroup`` value for a headshot.
HITGROUP_HEAD = 1


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def net_kills(gross_kills: Column | str, team_kills: Column | str) -> Column:
    """Compute kills as shown on the scoreboard: a team kill earns no point and incurs a one-point penalty."""
    return _to_column(gross_kills) - 2 * _to_column(team_kills)


def cap_damage(damage: Column | str, cap: int = FULL_HEALTH) -> Column:
    """Limit the damage of one hit to ``cap``. Preserves nulls, which ``least`` would replace with the cap."""
    damage = _to_column(damage)
    return F.when(damage > cap, cap).otherwise(damage)


def side_label(winner: Column | str, half: Column | str) -> Column:
    """Return the side (``t`` or ``ct``) the round winner started the match on, or null for any other team code."""
    winner = _to_column(winner)
    started_as_t = (winner == T) == (_to_column(half) == 1)
    return F.when(winner.isin(T, CT), F.when(started_as_t, "t").otherwise("ct"))
