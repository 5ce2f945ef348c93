"""Result codes and points percentages.

A match result is decided by the feed's winner code alone, never by the goals
(after a penalty shoot-out the goals are level and the winner is set).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The provider's three winner codes, exactly as written in its feed.
HOME_WIN = "HOME_TEAM"
AWAY_WIN = "AWAY_TEAM"
DRAW = "DRAW"
RESULT_CODES = (HOME_WIN, AWAY_WIN, DRAW)


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def has_known_result(winner: Column | str, home_goals: Column | str,
                     away_goals: Column | str) -> Column:
    """True when a match has an exact winner code and both full-time goals."""
    return (_c(winner).isin(*RESULT_CODES) & _c(home_goals).isNotNull()
            & _c(away_goals).isNotNull())


def trimmed(text: Column | str) -> Column:
    """Text without white space at either end."""
    return F.btrim(_c(text), F.lit(" \t\n\x0b\x0c\r"))


def normalised_code(code: Column | str) -> Column:
    """A code compared without surrounding white space or letter case."""
    return F.upper(trimmed(code))


def points_pctg(wins: Column | str, draws: Column | str, played: Column | str) -> Column:
    """Share of available points won, 0 to 100: 100 * (3W + D) / (3 * played).

    Null when nothing was played.
    """
    return F.try_divide(F.lit(100) * (F.lit(3) * _c(wins) + _c(draws)),
                        F.lit(3) * _c(played)).cast("double")


def literal_pctg(wins: Column | str, draws: Column | str, n: int) -> Column:
    """The legacy report's percentage: (300 * W + D) / (3 * N).

    The factor 100 applies to wins only and the divisor assumes N matches,
    whatever was played; kept for parity with reports built that way.
    """
    return ((F.lit(300) * _c(wins) + _c(draws)) / F.lit(3 * n)).cast("double")
