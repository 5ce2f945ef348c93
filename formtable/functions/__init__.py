"""Column expressions shared by the operators (all JVM-side built-ins)."""

from formtable.functions.kickoff import parse_kickoff, kickoff_date, utc_literal
from formtable.functions.results import (
    RESULT_CODES,
    AWAY_WIN,
    DRAW,
    HOME_WIN,
    has_known_result,
    normalised_code,
    points_pctg,
    literal_pctg,
)

__all__ = [
    "parse_kickoff", "kickoff_date", "utc_literal", "RESULT_CODES", "HOME_WIN", "AWAY_WIN", "DRAW",
    "has_known_result", "normalised_code", "points_pctg", "literal_pctg",
]
