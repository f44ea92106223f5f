"""Column expressions for dates, season labels, codes and matchups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three date styles the statistics service sends: ISO date, ISO timestamp
# at midnight, and an upper-case month abbreviation ("NOV 03, 2024").
ISO_DATE = "yyyy-MM-dd"
ISO_MIDNIGHT = "yyyy-MM-dd'T'HH:mm:ss"
MONTH_DAY_YEAR = "MMM d, yyyy"

HOME_MARK = " vs. "
AWAY_MARK = " @ "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fmt(c: Column, pattern: str) -> Column:
    return F.to_date(F.try_to_timestamp(c, F.lit(pattern)))


def parse_game_date(c) -> Column:
    """Parse a landed game date in any of the three styles; NULL otherwise.

    Month names are matched regardless of case.
    """
    c = _col(c)
    month_style = F.concat(
        F.initcap(F.substring(F.trim(c), 1, 3)), F.substring(F.trim(c), 4, 64)
    )
    return F.coalesce(
        F.when(F.length(c) == 10, _fmt(c, ISO_DATE)),
        F.when(F.length(c) == 19, _fmt(c, ISO_MIDNIGHT)),
        _fmt(month_style, MONTH_DAY_YEAR),
    )


def parse_iso_date(c) -> Column:
    """Parse 'YYYY-MM-DD' only; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), _fmt(c, ISO_DATE))


def season_start_year(c) -> Column:
    """The first four characters of a season label as a year, else NULL."""
    c = _col(c)
    return F.when(F.substring(c, 1, 4).rlike(r"^\d{4}$"), F.substring(c, 1, 4).cast("int"))


def season_label(start_year) -> Column:
    """'2009-10' style label for a start year."""
    y = _col(start_year)
    return F.format_string("%d-%02d", y, F.pmod(y + 1, F.lit(100)))


def previous_season(c) -> Column:
    """The label one season earlier; NULL if the label does not start with a year."""
    y = season_start_year(c)
    return F.when(y.isNotNull(), season_label(y - 1))


def valid_season(c) -> Column:
    """True for 'YYYY-YY' labels whose YY is the next year's last two digits."""
    c = _col(c)
    y = F.substring(c, 1, 4).cast("int")
    return F.coalesce(
        c.rlike(r"^\d{4}-\d{2}$") & (F.substring(c, 6, 2).cast("int") == F.pmod(y + 1, F.lit(100))),
        F.lit(False),
    )


def normalize_code(c) -> Column:
    """Team codes as typed in requests: trimmed and upper-cased."""
    return F.upper(F.trim(_col(c)))


def is_home_matchup(c) -> Column:
    return F.coalesce(_col(c).contains(HOME_MARK), F.lit(False))


def is_away_matchup(c) -> Column:
    return F.coalesce(_col(c).contains(AWAY_MARK), F.lit(False))


def iso_text(d) -> Column:
    return F.date_format(_col(d), "yyyy-MM-dd")


def display_date(d) -> Column:
    """'Nov 03, 2024' with English month abbreviations."""
    return F.date_format(_col(d), "MMM dd, yyyy")
