"""Scalar column expressions: lenient parsing, calendar parts, bands, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardpulse.config import AMOUNT_BAND_LAST, AMOUNT_BANDS, MISSING_TEXT_EXACT, MISSING_TEXT_TOKENS

# Text of the form YYYY-MM-DD HH:MM:SS, and nothing else.
TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(text) -> Column:
    """Local time from text ``YYYY-MM-DD HH:MM:SS`` as ``timestamp_ntz``.

    Null, other shapes, year 0000 and impossible dates (30 February, month 13)
    give null instead of an error.
    """
    s = _col(text)
    ok = s.rlike(TIME_PATTERN) & (F.substring(s, 1, 4) != F.lit("0000"))
    return F.when(ok, s.try_cast("timestamp_ntz"))


def epoch_micros(t) -> Column:
    """Microseconds since 1970-01-01 of a zone-free timestamp, whatever the session's time zone."""
    t = _col(t)
    minutes = (F.unix_date(t.cast("date")).cast("bigint") * 24 + F.hour(t)) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def clean_amount(amount) -> Column:
    """The amount with NaN read as null; every other value unchanged."""
    a = _col(amount)
    return F.when(F.isnan(a), F.lit(None).cast("double")).otherwise(a.cast("double"))


def hour_of(t) -> Column:
    return F.hour(_col(t))


def weekday_of(t) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(_col(t))


def month_of(t) -> Column:
    return F.month(_col(t))


def is_weekend(t) -> Column:
    """1 on Saturday or Sunday, 0 on other days, null for a null time."""
    return (F.weekday(_col(t)) >= 5).cast("int")


def day_part(hour) -> Column:
    """'morning' 6-11, 'afternoon' 12-17, 'evening' 18-22, 'night' 23 and 0-5."""
    h = _col(hour)
    return (F.when(h.isNull(), F.lit(None).cast("string"))
            .when((h >= 6) & (h < 12), "morning")
            .when((h >= 12) & (h < 18), "afternoon")
            .when((h >= 18) & (h < 23), "evening")
            .otherwise("night"))


def amount_band(amount) -> Column:
    """Signed band of an amount, each band closed on the right; null stays null."""
    a = _col(amount)
    expr = F.when(a.isNull(), F.lit(None).cast("string"))
    for edge, label in AMOUNT_BANDS:
        expr = expr.when(a <= F.lit(edge), label)
    return expr.otherwise(AMOUNT_BAND_LAST)


def is_blank_text(text, exact: bool = False) -> Column:
    """True for a missing description: null, blank after trimming, or a sentinel.

    With ``exact`` the sentinels are compared case-sensitively to the raw text;
    otherwise to the trimmed, lower-cased text.
    """
    s = _col(text)
    blank = s.isNull() | s.rlike(r"(?U)^\s*$")
    if exact:
        return blank | s.isin(*MISSING_TEXT_EXACT)
    trimmed = F.regexp_replace(s, r"(?U)\A\s+|\s+\z", "")
    return blank | F.lower(trimmed).isin(*MISSING_TEXT_TOKENS)


def round_half_up(x, places: int) -> Column:
    """Round to ``places`` decimals, ties upwards: floor(x * 10^p + 0.5) / 10^p.

    Spark's and other engines' ``round`` disagree on some ties; this form gives
    the same digits everywhere."""
    scale = float(10 ** places)
    return (F.floor(_col(x) * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale))
