"""Scalar column expressions used by the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from legstats import schema as S

# Short Portuguese month names used on chart axes, January to December.
MONTH_LABELS = ["Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez"]

# Arrow between the two ends of a route label: space, U+2192, space.
ROUTE_ARROW = " → "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(part: Column | str, total: Column | str, digits: int = 2) -> Column:
    """``100 * part / total`` rounded to ``digits`` decimals, halves away from zero.

    The rounding is done on the exact ratio in integer arithmetic, so it does not
    depend on how a double happens to approximate a half (``201 / 20000`` gives
    1.01, as on paper).  Parts and totals must be integral (counts or sums of
    integral measures); they may be negative.  The result is null when the total
    is 0 or either input is null.
    """
    scale = 10**digits
    p = _col(part).cast("decimal(38,0)")
    t = _col(total).cast("decimal(38,0)")
    numerator = F.abs(p * F.lit(200 * scale)) + F.abs(t)
    quotient = F.call_function("div", numerator, F.abs(t) * F.lit(2))
    sign = (F.signum(p) * F.signum(t)).cast("int").cast("double")
    value = sign * quotient.cast("double") / F.lit(float(scale))
    return F.when(t != 0, value)


def route_label(origin: Column | str, destination: Column | str) -> Column:
    """``origin → destination``; null when either end is null."""
    return F.concat(_col(origin), F.lit(ROUTE_ARROW), _col(destination))


def month_label(month: Column | str) -> Column:
    """Short month name for 1 to 12; any other number as its own decimal text."""
    m = _col(month)
    labels = F.array(*[F.lit(x) for x in MONTH_LABELS])
    return F.when(m.between(1, 12), F.get(labels, m - 1)).otherwise(m.cast("string"))


def valid_year(year: Column | str) -> Column:
    """True for reference years inside the range the data covers."""
    return _col(year).between(S.FIRST_VALID_YEAR, S.LAST_VALID_YEAR)


def valid_month(month: Column | str) -> Column:
    return _col(month).between(1, 12)


# White space trimmed from both ends of codes and texts: the characters with
# Unicode's White_Space property.
WHITE_SPACE = "".join(
    map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


def clean_text(text: Column | str) -> Column:
    """Surrounding white space removed; null when nothing is left."""
    trimmed = F.btrim(_col(text), F.lit(WHITE_SPACE))
    return F.when(trimmed != "", trimmed)


def trimmed_code(code: Column | str) -> Column:
    """Code trimmed and upper-cased; an empty code stays a value of its own."""
    return F.upper(F.btrim(_col(code), F.lit(WHITE_SPACE)))


def normalize_code(code: Column | str) -> Column:
    """Carrier or aerodrome code trimmed and upper-cased; empty becomes null."""
    return F.upper(clean_text(code))


def normalize_nature(nature: Column | str) -> Column:
    """Canonical domestic/international value of a stated nature, else null.

    White space is trimmed, and the comparison ignores case and accents in any
    Unicode form, so every spelling of the two natures maps to the canonical
    ``Doméstica`` or ``Internacional``.
    """
    plain = F.collate(clean_text(nature), "UNICODE_CI_AI")
    return (
        F.when(plain == "domestica", F.lit(S.DOMESTIC))
        .when(plain == "internacional", F.lit(S.INTERNATIONAL))
    )


def late_days(year: str = S.YEAR, month: str = S.MONTH, loaded: str = S.LOADED) -> Column:
    """Whole days from the end of the reference month (00:00 UTC on the first
    day of the next month) to the load time, rounded down; null for an invalid month."""
    month_start = F.try_make_timestamp(F.col(year), F.col(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    month_end = F.timestamp_add("MONTH", F.lit(1), month_start)
    seconds = F.unix_micros(F.col(loaded)) - F.unix_micros(month_end)
    return F.floor(seconds / F.lit(86_400_000_000)).cast("int")
