"""Column-level parsers for raw marketplace extracts.

Raw extracts deliver every value as text. These functions turn that text into
typed columns with one rule per kind of value, and they are all built from
Spark's own expressions so they stay inside whole-stage code generation:

* a *missing-value marker* becomes NULL (``present``),
* *integer text* becomes a long, junk becomes NULL and a fractional value
  stops the job (``parse_int``),
* *timestamp text* in one of three ISO layouts becomes a zone-less timestamp
  (``parse_timestamp``),
* *money text* becomes ``decimal(18,2)`` rounded half up (``parse_money``),
* *score text* becomes a double (``parse_number``).

None of them depends on ANSI mode or on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that means "no value" in the raw extracts (the missing-value markers
# that common CSV readers recognise by default), matched exactly.
MISSING_MARKERS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
)

# yyyy-MM-dd, optionally followed by HH:mm:ss after a space or a 'T'.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# Decimal numbers only; casts would also take type suffixes and hexadecimal.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

MONEY_TYPE = "decimal(18,2)"
# Wide enough for every long and for 18 fractional digits, so that a
# fraction is seen before it could be rounded away.
_WHOLE_CHECK_TYPE = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True where the value is NULL or one of the missing-value markers."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_MARKERS)


def present(c: Column | str) -> Column:
    """The text itself, or NULL where it is a missing-value marker."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_MARKERS), c)


def parse_int(c: Column | str) -> Column:
    """Integer text to long.

    A decimal number with optional surrounding white space and exponent and a
    whole value becomes that long ('01037' -> 1037, '12.0' -> 12, '1e3' ->
    1000). Other text and markers give NULL. A number with a fraction raises
    an error, because silently truncating it would corrupt the dimension.
    """
    c = _col(c)
    # No marker is a decimal number, so markers fail the cast by themselves.
    d = c.try_cast(_WHOLE_CHECK_TYPE)
    return (
        F.when(d.isNull(), F.lit(None).cast("bigint"))
        .when(d != F.floor(d),
              F.raise_error(F.concat(F.lit("integer text with a fraction: "), c)).cast("bigint"))
        .otherwise(d.try_cast("bigint"))
    )


def parses_as_int(c: Column | str) -> Column:
    """True where ``parse_int`` yields a value (without raising on fractions)."""
    return _col(c).try_cast(_WHOLE_CHECK_TYPE).try_cast("bigint").isNotNull()


def parse_timestamp(c: Column | str) -> Column:
    """Timestamp text to ``timestamp_ntz``.

    Accepts 'yyyy-MM-dd', 'yyyy-MM-dd HH:mm:ss' and 'yyyy-MM-ddTHH:mm:ss' with a
    valid calendar date and clock time; a date alone is midnight. Everything
    else, such as '0000-00-00 00:00:00', '31/12/2022 10:00' or a bare year,
    gives NULL. Spark's own cast is more lenient, so the layout is checked
    first.
    """
    c = _col(c)
    return F.when(
        c.rlike(TIMESTAMP_TEXT),
        F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"),
    )


def parse_money(c: Column | str) -> Column:
    """Money text to ``decimal(18,2)``: white space ignored, rounded half up
    to cents, anything that is not a decimal number gives NULL."""
    c = _col(c)
    return F.regexp_replace(c, r"\s+", "").try_cast(MONEY_TYPE)


def parse_number(c: Column | str) -> Column:
    """Number text to double ('4.0' -> 4.0); markers, words, NaN and
    infinities give NULL."""
    c = _col(c)
    d = F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def round_half_even(c: Column | str) -> Column:
    """Round to a whole number, ties to even (2.5 -> 2, 3.5 -> 4), as long."""
    return F.bround(_col(c), 0).cast("bigint")


def month_start(c: Column | str) -> Column:
    """First day of the value's month at 00:00 as ``timestamp_ntz``.

    Goes through ``date`` so that no session time zone is involved.
    """
    return F.trunc(_col(c).cast("date"), "month").cast("timestamp_ntz")


def hour_start(c: Column | str) -> Column:
    """The value truncated to its hour, as ``timestamp_ntz``, zone-free."""
    c = _col(c)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later`` for zone-less timestamps."""
    return _ntz_epoch_seconds(_col(later)) - _ntz_epoch_seconds(_col(earlier))


def _ntz_epoch_seconds(c: Column) -> Column:
    # Seconds since 1970-01-01 00:00:00 of a zone-less wall-clock time,
    # computed from its fields so the session time zone never applies.
    days = F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return (
        days * 86400
        + F.hour(c).cast("bigint") * 3600
        + F.minute(c).cast("bigint") * 60
        + F.floor(F.second(c)).cast("bigint")
    )


def month_label(c: Column | str) -> Column:
    """A month as chart text, 'yyyy-MM'; NULL kept."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string("%04d-%02d", F.year(c), F.month(c)))
