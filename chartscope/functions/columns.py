"""Column expressions shared by every job.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
codegen and are pushed into scans where Spark can push them.  Raw chart and feature
exports arrive as text; these functions are the one place where that text becomes
typed values, and each returns NULL instead of failing on values it cannot read
(Spark runs in ANSI mode, where plain casts throw).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The track id is the run of ASCII letters and digits right after the first
# "/track/" of a chart URL.  The run may be empty, so the leftmost match always
# starts at the first "/track/" (a '+' would skip ahead to a later one).
TRACK_ID_PATTERN = r"/track/([A-Za-z0-9]*)"

# A day written exactly yyyy-MM-dd, two-digit month and day.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A plain decimal numeral with optional sign; group 1 is its integer part.
INTEGER_PART_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?\z"

# A number in decimal or exponent form (no thousands separators, no words).
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# A bracketed list of texts, each in single or double quotes: ['A', "B's, C"].  The possessive
# quantifiers (*+) keep the match linear and its stack flat on long lists.
QUOTED_ITEM_PATTERN = r"""(?:'[^']*+'|"[^"]*+")"""
QUOTED_LIST_PATTERN = rf"^ *+\[ *+(?:{QUOTED_ITEM_PATTERN}(?: *+, *+{QUOTED_ITEM_PATTERN})*+)?+ *+\] *+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def track_id_from_url(url: str | Column = "url") -> Column:
    """Track id of a chart URL: '' when the URL has no track id, NULL when it is NULL."""
    return F.regexp_extract(_col(url), TRACK_ID_PATTERN, 1)


def iso_day(text: str | Column = "date") -> Column:
    """The calendar day of text written exactly yyyy-MM-dd; NULL for anything else.

    The pattern check rejects time parts, other separators and one-digit fields; the
    cast of the remaining ten-character texts then rejects impossible days such as
    2021-02-30.  A cast is several times cheaper per row than a pattern-driven parser.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_DAY_PATTERN), t.try_cast("date"))


def month_of_day(text: str | Column = "date") -> Column:
    """yyyy-MM of a valid ISO day, NULL otherwise."""
    t = _col(text)
    return F.when(iso_day(t).isNotNull(), F.substring(t, 1, 7))


def integer_part(text: str | Column, type_name: str = "bigint") -> Column:
    """Integer part of a plain decimal numeral, after removing outer spaces.

    '123', ' 123.0', '-1.9' give 123, 123, -1; '', 'n/a', '1e3', '1,234' give NULL.
    Going through the text keeps counts written by float-minded exporters (123.0)
    instead of silently nulling them, and never rounds.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_PART_PATTERN), F.substring_index(t, ".", 1).try_cast(type_name))


def lenient_double(text: str | Column) -> Column:
    """A number written in decimal or exponent form, outer spaces allowed.

    'NaN' stays NaN; every other text, and blanks, give NULL.
    """
    t = F.trim(_col(text))
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(F.lower(t) == "nan", F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def region_key(region: str | Column = "region") -> Column:
    """Market name with outer spaces removed and lower-cased (Unicode rules)."""
    return F.lower(F.trim(_col(region)))


def region_matches(needle: str, region: str | Column = "region") -> Column:
    """True when the normalised market name contains the needle anywhere."""
    return region_key(region).contains(needle.lower())


def in_year(year: int, text: str | Column = "date") -> Column:
    """True when the date text begins with the year's four digits.

    A prefix test on the raw text is pushed into Parquet scans as StringStartsWith.
    """
    return _col(text).startswith(f"{int(year):04d}")


def is_real_number(c: str | Column) -> Column:
    """Present and not NaN (infinite values count as present)."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def pearson(y: str | Column, x: str | Column) -> Column:
    """Pearson correlation over rows where both sides are present.

    Written as Sxy / sqrt(Sxx * Syy) with try_divide, so a constant side or a single
    pair gives NULL instead of a division-by-zero error; NaN inputs give NaN.  The three
    sums are algebraic aggregates and combine partially before any shuffle.  Rounding
    cannot take the result out of [-1, 1].
    """
    yy, xx = _col(y), _col(x)
    r = F.try_divide(F.regr_sxy(yy, xx), F.sqrt(F.regr_sxx(yy, xx) * F.regr_syy(yy, xx)))
    return F.when(F.isnan(r), r).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)) + r * 0)


def title_label(title: str | Column, n: int) -> Column:
    """First n characters of a title, for chart labels."""
    return F.substring(_col(title), 1, n)


def quoted_list(text: str | Column) -> Column:
    """The items of a bracketed list of quoted texts, in order; NULL for any other text."""
    t = _col(text)
    items = F.regexp_extract_all(t, F.lit(QUOTED_ITEM_PATTERN), F.lit(0))
    return F.when(t.rlike(QUOTED_LIST_PATTERN), F.transform(items, lambda item: F.substring(item, F.lit(2), F.length(item) - 2)))


def name_key(text: str | Column) -> Column:
    """A title or artist text for comparison: lower-cased, no outer spaces, NULL when blank."""
    return F.nullif(F.lower(F.trim(_col(text))), F.lit(""))
