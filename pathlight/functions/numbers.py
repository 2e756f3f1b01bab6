"""Parsing of numbers carried as text, and the score bands used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "missing" in the score feeds, compared exactly (untrimmed).
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")
# An optionally signed decimal number: digits with an optional fraction.
DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Whole parts and fractions are summed apart, so neither takes digits from the other.
WHOLE, FRACTION = "decimal(28,0)", "decimal(28,28)"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def text_number_status(text: Column | str) -> Column:
    """'number', 'missing' or 'junk' for a text number."""
    t = _col(text)
    return (
        F.when(t.isNull() | t.isin(*MISSING_MARKERS), F.lit("missing"))
        .when(F.trim(t).rlike(DECIMAL_RE), F.lit("number"))
        .otherwise(F.lit("junk"))
    )


def number_parts(text: Column | str) -> Column:
    """A text number taken apart, once per row, for :func:`sum_number_parts`.

    A ``whole`` part of more than 28 digits, too long for a decimal that is to be summed,
    becomes the double ``huge``.  Missing markers give NULL parts; junk counts as 0, the
    way a SQL engine that sums text treats it.
    """
    t = F.trim(_col(text))
    number = F.when(_col(text).isNull() | _col(text).isin(*MISSING_MARKERS), None).when(t.rlike(DECIMAL_RE), t).otherwise("0")
    whole, point = F.substring_index(number, ".", 1), F.instr(number, ".")
    digits = F.when(point > 0, F.substring(number, point + 1, F.lit(28))).otherwise("0")
    fraction = F.concat(F.when(number.startswith("-"), "-0.").otherwise("0."), digits).try_cast(FRACTION)
    known = whole.try_cast(WHOLE)
    return F.struct(
        F.when(number.isNotNull(), F.coalesce(known, F.lit(0).cast(WHOLE))).alias("whole"), fraction.alias("fraction"),
        F.when(known.isNull(), whole.try_cast("double")).alias("huge"),
    )


def sum_number_parts(*columns: str) -> Column:
    """Exact sum, as a double, of numbers taken apart, over a group; numbers of more than 28 digits are added as doubles.

    The sum is NULL if all values are missing.  Several columns are added up, and
    then each must have a value.
    """
    whole, fraction, huge = None, None, None
    for c in columns:
        w, f, h = F.sum(f"{c}.whole"), F.sum(f"{c}.fraction"), F.coalesce(F.sum(f"{c}.huge"), F.lit(0.0))
        whole, fraction, huge = (w, f, h) if whole is None else (whole + w, fraction + f, huge + h)
    # One rounding to a double at the end; large sums have no room for more than ten places.
    near = (whole.try_cast("decimal(38,27)") + fraction.cast("decimal(38,27)")).cast("double")
    far = (whole.cast("decimal(38,0)") + fraction.cast("decimal(38,9)")).cast("double")
    return F.when(F.abs(whole) < 1_000_000_000, near).otherwise(far) + huge


def plain_text(number: Column | str) -> Column:
    """A number as decimal digits without an exponent, so that text feeds can carry it."""
    return _col(number).cast("decimal(38,20)").cast("string")


def band_grade(score: Column | str, width: float) -> Column:
    """Grade 5, 4, 3, 2 for the half-open bands [0, w), [w, 2w), [2w, 3w), [3w, 4w); 1 otherwise.

    Grade 1 is both the top band and the fallback, so negative and NULL
    scores get it too.
    """
    s = _col(score)
    return (
        F.when((s >= 0) & (s < width), F.lit(5))
        .when((s >= width) & (s < 2 * width), F.lit(4))
        .when((s >= 2 * width) & (s < 3 * width), F.lit(3))
        .when((s >= 3 * width) & (s < 4 * width), F.lit(2))
        .otherwise(F.lit(1))
    )


def scaled_score(score: Column | str, total: float = 200.0) -> Column:
    """Score scaled to a 0-100 range the way NumPy rounds: to 2 places, then x100, ties to even.

    ``rint(rint(s / total * 100) / 100 * 100)`` is kept unsimplified because
    the floating-point steps decide the result at the halfway points.
    """
    s = _col(score).cast("double")
    return F.rint(F.rint(s / F.lit(float(total)) * F.lit(100.0)) / F.lit(100.0) * F.lit(100.0)).cast("int")
