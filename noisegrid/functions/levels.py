"""Sound-level expressions.

Decibels are logarithmic, so equivalent levels average sound *energy*:
``Leq = 10 * log10(mean(10 ** (L / 10)))``.  60 dB and 70 dB give 67.40 dB, not
65 dB.  The map summary, by contrast, averages the decibel values themselves;
the two are kept apart on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark types of the stored level columns.
READING_LEVEL = "decimal(5,2)"
ROLLUP_LEVEL = "decimal(6,2)"
SUMMARY_LEVEL = "decimal(4,1)"

# A plain decimal number: optional sign, digits, at most one '.', nothing else.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Leading and trailing white space, Unicode spaces included.
EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def energy(level: Column | str) -> Column:
    """Relative sound energy ``10 ** (L / 10)`` of a level, as a double."""
    return F.pow(F.lit(10.0), _col(level).cast("double") / F.lit(10.0))


def level_of_energy(mean_energy: Column) -> Column:
    """Level of a mean energy: ``10 * log10(e)``."""
    return F.lit(10.0) * F.log10(mean_energy)


def energy_mean(level: Column | str) -> Column:
    """Aggregate: the equivalent (energy-mean) level of a group, unrounded double.

    It runs as an ordinary ``avg`` over a codegen'd expression, so Spark
    aggregates partially on the map side before any shuffle.
    """
    return level_of_energy(F.avg(energy(level)))


def round_level(x: Column, places: int, dtype: str) -> Column:
    """Round half away from zero to ``places`` and store as ``dtype``."""
    return F.round(x, places).cast(dtype)


def strip_edges(text: Column | str) -> Column:
    """Trim leading and trailing white space, including Unicode spaces."""
    return F.regexp_replace(_col(text), EDGE_SPACE, "")


def is_plain_number(text: Column) -> Column:
    return text.rlike(PLAIN_NUMBER)


def parse_level(raw: Column | str, dtype: str = READING_LEVEL) -> Column:
    """Read a level cell as published: ``','`` becomes ``'.'``, the text is trimmed,
    and only a plain decimal number is accepted.  The value is rounded half to
    even at 2 places on its double value (65.125 gives 65.12, 1.015 gives 1.01),
    which is what ``rint(x * 100) / 100`` does.  Anything else gives NULL.
    """
    text = strip_edges(F.replace(_col(raw), F.lit(","), F.lit(".")))
    # Most cells are plain numbers as they stand, which is found out much faster than it is to trim them.
    number = F.coalesce(F.when(is_plain_number(_col(raw)), _col(raw).try_cast("double")),
                        F.when(is_plain_number(text), text.try_cast("double")))
    rounded = F.rint(number * F.lit(100.0)) / F.lit(100.0)
    return rounded.try_cast(dtype)


def half_even_number(text: Column) -> Column:
    """Integer value of a plain decimal header such as ``7`` or ``7.0``, rounded
    half to even; NULL for anything else (``7시``)."""
    t = strip_edges(text)
    return F.when(is_plain_number(t), F.rint(t.try_cast("double")))
