"""Text cleaning rules as JVM-side column expressions.

Python's ``str.strip``, ``str.split`` and ``str.isdigit`` are Unicode-aware,
while Spark's ``trim`` removes only the ASCII space.  The patterns below use
Java's Unicode classes, plus the four information separators that Python
also counts as white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace sees it.
_WS = r"[\s\x1c-\x1f]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"
_RUNS = rf"(?U){_WS}+"
# Anything that is not a Unicode decimal digit.
_NON_DIGIT = r"\P{Nd}"

# Placeholder texts that mean "no value", compared in lower case.
JUNK_WORDS = ("", "nan", "none", "null")


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(col, _STRIP, "")


def collapse_whitespace(col: Column) -> Column:
    """Replace each run of Unicode white space by one ASCII space."""
    return F.regexp_replace(col, _RUNS, " ")


def digits_only(col: Column) -> Column:
    """Keep Unicode decimal-digit characters in order; NULL becomes ''."""
    return F.coalesce(F.regexp_replace(col, _NON_DIGIT, ""), F.lit(""))


def null_junk(col: Column) -> Column:
    """Strip, then NULL when empty or a placeholder word in any letter case."""
    stripped = strip_unicode(col.cast("string"))
    return F.when(~F.lower(stripped).isin(*JUNK_WORDS), stripped)


def normalize_id_value(id_type: Column, id_value: Column, digit_types=("cpf", "cns")) -> Column:
    """Digits only for the digit types (case-sensitive); otherwise stripped."""
    return F.when(id_type.isin(*digit_types), digits_only(id_value)).otherwise(
        strip_unicode(id_value)
    )


def ascii_trim_or_null(col: Column) -> Column:
    """Trim ASCII spaces only; an empty result becomes NULL."""
    trimmed = F.trim(col)
    return F.when(trimmed != "", trimmed)


def integer_text(text: Column) -> Column:
    """A base-10 integer of any length without white space, plus sign and leading zeros, else NULL."""
    stripped = strip_unicode(text)
    return F.when(stripped.rlike(r"^[+-]?[0-9]+$"), F.regexp_replace(stripped, r"^\+?(-?)0*(?=[0-9])", "$1"))


def iso_date(text: Column) -> Column:
    """The first ten characters after stripping, as yyyy-MM-dd or yyyyMMdd, else NULL."""
    head = F.substring(strip_unicode(text), 1, 10)
    return (
        F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
        .when(head.rlike(r"^[0-9]{8}$"), F.try_to_date(head, "yyyyMMdd"))
    )


def must_long(text: Column, what: str) -> Column:
    """Text read as a 64-bit integer; any other value fails the job, without being named in the error."""
    value = text.try_cast("bigint")
    return F.when(text.isNull() | value.isNotNull(), value).otherwise(
        F.raise_error(F.lit(f"a {what} is not an integer"))
    )
