"""Text normalisation with Unicode-aware rules.

Spark's ``trim`` removes only the space character, so tabs and no-break spaces
exported around city, state and category names would survive it.  These helpers
name all white space of Unicode instead, and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with Unicode's White_Space property.  Trimming a set of characters
# takes a fraction of the time of a regular expression.
_SPACES = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# Maximal runs of letters (any script) or of non-letters.
_LETTER_OR_OTHER_RUNS = r"(\p{L}+|\P{L}+)"
# Words that ``initcap`` capitalises as wanted, without white space around them.
_PLAIN_WORDS = r"^[A-Za-z]+( [A-Za-z]+)*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove every Unicode white-space character at both ends; null stays null."""
    text = _col(c)
    # Trimming compares every character with the whole set, so texts that start and end
    # in a visible ASCII character are left alone.
    first, last = F.substring(text, 1, 1), F.substring(text, -1, 1)
    visible = (first > " ") & (first < "\x7f") & (last > " ") & (last < "\x7f")
    return F.when(visible, text).otherwise(F.btrim(text, F.lit(_SPACES)))


def trim_upper(c: Column | str) -> Column:
    """Trim Unicode white space at both ends and upper-case with full case rules."""
    return F.upper(trim_space(c))


def title_case(c: Column | str) -> Column:
    """Trimmed title case: lower-case everything, then upper-case the first letter
    of every maximal run of letters.  Digits, hyphens, apostrophes and spaces end a
    run, so ``t-shirt`` gives ``T-Shirt`` and ``3xl`` gives ``3Xl``.

    Spark's ``initcap`` only splits on spaces (``T-shirt``), so the text is split
    into letter and non-letter runs and each run is capitalised on its own.
    """
    text = _col(c)
    runs = F.regexp_extract_all(F.lower(trim_space(text)), F.lit(_LETTER_OR_OTHER_RUNS), 1)
    capitalised = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30))
    )
    return F.when(text.rlike(_PLAIN_WORDS), F.initcap(text)).otherwise(F.array_join(capitalised, ""))
