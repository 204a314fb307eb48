"""Text cleaning.

Spark's ``trim`` only removes the space character, and arriving files carry tabs,
newlines and no-break spaces around values. ``btrim`` with an explicit character
set strips all of them without a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad .. hair space (U+2000..U+200A), line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: str | Column) -> Column:
    """Remove surrounding Unicode white space; inner spaces and case are kept."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_text(c: str | Column) -> Column:
    """Stripped text, with an empty result turned into null."""
    s = strip_text(c)
    return F.when(s != "", s)


def duckdb_white_space() -> str:
    """The same character set as a DuckDB string expression, for oracle SQL."""
    return "(" + " || ".join(f"chr({ord(ch)})" for ch in WHITE_SPACE) + ")"
