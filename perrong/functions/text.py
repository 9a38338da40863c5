"""Text rules: white-space trimming and case folding as the search applies them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends: the characters Python's str.isspace()
# accepts -- tab, line feed, vertical tab, form feed, carriage return, the
# file/group/record/unit separators, space, next line, no-break space, Ogham
# space mark, en quad to hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_space(text: Column) -> Column:
    """Strip white space from both ends (null stays null, empty stays empty)."""
    return F.btrim(text, F.lit(WHITESPACE))


def fold(text: Column) -> Column:
    """Trimmed and lower-cased text."""
    return F.lower(trim_space(text))
