"""Column expressions for words: the tokenizer pattern and word tests.

All of these are JVM-side regular-expression expressions, so tokenizing stays
inside whole-stage code generation and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of three kinds of pieces: letters with their combining
# marks (joined inside by ' ’ or .), decimal digits (joined inside by ' ’ . , or ;)
# and underscores.  The possessive quantifiers keep the JVM regex engine from
# backtracking (and overflowing its stack) on very long letter-digit runs.
WORD_PATTERN = (
    r"(?:\p{L}[\p{L}\p{M}]*+(?:['’.]\p{L}[\p{L}\p{M}]*+)*+"
    r"|\p{Nd}++(?:['’.,;]\p{Nd}++)*+"
    r"|_)++"
)

# The same pattern for engines without possessive quantifiers (DuckDB / RE2),
# used by the SQL statements that state the expected results.
WORD_PATTERN_RE2 = (
    r"(?:\p{L}[\p{L}\p{M}]*(?:['’.]\p{L}[\p{L}\p{M}]*)*"
    r"|\p{Nd}+(?:['’.,;]\p{Nd}+)*"
    r"|_)+"
)

# Letters of the Danish alphabet test: a word passes when made only of these.
DANISH_ALPHABET = "a-z0-9æøå"
DANISH_WORD_PATTERN = f"^[{DANISH_ALPHABET}]+$"

# Any decimal digit, of any script.
ANY_DIGIT_PATTERN = r"\p{Nd}"

# Pieces of a word pair are cut at runs of anything but letters and digits.
NON_ALNUM_PATTERN = r"[^\p{L}\p{Nd}]+"

# White space trimmed from word-list entries and page lines: the ASCII white
# space characters (space, tab, LF, VT, FF, CR) and the no-break space.
_WS = r"[\s\u00A0]"
TRIM_PATTERN = rf"^{_WS}+|{_WS}+$"


def words(text: Column) -> Column:
    """Array of the words of ``text`` after lower-casing; null text gives null."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def trim_space(col: Column) -> Column:
    """Strip leading and trailing white space, tabs, CR, FF and no-break spaces."""
    return F.regexp_replace(col, TRIM_PATTERN, "")


def normalize_word(col: Column) -> Column:
    """Trimmed, lower-cased form used for word-list entries."""
    return F.lower(trim_space(col))


def is_danish_word(word: Column) -> Column:
    """True when the word is made entirely of a-z, æ, ø, å and 0-9."""
    return word.rlike(DANISH_WORD_PATTERN)


def has_digit(word: Column) -> Column:
    """True when the word contains a decimal digit of any script."""
    return word.rlike(ANY_DIGIT_PATTERN)
