"""Text cleaning and tokenizing as built-in Spark expressions.

The word jobs share one normal form: every character other than the ASCII
letters and the space is deleted (not replaced), and the rest is lower-cased.
Deleting first matters: Spark's ``lower`` is Unicode-aware and would turn the
Kelvin sign or a dotted capital I into ASCII letters, which the normal form
must drop.  Deletion also joins neighbours: ``well-known`` becomes
``wellknown`` and a tab or line break inside a text joins the words around it.

Tokens are the pieces between single spaces, empty pieces dropped.  All of it
stays inside the JVM (regular expressions and array functions), so the
expressions take part in whole-stage code generation and never call Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that survive cleaning: ASCII letters and the space.
NON_LETTER = "[^A-Za-z ]"

# A line terminator as plain-text readers see it: CRLF, CR or LF.
LINE_BREAK = "\r\n|\r|\n"

# ASCII white space stripped around stop-word entries: space, tab, LF,
# vertical tab, form feed and CR (Java's \s).
OUTER_ASCII_SPACE = r"^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Delete every character but ``[A-Za-z ]``, then lower-case.

    Null stays null and empty stays empty; runs of spaces are kept.
    """
    return F.lower(F.regexp_replace(_col(c), NON_LETTER, ""))


def join_lines(c: str | Column) -> Column:
    """Replace each CRLF, CR or LF by a space.

    Splitting a text into lines and tokenizing each line gives the same token
    sequence as tokenizing the text with its line breaks turned into spaces,
    so corpus jobs, where a line break separates words, use this before
    :func:`clean_text` instead of exploding lines first.
    """
    return F.regexp_replace(_col(c), LINE_BREAK, " ")


def token_array(clean: str | Column) -> Column:
    """Split a cleaned text into its tokens.

    The result may hold a single empty string for a text without letters;
    callers that explode it drop empty tokens afterwards.  Null gives null.
    """
    return F.split(F.trim(_col(clean)), " +")


def token_count(clean: str | Column) -> Column:
    """Number of tokens of a cleaned text; 0 for null, empty or blank."""
    trimmed = F.trim(_col(clean))
    return (
        F.when(trimmed.isNull() | (trimmed == ""), F.lit(0))
        .otherwise(F.size(F.split(trimmed, " +")))
        .cast("bigint")
    )


def token_key(clean: str | Column) -> Column:
    """The tokens of a cleaned text joined by single spaces."""
    return F.regexp_replace(F.trim(_col(clean)), "  +", " ")


def strip_ascii_space(c: str | Column) -> Column:
    """Remove leading and trailing ASCII white space (``F.trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), OUTER_ASCII_SPACE, "")


def normalize_label(c: str | Column) -> Column:
    """Loose form of a category name for spotting look-alikes.

    Outer Unicode white space trimmed, each inner run of Unicode white space
    turned into one space, ``&amp;`` replaced by ``&``, lower-cased.
    """
    trimmed = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    spaced = F.regexp_replace(trimmed, r"(?U)\s+", " ")
    return F.lower(F.replace(spaced, F.lit("&amp;"), F.lit("&")))
