"""Report-line formatting.

The legacy reports print fields the way Python 2's ``str`` does: ``None`` for
null, integers in decimal, and floats with at most 12 significant digits,
trailing zeros dropped and ``.0`` on whole numbers.  Only the sinks format;
DataFrames keep true nulls and full doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "None"


def py_float_text(c: str | Column) -> Column:
    """A double as Python 2 ``str`` prints it (12 significant digits).

    ``%.12g`` rounds to 12 significant digits; zeros at the end of the fraction
    are dropped, and whole numbers keep ``.0`` (5 gives ``5.0``, 563/114 gives
    ``4.93859649123``, 0.0005 gives ``0.0005``).  Null gives null
    (``format_string`` itself would print the text ``null``).
    """
    col = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(F.format_string("%.12g", col), r"(\.\d*?)0+(e|$)", "$1$2")
    text = F.regexp_replace(F.regexp_replace(text, r"\.(e|$)", "$1"), r"^(-?\d+)$", "$1.0")
    return F.when(col.isNotNull(), text)


def report_field(c: str | Column, kind: str = "string") -> Column:
    """One report field as text, with null printed as ``None``.

    ``kind`` is ``"string"``, ``"int"`` or ``"float"``.
    """
    col = F.col(c) if isinstance(c, str) else c
    if kind == "float":
        text = py_float_text(col)
    elif kind == "int":
        text = col.cast("bigint").cast("string")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(NULL_TEXT))


def tsv_line(*fields: Column) -> Column:
    """Fields joined by single tabs, unquoted and untrimmed.

    Fields must be non-null (see :func:`report_field`): ``concat_ws`` skips
    nulls, which would shift the columns.
    """
    return F.concat_ws("\t", *fields)
