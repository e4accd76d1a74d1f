"""Column expressions for words and whole-value bindings, shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are runs of anything but these: the blank and the five ASCII controls from tab on.
BREAKS = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BREAKS), lambda w: w != "")


def lines(text: Column) -> Column:
    r"""The ``\n``-separated lines of a text; none for NULL."""
    return F.coalesce(F.split(text, "\n"), F.array().cast("array<string>"))
