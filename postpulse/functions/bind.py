"""Evaluate an expensive value once per row and use it several times.

Catalyst substitutes a projected column into every later reference when it
pushes filters or collapses projections, so an expression such as a regex
word split, used in several places of one predicate, would run once per
place. Passing the value as the single element of an array to ``transform``
binds it to a lambda variable: it is evaluated once, and the body refers to
the variable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    return F.element_at(F.transform(F.array(value), body), 1)
