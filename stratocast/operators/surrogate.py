"""Surrogate keys for growing dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_condition(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def new_members(candidates: DataFrame, existing: DataFrame | None, key_cols: Sequence[str]) -> DataFrame:
    """Distinct key tuples of ``candidates`` not yet in ``existing`` (a null equals a null)."""
    members = candidates.select(*key_cols).distinct()
    if existing is None:
        return members
    stored = existing.select(*key_cols)
    return members.join(stored, null_safe_condition(members, stored, key_cols), "left_anti")


def number_members(members: DataFrame, id_col: str, order: Sequence[Column], start_after=0) -> DataFrame:
    """Number members 1, 2, ... in ``order``, offset by ``start_after``.

    The numbering is a global sort, so it is only used on *new* members of a
    dimension whose domain is bounded (half-hour slots of the time span, or
    the vocabulary of condition texts), never on fact rows.
    """
    window = Window.orderBy(*order)
    offset = start_after if isinstance(start_after, Column) else F.lit(int(start_after))
    return members.withColumn(id_col, (F.row_number().over(window) + offset).cast("bigint"))


def extend_dimension(
    candidates: DataFrame,
    existing: DataFrame | None,
    key_cols: Sequence[str],
    id_col: str,
    order: Sequence[Column],
) -> DataFrame:
    """New members of a dimension with ids continuing above the largest stored id.

    Stored ids never change; the result holds only the members to append.
    """
    fresh = new_members(candidates, existing, key_cols)
    return number_members(fresh, id_col, order, largest_id_column(existing, id_col))


def largest_id_column(existing: DataFrame | None, id_col: str) -> Column:
    """The largest stored id as a lazy scalar subquery (0 for a missing or empty table)."""
    if existing is None:
        return F.lit(0).cast("bigint")
    return F.coalesce(existing.agg(F.max(id_col)).scalar(), F.lit(0).cast("bigint"))


def largest_id(existing: DataFrame | None, id_col: str) -> int:
    """The largest stored id, 0 for a missing or empty table (one scalar to the driver)."""
    if existing is None:
        return 0
    top = existing.agg(F.max(id_col)).first()[0]
    return int(top) if top is not None else 0
