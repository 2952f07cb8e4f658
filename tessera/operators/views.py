"""Joined views declared as metadata.

A view spec is an ordered list of tables. The first is the base; each later table is
LEFT JOINed on its SQL condition, which may refer to any alias joined before it. The
output is every table's ``cols`` in spec order. Conditions are plain SQL, so theta
conditions work too; equality conditions become shuffle or broadcast hash joins,
chosen at run time by adaptive execution from the actual sizes.

A table may also name a period: it then joins where a moment of the tables before it lies in
``[start, end)``, with an open end if that is NULL. A period alone gives Spark nothing to
hash, so it would compare every row with every other. Instead time is cut into cells: each
row has the cell of its moment, each period all cells that it touches, and rows meet by cell.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Cells that the span of all moments is cut into.
CELLS = 256


@dataclass(frozen=True)
class Period:
    """Joins rows whose ``moment`` (with its alias) lies in a table's ``[start, end)``."""

    moment: str
    start: str = "start_date"
    end: str = "end_date"


@dataclass(frozen=True)
class ViewTable:
    """One table of a view: its data, alias, output columns and join condition or period, or both."""

    alias: str
    data: DataFrame
    cols: tuple[str, ...]
    condition: str | None = None
    how: str = "left"
    period: Period | None = None


def _micros(moment: Column) -> Column:
    return F.unix_micros(moment.cast("timestamp"))


def _join_period(out: DataFrame, table: ViewTable) -> DataFrame:
    period, name = table.period, table.alias
    moment, start, end = F.col(period.moment), F.col(f"{name}.{period.start}"), F.col(f"{name}.{period.end}")
    inside = (moment >= start) & (end.isNull() | (moment < end))
    if table.condition:
        return out.join(table.data.alias(name), F.expr(table.condition) & inside, table.how)
    low, high = out.agg(F.min(_micros(moment)), F.max(_micros(moment))).first()
    low, high = low or 0, high or 0
    width = (high - low) // CELLS + 1
    first = F.greatest(_micros(F.col(period.start)), F.lit(low))
    last = F.least(_micros(F.col(period.end)), F.lit(high))  # a NULL end is left out
    touched = F.sequence(F.floor((first - low) / width), F.floor((last - low) / width))
    cells = (table.data.where((_micros(F.col(period.start)) <= high) & (last >= first))
             .withColumn("_cell", F.explode(touched)))
    same = F.floor((_micros(moment) - low) / width) == F.col(f"{name}._cell")
    return out.join(cells.alias(name), same & inside, table.how)


def build_view(spec: list[ViewTable]) -> DataFrame:
    """Fold the spec into joins and select ``alias.col`` for every listed column."""
    if not spec:
        raise ValueError("a view needs at least its base table")
    base = spec[0]
    if base.condition or base.period:
        raise ValueError("the base table takes no join condition")
    out = base.data.alias(base.alias)
    for table in spec[1:]:
        if table.period:
            out = _join_period(out, table)
            continue
        if not table.condition:
            raise ValueError(f"table {table.alias} needs a join condition")
        out = out.join(table.data.alias(table.alias), F.expr(table.condition), table.how)
    return out.select(*[F.col(f"{t.alias}.{c}").alias(c) for t in spec for c in t.cols])


def view_from_metadata(spec: Sequence[Mapping], resolve: Callable[[str], DataFrame]) -> DataFrame:
    """Build a view from plain metadata records.

    Each record has ``table`` (a name given to ``resolve``), ``alias``, ``cols`` (a list
    or one comma-separated string) and, after the first, ``condition`` or ``period``, a record of
    the fields of :class:`Period`; ``how`` is optional and defaults to a left join.
    """
    tables = []
    for i, rec in enumerate(spec):
        cols = rec["cols"]
        if isinstance(cols, str):
            cols = [c.strip() for c in cols.split(",") if c.strip()]
        cols = tuple(c.split(".", 1)[1] if c.startswith(rec["alias"] + ".") else c
                     for c in cols)
        tables.append(ViewTable(rec["alias"], resolve(rec["table"]), cols,
                                rec.get("condition") if i else None, rec.get("how", "left"),
                                Period(**rec["period"]) if rec.get("period") else None))
    return build_view(tables)
