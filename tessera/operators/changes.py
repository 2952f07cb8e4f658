"""Change capture: type 1 (latest value per key) and type 2 (validity history).

Both operators are pure functions of the *set* of change rows they see, so applying
them to stored rows plus a new batch gives the same table as applying them once to
all rows. That makes incremental upserts independent of batch boundaries, arrival
order and replays: a late change simply lands in the right place of the history and
a repeated run collapses into the versions already stored.

Rules:

* rows with a NULL key or a NULL sequence value are dropped;
* each distinct ``(keys, sequence)`` is one version; when several rows share it, the
  greatest one wins, comparing the remaining columns in output order with NULL below
  any value (struct ordering);
* type 2 periods are half-open ``[start, end)``; the current version has NULL end.

Both reduce rows with ``max(struct(...))``, a partial aggregate that combines on the
map side, so a key that carries a large share of rows does not funnel raw rows into
one task. Type 2 then finds each version's successor per key and day, bridging days
through a small table, so no task needs a key's whole history.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class ChangeSpec:
    """How to apply changes of one table.

    ``columns`` is the output column order; it must contain the keys and the
    sequence column. The other columns, in that order, break ties between rows of one
    version.
    """

    name: str
    keys: tuple[str, ...]
    sequence: str
    columns: tuple[str, ...]
    scd_type: int = 2
    rules: dict[str, str] = field(default_factory=dict)
    start_col: str = "start_date"
    end_col: str = "end_date"

    @property
    def values(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.keys and c != self.sequence)

    @property
    def output_columns(self) -> tuple[str, ...]:
        if self.scd_type == 1:
            return self.columns
        return self.columns + (self.start_col, self.end_col)


def _has_key_and_sequence(spec: ChangeSpec) -> Column:
    cond = F.col(spec.sequence).isNotNull()
    for k in spec.keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def latest_per_key(changes: DataFrame, spec: ChangeSpec, placed_by: tuple[str, ...] = ()) -> DataFrame:
    """Type 1: one row per key holding the version with the greatest sequence.

    Rows already dealt by columns that depend on the key alone stay where they are when
    ``placed_by`` names these columns; they come back after the table's own.
    """
    winner = F.max(F.struct(F.col(spec.sequence), *[F.col(c) for c in spec.values]))
    reduced = (changes.where(_has_key_and_sequence(spec))
               .groupBy(*placed_by, *spec.keys).agg(winner.alias("_w")))
    picked = {c: F.col(f"_w.{c}") for c in (spec.sequence, *spec.values)}
    return reduced.select(*[(F.col(c) if c in spec.keys else picked[c]).alias(c)
                            for c in spec.columns], *placed_by)


def versions(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """One row per distinct ``(keys, sequence)``, ties resolved to the greatest row."""
    winner = F.max(F.struct(*[F.col(c) for c in spec.values])) if spec.values else None
    grouped = changes.where(_has_key_and_sequence(spec)).groupBy(*spec.keys, spec.sequence)
    if winner is None:
        return grouped.agg().select(*spec.columns)
    reduced = grouped.agg(winner.alias("_w"))
    return reduced.select(*[(F.col(f"_w.{c}") if c in spec.values else F.col(c)).alias(c)
                            for c in spec.columns])


#: Width of the sequence ranges that split one key's versions for ``lead`` when the
#: sequence is numeric (temporal sequences are split by calendar day).
NUMERIC_RANGE_WIDTH = 1000


def sequence_range(seq: Column, data_type: T.DataType) -> Column:
    """A non-decreasing coarse range of the sequence: its day, or a numeric band."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.datediff(seq.cast("date"), F.lit("1970-01-01").cast("date"))
    return F.floor(seq / F.lit(NUMERIC_RANGE_WIDTH)).cast("long")


def history(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Type 2: one row per version with ``start`` = sequence, ``end`` = next sequence.

    Rows are first reduced per ``(key, sequence)`` with a map-side partial aggregate,
    so repeated copies of a version collapse before any shuffle. The next sequence is
    then found without gathering a key's whole history in one task: versions are
    clustered by ``(key, day of sequence)``, ``lead`` runs inside each day, and the
    last version of a day takes the first sequence of the key's next day with versions,
    read from a small per-``(key, day)`` table. A key that holds a large share of all
    versions is thus spread over as many tasks as it has days.
    """
    seq_type = changes.schema[spec.sequence].dataType
    rng = "_range"
    v = versions(changes, spec).withColumn(rng, sequence_range(F.col(spec.sequence), seq_type))
    within = Window.partitionBy(*spec.keys, rng).orderBy(spec.sequence)
    local = (v.withColumn("_next", F.lead(spec.sequence).over(within))
             .withColumn("_first", F.min(spec.sequence).over(Window.partitionBy(*spec.keys, rng))))
    # Same clustering as the window, so neither branch shuffles the versions again.
    firsts = local.select(*spec.keys, rng, "_first").distinct()
    following = Window.partitionBy(*spec.keys).orderBy(rng)
    bridges = firsts.select(*spec.keys, rng,
                            F.lead("_first").over(following).alias("_next_range_first"))
    return (local.join(bridges, [*spec.keys, rng])
            .withColumn(spec.start_col, F.col(spec.sequence))
            .withColumn(spec.end_col, F.coalesce(F.col("_next"), F.col("_next_range_first")))
            .select(*spec.output_columns))


def apply_changes(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Type 1 or type 2 table from change rows, as the spec says."""
    return latest_per_key(changes, spec) if spec.scd_type == 1 else history(changes, spec)


def merge_changes(stored: DataFrame | None, changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Stored target rows plus new change rows, re-derived as one table.

    Stored type 2 rows are versions already; their validity columns are recomputed,
    which is what lets a late change split the period it falls in.
    """
    rows = changes.select(*spec.columns)
    if stored is not None:
        rows = stored.select(*spec.columns).unionByName(rows)
    return apply_changes(rows, spec)


def current(history_df: DataFrame, spec: ChangeSpec | None = None) -> DataFrame:
    """The current version of each key (NULL end)."""
    end_col = spec.end_col if spec else "end_date"
    return history_df.where(F.col(end_col).isNull())


def applicable(spec: ChangeSpec) -> dict[str, str]:
    """Rules that change rows must keep to be applied: the table's own, a known key and change value."""
    known = " AND ".join(f"{key} IS NOT NULL" for key in spec.keys)
    return spec.rules | {"known key": known, "known change value": f"{spec.sequence} IS NOT NULL"}


def broken_periods(history_df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Keys whose stored periods break a rule: the keys, ``rule_name`` and ``versions``, their row count.

    * one current version: exactly one period is open;
    * no overlap: no moment lies in two periods;
    * no gap: every moment from a key's first to its last start lies in a period.

    A period that does not end after it starts holds no moment. One pass in order of start
    compares each period with how far those before it reach.
    """
    start, end = F.col(spec.start_col), F.col(spec.end_col)
    filled = end.isNull() | (end > start)
    order = Window.partitionBy(*spec.keys).orderBy(spec.start_col)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max(F.when(filled, F.struct(end.isNull().alias("open"), end.alias("end")))).over(before)
    rows = history_df.select(*spec.keys, start.alias("_start"), end.alias("_end"), filled.alias("_filled"), reach.alias("_reach"))
    started = F.col("_reach").isNotNull()
    covered = F.col("_reach.open") | (F.col("_reach.end") > F.col("_start"))
    # Up to each start, cover is whole if those before reach it; at the start, the period itself may hold the moment.
    touching = covered | (F.col("_reach.end") == F.col("_start"))
    first = F.min("_start")
    found = rows.groupBy(*spec.keys).agg(
        F.count("*").alias("versions"), F.count_if(F.col("_end").isNull()).alias("_open"),
        F.coalesce(F.bool_or(F.col("_filled") & started & covered), F.lit(False)).alias("_overlap"),
        (F.coalesce(F.bool_or(F.col("_filled") & started & ~touching), F.lit(False))
         | F.coalesce(F.min(F.when(F.col("_filled"), F.col("_start"))) > first, F.lit(True))
         | ~F.coalesce(F.bool_or(F.col("_filled") & F.col("_end").isNull())
                       | (F.max(F.when(F.col("_filled"), F.col("_end"))) > F.max("_start")), F.lit(False))).alias("_gap"))
    names = F.array_compact(F.array(
        F.when(F.col("_open") != 1, "one current version"), F.when(F.col("_overlap"), "no overlap"), F.when(F.col("_gap"), "no gap")))
    return found.select(*spec.keys, F.explode(names).alias("rule_name"), "versions")
