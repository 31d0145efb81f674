"""Type 2 passenger history: observations, the merge of batches into stored history, and the
point-in-time link of each ticket to the version valid when it was loaded.

Merge rule for one observation (t, attrs) of a passenger, applied in load order (batch, then
ascending t): if a version starts exactly at t its attributes are overwritten (key kept);
otherwise, if the version covering t has equal attributes nothing happens; otherwise a new
version starts at t (closing the covering one there, or ending at the next stored start when t
lies before all of them).  Versions are never removed or joined, so the result depends on the
order batches arrive in, and a late observation can split a stored version.

Passengers are independent, so observations are partitioned by passenger, sorted in load order by
Spark and folded with ``mapInPandas``.  A passenger with very many observations (a group-booking
placeholder, say) is cut into time ranges that are folded in parallel.  A range needs one thing
from those before it: the version in force at its start, which may change from batch to batch.
Each range reports its last version whenever a batch changed it.  For every batch that a range
observes, its border version is looked up in the nearest earlier range that holds versions by then,
however many empty ranges lie between.  Ranges whose border versions differ from those they were
folded with are folded again until none does.  Range n is right after n rounds at the latest; two
or three rounds are usual, whatever the number of ranges.

Only passengers present in the loaded batches are touched; every other stored version passes
through unchanged.  Timestamps travel as whole epoch seconds computed from their fields, so no
session time zone is involved.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidystar.functions.keys import OPEN_END, epoch_seconds, from_epoch_seconds, ts_literal
from tidystar.operators.surrogate import max_key, number_rows
from tidystar.schemas import UNKNOWN
from tidystar.session import materialize, ship_package

ATTRIBUTES = ("gender", "age", "nationality")

#: Observations and stored versions of one passenger that one task folds.  Ranges end at
#: midnight, so a day with more stays whole; a passenger has at most one observation a second
#: and batch.
RANGE_ROWS = 50_000
_DAY = 86_400

STORED, OBSERVED, BORDER = 0, 1, 2
_FOLD_COLUMNS = ("kind", "passenger_id", "part", "split", "batch", "t", "start", *ATTRIBUTES)
# kind: 'v' a version, 'l' the version that covers an observation, 'b' a border version.
# batch: 'v' the one that added it, null if stored before; 'l', 'b' the one just applied.
# t: 'v' and 'b' start, 'l' time of the observation.
# start: 'l', 'b' start of the version meant.  next_t: 'v' start of the next version in range.
FOLD_SCHEMA = ("kind string, passenger_id string, part int, batch string, t long, start long, "
               "next_t long, gender string, age int, nationality string")


def observations(rows: DataFrame) -> DataFrame:
    """One attribute observation per (batch, passenger, effective time): the row with the
    greatest record id wins.  Tickets without a passenger id ('UNKNOWN') are skipped."""
    return (rows.filter(F.col("passenger_id") != UNKNOWN)
            .groupBy("batch", "passenger_id", F.col("effective_time").alias("t"))
            .agg(F.max_by(F.struct(*ATTRIBUTES), "record_id").alias("a"))
            .select("batch", "passenger_id", "t", *[F.col(f"a.{c}").alias(c)
                                                    for c in ATTRIBUTES]))


class _RangeFold:
    """Merge state of one time range of one passenger."""

    def __init__(self, passenger_id: str, part: int, split: bool):
        self.key = (passenger_id, part)
        self.split = split
        self.starts: list[int] = []
        self.values: dict[int, tuple] = {}
        self.added_by: dict[int, str | None] = {}
        self.border: tuple | None = None          # (start, attributes) from earlier ranges
        self.reported: tuple | None = None
        self.last: str | None = None              # batch of the row applied last

    def apply(self, kind: int, batch: str | None, t: int, start: int, attrs: tuple
              ) -> Iterator[tuple]:
        """Apply one row in load order; yield border and link rows."""
        if self.split and batch != self.last:
            yield from self.report()
        self.last = batch
        if kind == STORED:
            self._add(t, attrs, None)
        elif kind == BORDER:
            self.border = (start, attrs)
        else:
            yield ("l", *self.key, batch, t, self._observe(batch, t, attrs), None, None, None, None)

    def _add(self, t: int, attrs: tuple, batch: str | None) -> None:
        self.starts.insert(bisect_right(self.starts, t), t)
        self.values[t] = attrs
        self.added_by[t] = batch

    def _observe(self, batch: str | None, t: int, attrs: tuple) -> int:
        """Apply one observation; return the start of the version covering ``t`` after it."""
        before = bisect_right(self.starts, t)
        start = self.starts[before - 1] if before else None
        if start == t:                            # a version starts here: overwrite it
            self.values[t] = attrs
            return t
        cover = (start, self.values[start]) if before else self.border
        if cover and cover[1] == attrs:           # covered with equal attributes: no change
            return cover[0]
        self._add(t, attrs, batch)
        return t

    def report(self) -> Iterator[tuple]:
        """The last version that starts in the range, if the last batch changed it."""
        if not self.starts:
            return
        now = (self.starts[-1], self.values[self.starts[-1]])
        if now != self.reported:
            self.reported = now
            yield ("b", *self.key, self.last, now[0], now[0], None, *now[1])

    def finish(self) -> Iterator[tuple]:
        if self.split:
            yield from self.report()
        for start, following in zip(self.starts, [*self.starts[1:], None]):
            yield ("v", *self.key, self.added_by[start], start, None, following,
                   *self.values[start])


def _fold_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Fold rows sorted by passenger, range, batch and time."""
    fold: _RangeFold | None = None
    for kind, passenger_id, part, split, batch, t, start, gender, age, nationality in rows:
        if fold is None or fold.key != (passenger_id, part):
            if fold:
                yield from fold.finish()
            fold = _RangeFold(passenger_id, part, split)
        attrs = (gender, None if pd.isna(age) else int(age), nationality)
        yield from fold.apply(kind, batch, t, start, attrs)
    if fold:
        yield from fold.finish()


def fold_partition(frames: Iterator[pd.DataFrame], frame_rows: int = 10_000
                   ) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body around :func:`_fold_rows`."""
    def rows():
        for frame in frames:
            yield from frame[list(_FOLD_COLUMNS)].itertuples(index=False, name=None)

    names = ["kind", "passenger_id", "part", "batch", "t", "start", "next_t", *ATTRIBUTES]
    kinds = {"t": "Int64", "start": "Int64", "next_t": "Int64", "age": "Int32"}
    ready: list[tuple] = []
    for row in _fold_rows(rows()):
        ready.append(row)
        if len(ready) == frame_rows:
            yield pd.DataFrame(ready, columns=names).astype(kinds)
            ready = []
    if ready:
        yield pd.DataFrame(ready, columns=names).astype(kinds)


def _fold(rows: DataFrame, name: str) -> DataFrame:
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(rows.select(*_FOLD_COLUMNS).repartition(parts, "passenger_id", "part")
                       .sortWithinPartitions("passenger_id", "part", "batch", "t")
                       .mapInPandas(fold_partition, FOLD_SCHEMA), name)


def _time_ranges(rows: DataFrame, range_rows: int) -> DataFrame:
    """(passenger_id, day, part): the range of every day of the passengers in ``rows``."""
    days = rows.groupBy("passenger_id", "day").agg(F.count("*").alias("n"))
    in_order = Window.partitionBy("passenger_id").orderBy("day")
    before = F.coalesce(F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    return (days.withColumn("share", F.floor(before / range_rows))
            .select("passenger_id", "day", (F.dense_rank().over(
                Window.partitionBy("passenger_id").orderBy("share")) - 1).alias("part")))


def _border_rows(reports: DataFrame, observed: DataFrame) -> DataFrame:
    """Fold rows with the version in force at the start of a range, for the batches it observes.

    ``reports`` holds the last version of each range by batch, ``observed`` the batches of each
    range.  A border version that an earlier batch already gave is left out.
    """
    version = F.struct("start", *ATTRIBUTES)
    # One entry for each range of a passenger: the range and the batch that brought its first version.
    begun = (reports.groupBy("passenger_id", "part")
             .agg(F.min(F.coalesce("batch", F.lit(""))).alias("since"))
             .groupBy("passenger_id").agg(F.collect_list(F.struct("part", "since")).alias("begun")))
    nearest = F.array_max(F.transform(
        F.filter("begun", lambda r: (r.part < F.col("part")) & (r.since <= F.col("batch"))),
        lambda r: r.part))
    wanted = (observed.join(begun, "passenger_id")
              .select("passenger_id", nearest.alias("source"), "batch", "part")
              .filter("source is not null"))
    known = reports.select("passenger_id", F.col("part").alias("source"), "batch",
                           version.alias("version"))
    # The report of a batch comes before the ranges that ask for it.
    in_order = Window.partitionBy("passenger_id", "source").orderBy("batch", F.col("part").isNotNull())
    found = (known.unionByName(wanted, allowMissingColumns=True)
             .withColumn("version", F.last("version", ignorenulls=True).over(in_order))
             .filter("part is not null"))
    before = F.lag("version").over(Window.partitionBy("passenger_id", "part").orderBy("batch"))
    return (found.withColumn("before", before).filter(~F.col("version").eqNullSafe(F.col("before")))
            .select(F.lit(BORDER).alias("kind"), "passenger_id", "part", F.lit(True).alias("split"),
                    "batch", F.col("version.start").alias("t"), "version.*")
            .select(*_FOLD_COLUMNS))


def _changed_ranges(now: DataFrame, seen: DataFrame, key: list[str]) -> DataFrame:
    """Keys whose border versions differ, those included that no longer have one."""
    return (now.join(seen, now.columns, "left_anti").select(*key)
            .unionByName(seen.join(now, key, "left_anti").select(*key)))


def _fold_ranges(rows: DataFrame, range_rows: int) -> DataFrame:
    """Fold passengers range by range until every range has seen the right border versions."""
    key = ["passenger_id", "part"]
    rows = rows.withColumn("day", F.floor(F.col("t") / _DAY))
    rows = materialize(rows.drop("part", "split").join(_time_ranges(rows, range_rows),
                                                       ["passenger_id", "day"])
                       .withColumn("split", F.lit(True)).select(*_FOLD_COLUMNS), "range-rows")
    observed = materialize(rows.filter(F.col("kind") == OBSERVED).select(*key, "batch").distinct(),
                           "range-batches")
    folded, seen = _fold(rows, "passenger-ranges"), None
    while True:
        borders = materialize(_border_rows(folded.filter("kind = 'b'"), observed), "range-borders")
        digests = materialize(borders.groupBy(*key).agg(
            F.count("*").alias("n"), F.bit_xor(F.xxhash64(*_FOLD_COLUMNS)).alias("digest")),
            "border-digests")
        changed = digests if seen is None else _changed_ranges(digests, seen, key)
        if changed.isEmpty():
            break
        again = rows.unionByName(borders).join(changed.select(*key), key, "left_semi")
        folded = materialize(folded.join(changed.select(*key), key, "left_anti")
                             .unionByName(_fold(again, "ranges-again")), "passenger-ranges")
        seen = digests
    # The last version of a range ends where the next range with a version begins.
    later = Window.partitionBy("passenger_id").orderBy(F.desc("part")).rowsBetween(
        Window.unboundedPreceding, -1)
    following = (folded.filter("kind = 'v'").groupBy(*key).agg(F.min("t").alias("first"))
                 .select(*key, F.min("first").over(later).alias("following")))
    return (folded.join(following, key, "left")
            .withColumn("next_t", F.coalesce("next_t", "following")).drop("following"))


def merge_history(stored: DataFrame, obs: DataFrame, range_rows: int = RANGE_ROWS
                  ) -> tuple[DataFrame, DataFrame]:
    """Fold observations into stored passenger history.

    Returns ``(dim_passenger, links)``: the whole new dimension (new versions keyed after the
    stored maximum, in order of the batch that added them, passenger id and start) and one
    link row per observation ``(batch, passenger_id, t_s, passenger_key)`` naming the version
    covering it right after its batch was applied.
    """
    touched = obs.select("passenger_id").distinct()
    known = stored.filter(F.col("passenger_key") != 0)
    affected = known.join(touched, "passenger_id", "left_semi")
    no_batch = F.lit(None).cast("string").alias("batch")
    rows = (affected.select(F.lit(STORED).alias("kind"), "passenger_id", no_batch,
                            epoch_seconds("valid_from").alias("t"), *ATTRIBUTES)
            .unionByName(obs.select(F.lit(OBSERVED).alias("kind"), "passenger_id", "batch",
                                    epoch_seconds("t").alias("t"), *ATTRIBUTES))
            .withColumns({"part": F.lit(0), "split": F.lit(False),
                          "start": F.lit(0).cast("long")}))
    ship_package(obs.sparkSession)
    rows = materialize(rows, "passenger-rows")
    large = materialize(rows.groupBy("passenger_id").count().filter(F.col("count") > range_rows)
                        .select("passenger_id"), "large-passengers")
    if large.isEmpty():
        folded = _fold(rows, "passenger-fold")
    else:
        folded = _fold(rows.join(large, "passenger_id", "left_anti"), "passenger-fold").unionByName(
            _fold_ranges(rows.join(large, "passenger_id", "left_semi"), range_rows))

    versions = (folded.filter(F.col("kind") == "v").select(
        "passenger_id", F.col("batch").alias("_added_by"), F.col("t").alias("_from_s"),
        from_epoch_seconds("t").alias("valid_from"),
        F.coalesce(from_epoch_seconds("next_t"), ts_literal(OPEN_END)).alias("valid_to"),
        F.col("next_t").isNull().alias("is_current"),
        "gender", F.col("age").cast("smallint").alias("age"), "nationality"))
    stored_keys = affected.select("passenger_id", epoch_seconds("valid_from").alias("_from_s"),
                                  "passenger_key")
    matched = versions.join(stored_keys, ["passenger_id", "_from_s"], "left")
    kept = matched.filter(F.col("passenger_key").isNotNull())
    new = number_rows(matched.filter(F.col("passenger_key").isNull()).drop("passenger_key"),
                      ["_added_by", "passenger_id", "_from_s"], "passenger_key",
                      max_key(stored, "passenger_key"))
    columns = stored.columns
    touched_versions = kept.select(*columns, "_from_s").unionByName(
        new.select(*columns, "_from_s"))
    dim = (stored.join(touched, "passenger_id", "left_anti").select(*columns)
           .unionByName(touched_versions.select(*columns)))

    links = (folded.filter(F.col("kind") == "l")
             .select("batch", "passenger_id", F.col("t").alias("t_s"),
                     F.col("start").alias("_from_s"))
             .join(touched_versions.select("passenger_id", "_from_s", "passenger_key"),
                   ["passenger_id", "_from_s"], "left")
             .select("batch", "passenger_id", "t_s", "passenger_key"))
    return dim, links
