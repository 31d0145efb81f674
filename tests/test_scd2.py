"""Type 2 history: the merge rule case by case, and against a straightforward sequential model."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from tidystar.functions.keys import OPEN_END
from tidystar.operators import scd2
from tidystar.operators.dimensions import seed_tables
from tidystar.operators.scd2 import OBSERVED, fold_partition, merge_history

A = ("M", 30, "GT")
B = ("F", 31, "GT")
C = ("X", None, "MX")


def t(hour):
    return dt.datetime(2024, 1, 1, hour)


def obs_df(spark, observations):
    """observations: list of (batch, passenger, hour, attrs)."""
    rows = [(b, p, t(h), a[0], a[1], a[2]) for b, p, h, a in observations]
    return spark.createDataFrame(
        rows, "batch string, passenger_id string, t timestamp_ntz, gender string, "
              "age smallint, nationality string")


def history(dim):
    rows = dim.filter(F.col("passenger_key") != 0).orderBy("passenger_id", "valid_from").collect()
    return [(r.passenger_id, (r.gender, r.age, r.nationality), r.valid_from.hour,
             None if r.valid_to == OPEN_END else r.valid_to.hour, r.is_current, r.passenger_key)
            for r in rows]


def merge(spark, stored, observations):
    dim, links = merge_history(stored, obs_df(spark, observations))
    return dim.checkpoint(), links.checkpoint()


def test_first_load_collapses_repeats(spark):
    stored = seed_tables(spark)["dim_passenger"]
    dim, links = merge(spark, stored, [("f1", "P1", 1, A), ("f1", "P1", 2, A),
                                       ("f1", "P1", 3, B), ("f1", "P1", 4, A)])
    h = history(dim)
    assert [(x[1], x[2], x[3], x[4]) for x in h] == [(A, 1, 3, False), (B, 3, 4, False),
                                                      (A, 4, None, True)]
    keys = {x[2]: x[5] for x in h}
    linked = {r.t_s: r.passenger_key for r in links.collect()}
    assert sorted(linked.values()) == sorted([keys[1], keys[1], keys[3], keys[4]])


def test_change_correction_late_and_before_history(spark):
    stored = seed_tables(spark)["dim_passenger"]
    dim, _ = merge(spark, stored, [("f1", "P1", 5, A)])
    key_a = history(dim)[0][5]
    # Same attributes later: nothing changes.
    dim2, _ = merge(spark, dim, [("f2", "P1", 6, A)])
    assert history(dim2) == history(dim)
    # Correction at the version's own start: attributes overwritten, key kept.
    dim3, _ = merge(spark, dim, [("f2", "P1", 5, B)])
    assert [(x[1], x[2], x[3], x[5]) for x in history(dim3)] == [(B, 5, None, key_a)]
    # Change: the old version closes at the new start.
    dim4, _ = merge(spark, dim, [("f2", "P1", 9, B)])
    assert [(x[1], x[2], x[3], x[4]) for x in history(dim4)] == [(A, 5, 9, False),
                                                                  (B, 9, None, True)]
    # Late change inside the first version.
    dim5, _ = merge(spark, dim4, [("f3", "P1", 7, C)])
    assert [(x[1], x[2], x[3], x[4]) for x in history(dim5)] == [
        (A, 5, 7, False), (C, 7, 9, False), (B, 9, None, True)]
    # Late observation equal to the next version still starts its own version.
    dim6, _ = merge(spark, dim4, [("f3", "P1", 7, B)])
    assert [(x[1], x[2], x[3]) for x in history(dim6)] == [(A, 5, 7), (B, 7, 9), (B, 9, None)]
    # Before all history: a version ending at the first stored start.
    dim7, _ = merge(spark, dim, [("f2", "P1", 2, A)])
    assert [(x[1], x[2], x[3], x[4]) for x in history(dim7)] == [(A, 2, 5, False),
                                                                  (A, 5, None, True)]
    # Stored keys never change.
    assert {x[5] for x in history(dim7)} >= {key_a}


def test_untouched_passengers_pass_through(spark):
    stored = seed_tables(spark)["dim_passenger"]
    dim, _ = merge(spark, stored, [("f1", "P1", 1, A), ("f1", "P2", 1, B)])
    dim2, _ = merge(spark, dim, [("f2", "P2", 3, C)])
    before = [x for x in history(dim) if x[0] == "P1"]
    assert [x for x in history(dim2) if x[0] == "P1"] == before
    assert dim2.filter(F.col("passenger_key") == 0).count() == 1


def sequential_model(observations):
    """Versions after applying observations one by one in (batch, t) order."""
    versions = {}
    for _, tt, attrs in sorted(observations, key=lambda o: (o[0], o[1])):
        starts = sorted(versions)
        covering = [s for s in starts if s <= tt]
        if covering and covering[-1] == tt:
            versions[tt] = attrs
        elif covering and versions[covering[-1]] == attrs:
            continue
        else:
            versions[tt] = attrs
    return versions


def test_fold_matches_sequential_model():
    rng = random.Random(7)
    choices = [A, B, C]
    for _ in range(300):
        n = rng.randint(1, 12)
        obs = {}
        for _ in range(n):
            b = f"f{rng.randint(1, 4)}"
            obs[(b, rng.randint(0, 10))] = rng.choice(choices)
        listed = [(b, tt, a) for (b, tt), a in obs.items()]
        pdf = pd.DataFrame({
            "kind": OBSERVED, "passenger_id": "P", "part": 0, "split": False, "start": 0,
            "batch": [b for b, _, _ in listed], "t": [tt for _, tt, _ in listed],
            "gender": [a[0] for _, _, a in listed],
            "age": [a[1] for _, _, a in listed], "nationality": [a[2] for _, _, a in listed]})
        out = pd.concat(fold_partition([pdf.sort_values(["batch", "t"])]))
        versions = out[out["kind"] == "v"]
        got = {int(r.t): (r.gender, None if pd.isna(r.age) else int(r.age), r.nationality)
               for r in versions.itertuples()}
        assert got == sequential_model(listed)


def history_rows(dim):
    return sorted((r.passenger_id, r.valid_from, r.valid_to, r.is_current, r.gender, r.age or -1,
                   r.nationality, r.passenger_key) for r in dim.collect())


def test_ranges_of_a_large_passenger_equal_one_fold(spark):
    """A tenth of the rows belongs to one passenger; ranges of 15 rows give the same history."""
    rng = random.Random(11)

    def observed(batches, calm):
        rows = {}
        for b in batches:
            for _ in range(60):
                pid = "GRP" if rng.random() < 0.5 else f"P{rng.randint(1, 9)}"
                day = dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 40),
                                                             hours=rng.choice([0, 12]))
                rows[(b, pid, day)] = A if calm and rng.random() < 0.9 else rng.choice([A, B, C])
        return [(*key, *attrs) for key, attrs in rows.items()]

    columns = ("batch string, passenger_id string, t timestamp_ntz, gender string, age smallint, "
               "nationality string")
    for calm in (False, True):
        whole = ranged = seed_tables(spark)["dim_passenger"]
        for batches in (["f1", "f2", "f3"], ["f4", "f5"]):
            obs = spark.createDataFrame(observed(batches, calm), columns)
            whole, links = merge_history(whole, obs)
            ranged, ranged_links = merge_history(ranged, obs, range_rows=15)
            assert history_rows(ranged) == history_rows(whole)
            assert sorted(map(tuple, ranged_links.collect())) == sorted(map(tuple, links.collect()))


def test_rounds_do_not_grow_with_the_number_of_ranges(spark, monkeypatch):
    """Thirty ranges, one day after the other, settle as fast as a few do."""
    rounds = []
    fold = scd2._fold
    monkeypatch.setattr(scd2, "_fold", lambda rows, name: rounds.append(name) or fold(rows, name))
    rows = [(f"f{day:02d}", "GRP", dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=day),
             *(A, B, C)[(2 * day + hour) % 3]) for day in range(30) for hour in range(3)]
    obs = spark.createDataFrame(rows, "batch string, passenger_id string, t timestamp_ntz, "
                                      "gender string, age smallint, nationality string")
    dim, _ = merge_history(seed_tables(spark)["dim_passenger"], obs, range_rows=3)
    # Each day but the first begins with the attributes that the day before ended with.
    assert dim.filter("passenger_id = 'GRP'").count() == 61
    assert len(rounds) <= 3
