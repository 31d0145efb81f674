"""The set-based warehouse load against a brute-force loader that applies extract files one at
a time, row by row, with the original rules (plain Python over collected rows; small data)."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidystar import jobs
from tidystar.functions.keys import OPEN_END

ATTRS = ("gender", "age", "nationality")


def brute_force(rows):
    """rows: load-ready rows of passing files.  Returns (facts, versions, airline names)."""
    by_file = defaultdict(list)
    for r in rows:
        by_file[r["batch"]].append(r)
    facts, airline = {}, {}
    history = defaultdict(dict)          # passenger -> {start: attrs}
    for name in sorted(by_file):
        batch = sorted(by_file[name], key=lambda r: r["record_id"])
        for r in batch:                  # Type 1: the last row (by record id) wins
            if r["airline_code"] != "UNKNOWN":
                airline[r["airline_code"]] = r["airline_name"]
        obs = {}
        for r in batch:                  # one observation per (passenger, time), last wins
            if r["passenger_id"] != "UNKNOWN":
                obs[(r["passenger_id"], r["effective_time"])] = tuple(r[a] for a in ATTRS)
        for (pid, t), attrs in sorted(obs.items(), key=lambda kv: kv[0][1]):
            versions = history[pid]
            starts = sorted(versions)
            covering = [s for s in starts if s <= t]
            if covering and covering[-1] == t:
                versions[t] = attrs
            elif covering and versions[covering[-1]] == attrs:
                pass
            else:
                versions[t] = attrs
        for r in batch:                  # facts: upsert and link the covering version
            pid = r["passenger_id"]
            if pid == "UNKNOWN":
                linked = None
            else:
                linked = max(s for s in history[pid] if s <= r["effective_time"])
            facts[r["record_id"]] = (r["occurrence_id"], pid, linked, r["batch"])
    return facts, history, airline


@pytest.mark.parametrize("sf", ["sf0.001"])
def test_warehouse_matches_brute_force(spark, sf):
    folder = data_dir(sf)
    rows = [r.asDict() for r in jobs.loaded_rows(spark, folder).collect()]
    facts, history, airline = brute_force(rows)
    t = jobs.warehouse_tables(spark, folder)

    dim = t["dim_passenger"].filter(F.col("passenger_key") != 0).collect()
    got_versions = defaultdict(dict)
    for v in dim:
        got_versions[v.passenger_id][v.valid_from] = (v.gender, v.age, v.nationality)
    assert dict(got_versions) == dict(history)
    for v in dim:                        # intervals follow the starts; the last is current
        starts = sorted(history[v.passenger_id])
        i = starts.index(v.valid_from)
        end = starts[i + 1] if i + 1 < len(starts) else OPEN_END
        assert v.valid_to == end and v.is_current == (i + 1 == len(starts))

    keys = {v.passenger_key: (v.passenger_id, v.valid_from) for v in dim}
    got_facts = {}
    for f in t["fact_ticket"].collect():
        pid, start = keys.get(f.passenger_key, ("UNKNOWN", None))
        got_facts[f.record_id] = (f.occurrence_id, pid, start)
    assert got_facts == {k: v[:3] for k, v in facts.items()}

    names = {r.airline_code: r.airline_name for r in t["dim_airline"].collect()
             if r.airline_key != 0}
    assert names == airline
