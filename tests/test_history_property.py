"""The one-pass log equals a brute-force day-by-day replay on random histories."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daybook.operators.history import backfill_history, snapshot_days
from daybook.spec import ColumnSpec, EntitySpec

SPEC = EntitySpec("item", (ColumnSpec("id", "id", primary_key=True), ColumnSpec("a", "a"),
                           ColumnSpec("b", "b", "float", "bigint")))
KEYS = ["k1", "k2", "k3", "k4"]
values = st.tuples(st.sampled_from(["x", "y", None]), st.sampled_from([1, 2, None]))
day_snapshot = st.dictionaries(st.sampled_from(KEYS), values, max_size=len(KEYS))
histories = st.lists(day_snapshot, min_size=1, max_size=5)


def brute_force(days):
    """Replay the days in order against a dict state, emitting the log rules literally."""
    state, log = {}, set()
    for d, snap in days:
        for k, v in snap.items():
            if k not in state:
                state[k] = (v, d)
                log.add((k, v, d, None, d))
            elif state[k][0] != v:
                state[k] = (v, state[k][1])
                log.add((k, v, state[k][1], None, d))
        for k in [k for k in state if k not in snap]:
            v, first = state.pop(k)
            log.add((k, v, first, d, d))
    return log


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(histories)
def test_one_pass_equals_replay(spark, history):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=2 * i), snap) for i, snap in enumerate(history)]
    rows = [(k, a, b, d) for d, snap in days for k, (a, b) in snap.items()]
    snapshot = spark.createDataFrame(rows, "id string, a string, b bigint, ds date")
    numbered = snapshot_days(spark.createDataFrame([(d,) for d, _ in days], "ds date"))
    got = set()
    for r in backfill_history(snapshot, numbered, SPEC).collect():
        got.add((r["id"], (r["a"], r["b"]), dt.date.fromisoformat(r["ds_first"]),
                 None if r["ds_deleted"] is None else dt.date.fromisoformat(r["ds_deleted"]),
                 dt.date.fromisoformat(r["ds"])))
    assert got == brute_force(days)
