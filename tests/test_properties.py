"""Laws that hold for any input: conservation, tiling, idempotence, partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortflow.operators import paths as P
from cohortflow.operators import transitions as T
from cohortflow.operators.dates import date_chunks

D = [dt.date(2024, m, 1) for m in (1, 2, 3, 4)]
STAGES = ["s0", "s1", "s2", "s3"]
STATE = st.sampled_from(["A", "B", "C", "A ", "b"])
ROW = st.tuples(st.integers(1, 12), st.sampled_from(D + [dt.date(2024, 1, 15)]), st.one_of(st.none(), STATE))
SETTINGS = dict(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@settings(**SETTINGS)
@given(st.lists(ROW, min_size=1, max_size=40))
def test_path_weights_and_flow(spark, rows):
    df = spark.createDataFrame(rows, "entity_id long, reporting_date date, segment string")
    paths = P.count_paths(P.cohort_wide(df, D), STAGES).collect()
    cohort = {e for e, d, s in rows if d == D[0] and s is not None}
    assert sum(r.weight for r in paths) == len(cohort)
    links = T.link_values(P.count_paths(P.cohort_wide(df, D), STAGES), STAGES, "weight").collect()
    totals = {}
    for r in links:
        totals[r.stage_idx] = totals.get(r.stage_idx, 0) + r.value
    assert all(v == len(cohort) for v in totals.values())
    again = P.count_paths(P.cohort_wide(df.repartition(5), D), STAGES).collect()
    assert sorted(map(str, again)) == sorted(map(str, paths))


@settings(**SETTINGS)
@given(st.lists(st.tuples(st.dates(dt.date(2023, 1, 1), dt.date(2025, 1, 1)),
                          st.integers(0, 40), st.integers(1, 9)), min_size=1, max_size=10))
def test_chunks_tile_their_range(spark, ranges):
    rows = [(i, a, a + dt.timedelta(days=span), k) for i, (a, span, k) in enumerate(ranges)]
    df = spark.createDataFrame(rows, "id int, a date, b date, k int")
    from pyspark.sql import functions as F
    got = date_chunks(df, "a", "b", F.col("k"), keep=["id"]).collect()
    for i, a, b, k in rows:
        mine = sorted((r.chunk_idx, r.chunk_start, r.chunk_end) for r in got if r.id == i)
        assert mine[0][1] == a and mine[-1][2] == b
        for (_, s1, e1), (_, s2, _) in zip(mine, mine[1:]):
            assert s2 == e1 + dt.timedelta(days=1)
        assert all((e - s).days < k for _, s, e in mine)
