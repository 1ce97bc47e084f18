"""The bucketed interval-cover lookup equals a brute-force check."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from botsieve.operators.cover import label_covered

keys = st.sampled_from(["a", "b", "c"])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(keys, st.integers(0, 400)), min_size=1, max_size=40),
    intervals=st.lists(st.tuples(keys, st.integers(0, 400), st.integers(0, 120)), max_size=12),
    width=st.integers(1, 60),
)
def test_cover_matches_brute_force(spark, rows, intervals, width):
    ivs = [(k, s, s + width + extra) for k, s, extra in intervals]
    rdf = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(rows)], "rid INT, key STRING, t BIGINT")
    idf = spark.createDataFrame(ivs, "key STRING, s BIGINT, e BIGINT")
    want = {i: any(k == key and s <= t < e for key, s, e in ivs) for i, (k, t) in enumerate(rows)}
    for limit in (2_000_000, 0, None):
        labelled = label_covered(rdf, idf, ["key"], "t", "s", "e", width, "hit", broadcast_limit=limit)
        assert {r.rid: r.hit for r in labelled.collect()} == want
