"""Property tests on generated rows (made up for the test)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kasztel.operators.dedup import dedup_on_point

coords = st.sampled_from([None, 19.0, 19.5, 20.0])
rows = st.lists(st.tuples(st.text("abc", min_size=1, max_size=3), coords, coords), min_size=1, max_size=25)


def _brute(records):
    best = {}
    for url, x, y in records:
        key = (x, y)
        best.setdefault(key, []).append(url)
    return {(min(urls), x, y, len(urls)) for (x, y), urls in best.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=rows)
def test_dedup_is_exact_idempotent_and_partition_free(spark, records):
    df = spark.createDataFrame(records, "url string, lon double, lat double")
    once = dedup_on_point(df, count_col="n")
    got = {(r.url, r.lon, r.lat, r.n) for r in once.collect()}
    assert got == _brute(records)
    twice = {(r.url, r.lon, r.lat) for r in dedup_on_point(once.drop("n")).collect()}
    assert twice == {(u, x, y) for u, x, y, _ in got}
    spread = {(r.url, r.lon, r.lat, r.n) for r in dedup_on_point(df.repartition(5), count_col="n").collect()}
    assert spread == got
