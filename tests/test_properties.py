"""Property tests on random inputs: the parallel formulations equal the plain ones."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.operators.scans import previous_rows, running_aggregate
from eventlens.operators.windows import sliding_count_runs, sliding_counts

EVENTS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=0, max_value=40), st.integers(-5, 5)),
    min_size=1,
    max_size=40,
)
SETTINGS = settings(max_examples=16, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, events):
    rows = [(k, t, i, v) for i, (k, t, v) in enumerate(events)]
    return spark.createDataFrame(rows, "k STRING, t BIGINT, seq BIGINT, v BIGINT")


@SETTINGS
@given(events=EVENTS, bucket=st.integers(min_value=1, max_value=7), hot_rows=st.sampled_from([None, 0, 5, 200_000]))
def test_bucketed_scans_equal_plain_windows(spark, events, bucket, hot_rows):
    df = _frame(spark, events)
    b = F.col("t") - F.pmod("t", F.lit(bucket))
    w = Window.partitionBy("k").orderBy("t", "seq")
    plain = df.select(
        "seq",
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("s"),
        F.min("v").over(Window.partitionBy("k").orderBy(F.col("t").desc(), F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
        F.lag("v", 1).over(w).alias("p1"),
        F.lag("v", 2).over(w).alias("p2"),
    )
    got = running_aggregate(df, ["k"], ["t", "seq"], "v", "s", how="sum", bucket=b, inclusive=False, hot_rows=hot_rows)
    got = running_aggregate(
        got, ["k"], ["t", "seq"], "v", "m", how="min", bucket=b, reverse=True, inclusive=False, hot_rows=hot_rows
    )
    got = previous_rows(got, ["k"], ["t", "seq"], ["v"], "prev", k=2, bucket=b, hot_rows=hot_rows)
    got = previous_rows(got, ["k"], ["t", "seq"], ["v"], "prev1", k=1, bucket=b, hot_rows=hot_rows)
    got = got.select(
        "seq",
        "s",
        "m",
        F.try_element_at("prev", F.lit(-1))["v"].alias("p1"),
        F.when(F.size("prev") == 2, F.col("prev")[0]["v"]).alias("p2"),
        F.try_element_at("prev1", F.lit(-1))["v"].alias("q1"),
    )
    expected = {r.seq: (r.s or 0, r.m, r.p1, r.p2, r.p1) for r in plain.collect()}
    actual = {r.seq: (r.s, r.m, r.p1, r.p2, r.q1) for r in got.collect()}
    assert actual == expected


@SETTINGS
@given(events=EVENTS, slide=st.sampled_from([1, 2, 5]), panes=st.integers(min_value=1, max_value=6))
def test_pane_sliding_counts_equal_brute_force(spark, events, slide, panes):
    size = slide * panes
    df = _frame(spark, events)
    got = Counter(
        (r.k, r.e, r["count"])
        for r in sliding_counts(df, ["k"], "t", size, slide).select("k", F.unix_seconds("window_end").alias("e"), "count").collect()
    )
    brute = Counter()
    for k, t, _ in events:
        first = t - t % slide + slide
        for e in range(first, first + size, slide):
            brute[(k, e)] += 1
    assert got == Counter({(k, e, n) for (k, e), n in brute.items()})
    runs = sliding_count_runs(df, ["k"], "t", size, slide).collect()
    assert sum(r["count"] * ((r.last_end - r.first_end) // slide + 1) for r in runs) == len(events) * panes


@SETTINGS
@given(
    events=st.lists(st.tuples(st.sampled_from(list("abcdefg")), st.integers(0, 60)), min_size=1, max_size=50),
    n=st.integers(1, 4),
    block_ends=st.sampled_from([1, 2, 5, 128]),
)
def test_pruned_ranking_equals_full_ranking(spark, events, n, block_ends):
    from eventlens.operators.ranking import top_n_from_runs, top_n_per_window

    df = spark.createDataFrame(events, "k STRING, t BIGINT")
    runs = sliding_count_runs(df, ["k"], "t", 15, 5)
    pruned = top_n_from_runs(runs, "k", n, 5, block_ends=block_ends)
    full = top_n_per_window(
        sliding_counts(df, ["k"], "t", 15, 5).select(F.unix_seconds("window_end").alias("_end"), "k", "count"),
        "k", n, window_col="_end")
    assert Counter(map(tuple, pruned.collect())) == Counter(map(tuple, full.collect()))
