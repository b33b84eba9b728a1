"""Approximate summaries stay within their stated error of exact answers."""

from pyspark.sql import functions as F

from cumulus.plans import approx, web


def test_visitor_estimates_within_five_percent(spark, odd):
    est = approx.approx_host_daily_visitors(spark, odd)
    exact = web.host_daily_visitors(spark, odd)
    j = est.join(exact, ["host", "day"], "full")
    assert j.where(F.col("visitors").isNull() | F.col("visitors_estimate").isNull()).count() == 0
    assert j.where(F.abs(F.col("visitors_estimate") - F.col("visitors"))
                   > 0.05 * F.col("visitors")).count() == 0


def test_monthly_estimates_and_their_merge(spark, odd):
    est = approx.approx_monthly_active_users(spark, odd)
    ev = web.events_with_day(spark, odd).where("user_id IS NOT NULL AND day IS NOT NULL")
    exact = ev.groupBy("host", F.trunc("day", "month").alias("month_start")).agg(
        F.count_distinct("user_id").alias("n"))
    j = est.join(exact, ["host", "month_start"])
    assert j.count() == exact.count()
    assert j.where(F.abs(F.col("users_estimate") - F.col("n")) > 0.05 * F.col("n")).count() == 0
    merged = approx.host_month_user_sketches(spark, odd).groupBy("host").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("e"))
    both = ev.groupBy("host").agg(F.count_distinct("user_id").alias("n"))
    m = merged.join(both, "host")
    assert m.where(F.abs(F.col("e") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_quantiles_within_rank_error(spark, odd):
    q = {(r.host, r.day): r for r in approx.approx_user_daily_hits_quantiles(spark, odd).collect()}
    ev = web.events_with_day(spark, odd).where("user_id IS NOT NULL AND day IS NOT NULL")
    counts = {}
    for r in ev.groupBy("host", "day", "user_id").count().collect():
        counts.setdefault((r.host, r.day), []).append(r["count"])
    assert set(q) == set(counts)
    for key, values in counts.items():
        n = len(values)
        assert q[key].users == n
        for qq, v in ((0.5, q[key].p50), (0.95, q[key].p95)):
            assert sum(x <= v for x in values) >= (qq - 0.01) * n
            assert sum(x < v for x in values) <= (qq + 0.01) * n


def test_heavy_hitters_complete_and_accurate(spark, odd):
    got = {(r.day, r.host): r.est_hits for r in approx.approx_top_hosts_per_day(spark, odd).collect()}
    ev = web.events_with_day(spark, odd).where("day IS NOT NULL")
    per = ev.groupBy("day", "host").count().collect()
    totals = {}
    for r in per:
        totals[r.day] = totals.get(r.day, 0) + r["count"]
    for r in per:
        share = r["count"] / totals[r.day]
        if share >= 0.05:
            assert abs(got[(r.day, r.host)] - r["count"]) <= 0.01 * totals[r.day]
        if share < 0.04:
            assert (r.day, r.host) not in got
