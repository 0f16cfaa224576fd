"""Counter merges and positivity reports on small counter tables."""

import datetime as dt

from vigil.operators.metrics import (
    merge_daily_metrics, method_distribution, positivity_monthly, positivity_overall, upgrade_legacy_metrics,
)

SCHEMA = ("endpoint string, event_type string, method string, day date, calls bigint, positives bigint, "
          "updated_at timestamp")
T = dt.datetime(2026, 4, 1)


def counters(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_empty_report_has_one_row_of_nulls(spark):
    row = positivity_overall(counters(spark, [])).collect()[0]
    assert row.asDict() == {"total_calls": None, "total_positives": None, "positivity_pct": None,
                            "first_day": None, "last_day": None, "active_days": 0}


def test_overall_rounding_and_days(spark):
    rows = [("/e", "violencia", "n_a", dt.date(2026, 3, 9), 10000, 0, T),
            ("/e", "violencia", "notificacao_sinan", dt.date(2026, 3, 10), 10000, 201, T),
            ("/e", "violencia", "notificacao_sinan", dt.date(2026, 3, 8), 5, 5, T),
            ("/e", "outro", None, dt.date(2026, 3, 10), 5, 5, T)]
    row = positivity_overall(counters(spark, rows)).collect()[0]
    assert (row["total_calls"], row["total_positives"], str(row["positivity_pct"]), row["active_days"]) == (
        20000, 201, "1.01", 2)


def test_monthly_and_methods(spark):
    rows = [("/e", "violencia", None, dt.date(2026, 3, 20), 3, 1, T),
            ("/e", "violencia", "n_a", dt.date(2026, 4, 1), 6, 0, T),
            ("/e/", "violencia", "n_a", dt.date(2026, 4, 2), 1, 0, T)]
    months = [(r["month"], r["total_calls"], str(r["positivity_pct"])) for r in positivity_monthly(counters(spark, rows)).collect()]
    assert months == [("2026-03", 3, "33.33"), ("2026-04", 7, "0.00")]
    methods = [(r["method"], r["calls"], str(r["pct_of_calls"]), str(r["pct_of_positives"]))
               for r in method_distribution(counters(spark, rows)).collect()]
    assert methods == [("n_a", 7, "70.00", "0.00"), (None, 3, "30.00", "100.00")]


def test_legacy_upgrade_keeps_totals(spark):
    rows = [("/e", "violencia", None, dt.date(2026, 3, 1), 3, 1, T),
            ("/e", "violencia", "n_a", dt.date(2026, 3, 1), 2, 0, dt.datetime(2026, 5, 1)),
            ("/e/", "violencia", None, dt.date(2026, 3, 1), 1, 0, T)]
    out = upgrade_legacy_metrics(counters(spark, rows)).collect()
    assert sorted((r["endpoint"], r["calls"], r["updated_at"]) for r in out) == [
        ("/e", 5, dt.datetime(2026, 5, 1)), ("/e/", 1, T)]


def test_merge_one_by_one_equals_merge_of_sum(spark):
    base = counters(spark, [("/e", "violencia", "n_a", dt.date(2026, 3, 1), 3, 0, T)])
    delta_schema = "endpoint string, event_type string, method string, day date, calls bigint, positives bigint"
    d1 = spark.createDataFrame([("/e", "violencia", "n_a", dt.date(2026, 3, 1), 2, 0)], delta_schema)
    d2 = spark.createDataFrame([("/e", "violencia", "n_a", dt.date(2026, 3, 2), 4, 0),
                                ("/e", "violencia", "n_a", dt.date(2026, 3, 1), 1, 0)], delta_schema)
    later = dt.datetime(2026, 6, 1)
    stepwise = merge_daily_metrics(merge_daily_metrics(base, d1, later), d2, later)
    summed = merge_daily_metrics(base, d1.unionByName(d2), later)
    key = lambda df: sorted((r["day"], r["calls"], r["updated_at"]) for r in df.collect())
    assert key(stepwise) == key(summed) == [(dt.date(2026, 3, 1), 6, later), (dt.date(2026, 3, 2), 4, later)]
