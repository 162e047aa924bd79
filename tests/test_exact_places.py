"""Values at given places of a column, found by counting within ever narrower spans."""

import random

from pyspark.sql import functions as F

from chairtime.operators import stats


def test_values_at_equal_a_sort(spark):
    rng = random.Random(5)
    columns = {"spread": [rng.gauss(0, 1e6) for _ in range(3000)],
               "one_heavy": [7.0] * 2900 + [rng.random() for _ in range(50)] + [8 + rng.random() for _ in range(50)],
               "far_apart": [float(10 ** rng.randrange(-300, 300)) * rng.choice((-1, 1)) for _ in range(500)],
               "alone": [3.5], "with_nan": [1.0, float("nan"), 2.0, float("nan")]}
    long = spark.createDataFrame([(c, v) for c, values in columns.items() for v in values], "column_name string, v double")
    wanted = {c: {0, len(values) // 4, len(values) // 2, len(values) - 1} for c, values in columns.items()}
    for parts in (3, 50):
        found = stats.values_at(long.repartition(3), wanted, parts)
        for c, values in columns.items():
            ordered = sorted(values, key=lambda v: (v != v, v))
            assert all(repr(found[c, p]) == repr(ordered[p]) for p in wanted[c]), c


def test_summary_of_odd_columns(spark):
    rows = spark.createDataFrame([(1.0, None, 4), (2.0, None, None), (4.0, None, None)], "a double, b double, c int")
    got = {r.column_name: r for r in stats.column_summary(rows, ["a", "b", "c"]).collect()}
    assert (got["a"].p25, got["a"].p50, got["a"].p75) == (1.5, 2.0, 3.0)
    assert (got["b"]["count"], got["b"].nulls, got["b"].p50, got["b"]["mean"]) == (0, 3, None, None)
    assert (got["c"].p25, got["c"].p75, got["c"]["std"]) == (4.0, 4.0, None)
    assert stats.column_summary(rows.filter(F.lit(False)), ["a"]).count() == 0
