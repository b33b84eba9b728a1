"""Hard negatives against scoring every pair in plain Python."""

import math
import random

from pyspark.sql import functions as F

from cumulus.llm.hard_negatives import hard_negatives


def expected(rows, step):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    out = set()
    for a in (i for i in whole if i % step == 0):
        ranked = sorted((-score(a, b), b) for b in whole if b != a)
        for p, positive in [x for x in ranked if whole[x[1]][0] == whole[a][0]][:5]:
            ok = [x for x in ranked if whole[x[1]][0] != whole[a][0] and -50 * p <= -100 * x[0] <= -95 * p]
            out |= {(a, positive, k, b, -p, -n) for k, (n, b) in enumerate(ok[:3], 1)}
    return out


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_equals_all_pairs(spark):
    r = random.Random(3)
    centre = [[r.gauss(0, 0.2) for _ in range(12)] for _ in range(4)]
    rows = [(i, [c + r.gauss(0, 0.1) for c in centre[i % 4]], (i // 2) % 4) for i in range(300)]
    # Ties, equal vectors, one large vector and rows that take no part.
    rows += [(300 + i, rows[5][1], i % 3) for i in range(40)]
    rows += [(400, [500.0] * 12, 1), (405, [-0.1] * 12, 2), (410, [0.0] * 12, 1), (415, [], 1), (420, [0.3, 0.2], 2)]
    rows += [(425, None, 1), (430, [None] * 12, 1), (435, [math.nan] * 12, 1), (440, [math.inf] * 12, 1), (445, rows[0][1], None)]
    df = vectors(spark, rows).repartition(3)
    got = [tuple(x) for x in hard_negatives(df.unionByName(df.limit(50)), F.col("vec_id") % 5 == 0).collect()]
    want = expected(rows, 5)
    assert len(want) > 300 and len(got) == len(want) and set(got) == want


def test_large_numbers_and_empty_tables(spark):
    rows = [(0, [3e6, 1.0], 1), (1, [3e6, 2.0], 1), (2, [2e6, 5.0], 2), (3, [1e300, 0.0], 2)]
    got = [tuple(x) for x in hard_negatives(vectors(spark, rows), F.col("vec_id") == 0).collect()]
    assert got == list(expected(rows[:3], 5))
    assert hard_negatives(vectors(spark, []), F.col("vec_id") == 0).count() == 0
