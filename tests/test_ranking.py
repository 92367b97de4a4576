"""Running sums split into ordered buckets equal a plain per-group cumulative sum."""

from paysift.functions.ranking import running_sums


def test_running_sums_split_matches_brute_force(spark):
    # Small made-up groups of distinct values, one group far larger than the others.
    rows = [("a", float(v), v % 7) for v in range(1, 301)] + [("b", float(v), 1) for v in (5, 2, 9)]
    df = spark.createDataFrame(rows, "g string, x double, w long")
    for descending in (False, True):
        got = {(r.g, r.x): r.cum_w for r in
               running_sums(df, ["g"], "x", ["w"], descending=descending, rows_per_bucket=16).collect()}
        expected = {}
        for g in ("a", "b"):
            total = 0
            for _, x, w in sorted((r for r in rows if r[0] == g), key=lambda r: r[1], reverse=descending):
                total += w
                expected[(g, x)] = total
        assert got == expected
