"""Properties of the operators on generated rows, against brute-force Python."""

from hypothesis import HealthCheck, given, settings, strategies as st

from skillscope.operators.dedup import desc_nulls_lowest, latest_per_key
from skillscope.operators.fill import forward_fill, forward_fill_global
from skillscope.operators.matching import substring_matches

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

maybe_int = st.one_of(st.none(), st.integers(0, 4))
version_rows = st.lists(st.tuples(st.integers(0, 5), maybe_int, maybe_int, st.integers(0, 3)), min_size=1, max_size=40)


@SETTINGS
@given(rows=version_rows, parts=st.integers(1, 5))
def test_latest_per_key_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "id long, ts long, score long, v long").repartition(parts)
    order = desc_nulls_lowest("ts") + desc_nulls_lowest("score")
    got = sorted(tuple(r) for r in latest_per_key(df, "id", order).collect())

    def key(r):
        return (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or 0, r)
    want = sorted(max((r for r in rows if r[0] == i), key=key) for i in {r[0] for r in rows})
    assert got == want
    again = latest_per_key(spark.createDataFrame(got, "id long, ts long, score long, v long"), "id", order)
    assert sorted(tuple(r) for r in again.collect()) == got


words = st.text(alphabet="ab,-%_", min_size=0, max_size=6)


@SETTINGS
@given(texts=st.lists(st.one_of(st.none(), words), max_size=12), terms=st.lists(words, max_size=5))
def test_substring_matches_both_ways_match_brute_force(spark, texts, terms):
    t = spark.createDataFrame([(x,) for x in texts], "text string")
    v = spark.createDataFrame([(x,) for x in terms], "term string")
    want = sorted({(x, y) for x in texts if x is not None for y in terms if y and y in x})
    for limit in (100, 0):
        got = sorted(tuple(r) for r in substring_matches(t, "text", v, "term", limit).collect())
        assert got == want


series = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 6), st.one_of(st.none(), st.integers(0, 9))),
                  min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1]))


@SETTINGS
@given(rows=series)
def test_forward_fill_scopes_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k long, d long, x long")
    ranks = spark.createDataFrame([(k, 3 - k) for k in range(3)], "k long, rank long")
    ordered_key = sorted(rows, key=lambda r: (r[0], r[1]))
    ordered_global = sorted(rows, key=lambda r: (3 - r[0], r[1]))

    def fill(ordered, same_scope):
        out, last = {}, {}
        for k, d, x in ordered:
            scope = k if same_scope else None
            if x is not None:
                last[scope] = x
            out[(k, d)] = last.get(scope)
        return out

    got_key = {(r.k, r.d): r.x for r in forward_fill(df, ["x"], "k", "d").collect()}
    got_global = {(r.k, r.d): r.x for r in forward_fill_global(df, ["x"], "k", "d", ranks, "rank").collect()}
    assert got_key == fill(ordered_key, True)
    assert got_global == fill(ordered_global, False)
