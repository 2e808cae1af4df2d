"""Property tests: the Spark operators against plain-Python statements of their rules, over
generated lines (each example is one DataFrame of many lines, so Spark runs stay few)."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rivulet.functions.text import comma_fields, space_tokens, whitespace_tokens
from rivulet.operators import readings as reading_ops
from rivulet.operators import routing, words
from tests.conftest import assert_same_bag, rows_of

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Characters chosen to hit every separator rule: spaces, tabs, CR/LF, no-break space, commas.
ALPHABET = st.sampled_from(list("ab ,\t\r\n 　é") + ["😀"])
LINES = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=40)


def java_split(s, sep):
    """Java's String.split with a literal one-character separator."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def ascii_ws_tokens(s):
    return [t for t in re.split(r"[ \t\n\x0b\f\r]+", s) if t]


@SETTINGS
@given(LINES)
def test_tokenizers_follow_their_rules(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i long, v string")
    got = {r[0]: (r[1], r[2], r[3]) for r in df.select(
        "i", space_tokens("v"), whitespace_tokens("v"), comma_fields("v")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == (java_split(s, " "), ascii_ws_tokens(s), java_split(s, ","))


def python_reading(line):
    f = line.split(",")
    if line == "" or len(f) < 3:
        return None
    ts, t = f[1].strip(" \t\r\n"), f[2].strip(" \t\r\n")
    if not re.fullmatch(r"[+-]?[0-9]+", ts) or not -(2**63) <= int(ts) < 2**63:
        return None
    if re.fullmatch(r"[+-]?nan", t.lower()):
        temp = float("nan")
    elif re.fullmatch(r"[+-]?infinity", t.lower()):
        temp = float("-inf") if t.startswith("-") else float("inf")
    elif re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        temp = float(t)
    else:
        return None
    return f[0], int(ts), temp


FIELD = st.one_of(st.from_regex(r"[+-]?[0-9]{1,5}(\.[0-9]{0,3})?([eE][+-]?[0-9])?", fullmatch=True),
                  st.sampled_from(["NaN", "nan", "-Infinity", "inf", "", "x", " 12 ", "30", "1d"]))
READING_LINES = st.lists(st.builds(
    lambda a, b, c, extra: ",".join([a, b, c] + extra),
    st.sampled_from(["sensor_1", "sensor_10", " s", "S"]), FIELD, FIELD,
    st.lists(st.sampled_from(["v2", "", "ok"]), max_size=2)) | st.sampled_from(["", "s,1", ",,"]),
    min_size=1, max_size=40)


@SETTINGS
@given(READING_LINES)
def test_parser_and_routes_follow_their_rules(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "seq long, value string")
    expected = [(i, *r) for i, s in enumerate(lines) if (r := python_reading(s)) is not None]
    good = reading_ops.readings(df)
    assert_same_bag(rows_of(good), expected)
    assert good.count() + reading_ops.malformed(df).count() == len(lines)
    high = {r[0] for r in rows_of(routing.select_route(good, routing.HIGH))}
    low = {r[0] for r in rows_of(routing.select_route(good, routing.LOW))}
    assert not high & low and high | low == {r[0] for r in expected}
    assert high == {r[0] for r in expected if not math.isnan(r[3]) and r[3] > 30}


WORD_LINES = st.lists(st.text(st.sampled_from(list("ab  c")), max_size=10), min_size=1, max_size=30)


@SETTINGS
@given(WORD_LINES, st.integers(min_value=1, max_value=7))
def test_running_count_ends_at_batch_count_for_any_chunking(spark, lines, chunk):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, value string")
    tokens = words.tokenize_space(df)
    running = rows_of(words.rolling_word_count(tokens, chunk_lines=chunk))
    assert len(running) == sum(len(java_split(s, " ")) for s in lines)
    last = {}
    for line_id, pos, word, cnt in sorted(running):
        assert cnt == last.get(word, 0) + 1
        last[word] = cnt
    assert_same_bag(list(last.items()), rows_of(words.word_count(df)))


LOGIN_ROWS = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["fail", "FAIL ", "success", "other"]),
                                st.integers(0, 12)), min_size=1, max_size=30)


def brute_force_alerts(rows, window=2):
    events = {(u, t, s.strip().lower()) for u, s, t in rows if s.strip().lower() in ("fail", "success")}
    alerts = set()
    for u, t2, s in events:
        if s != "fail":
            continue
        earlier = [t for uu, t, ss in events if uu == u and ss == "fail" and t2 - window <= t < t2]
        if not earlier:
            continue
        t1 = max(earlier)
        if not any(uu == u and ss == "success" and t1 <= t <= t2 for uu, t, ss in events):
            alerts.add((u, t1, t2))
    return alerts


@SETTINGS
@given(LOGIN_ROWS, st.integers(min_value=1, max_value=5))
def test_login_alerts_equal_brute_force(spark, rows, span):
    from rivulet.operators import logins

    df = spark.createDataFrame([(u, None, s, t) for u, s, t in rows],
                               "user_id long, ip string, status string, ts long")
    assert set(rows_of(logins.fail_alerts(df, 2, span=span))) == brute_force_alerts(rows)


VIEW_ROWS = st.lists(st.tuples(st.integers(1, 4), st.integers(0, 3 * 3600)), min_size=1, max_size=40)


@SETTINGS
@given(VIEW_ROWS)
def test_hot_items_equal_brute_force(spark, rows):
    from collections import Counter

    from rivulet.operators import clickstream

    df = spark.createDataFrame([(1, item, 1, "pv", ts) for item, ts in rows],
                               "user_id long, item_id long, category_id long, behavior string, ts long")
    counts = Counter()
    for item, ts in rows:
        first = ts // 300 * 300 - 3600 + 300
        for start in range(first, ts // 300 * 300 + 1, 300):
            counts[(start, item)] += 1
    expected = set()
    for start in {s for s, _ in counts}:
        ranked = sorted(((-n, i) for (s, i), n in counts.items() if s == start))[:3]
        for rank, (neg, item) in enumerate(ranked, 1):
            expected.add((start + 3600, rank, item, -neg))
    got = {(int(r[0].timestamp()) if r[0].tzinfo else
            int((r[0] - r[0].__class__(1970, 1, 1)).total_seconds()), r[1], r[2], r[3])
           for r in rows_of(clickstream.hot_items(df))}
    assert got == expected
