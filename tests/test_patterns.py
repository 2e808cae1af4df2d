import datetime as dt
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.operators import baskets, journeys, series, site_paths, text_index
from rivulet.plans import patterns as plans
from rivulet.streaming import frequent
from rivulet.streaming.sinks import read_part
from tests.conftest import assert_matches_sql, assert_same_bag, rows_of

CASES = [
    (plans.items_bought_together, plans.ITEMS_BOUGHT_TOGETHER_SQL),
    (plans.readings_on_a_grid, plans.READINGS_ON_A_GRID_SQL),
    (plans.sensor_drift_alerts, plans.SENSOR_DRIFT_ALERTS_SQL),
    (plans.shopper_retention, plans.SHOPPER_RETENTION_SQL),
    (plans.password_spray_alerts, plans.PASSWORD_SPRAY_ALERTS_SQL),
    (plans.text_index, plans.TEXT_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, folder):
    base = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, base), sql, base, rel=1e-9)


def _events(spark, rows):
    return spark.createDataFrame(rows, "user_id long, item_id long, behavior string")


@pytest.mark.parametrize("block_items", [3, 1000])
def test_items_bought_together_counts_each_buyer_once(spark, block_items):
    rng = random.Random(1)
    rows = [(0, item, "buy") for item in range(30)]  # one user bought everything
    rows += [(rng.randrange(1, 9), rng.randrange(30), rng.choice(["buy", " BUY ", "pv", None])) for _ in range(200)]
    buyers = defaultdict(set)
    for user, item, behavior in rows:
        if behavior and behavior.strip().lower() == "buy":
            buyers[item].add(user)
    expected = []
    for item in buyers:
        common = sorted((-len(buyers[item] & buyers[o]), o) for o in buyers if o != item and buyers[item] & buyers[o])
        expected += [(item, rank, o, -n) for rank, (n, o) in enumerate(common[:5], 1)]
    assert_same_bag(rows_of(baskets.bought_together(_events(spark, rows), block_items=block_items)), expected)


def test_recommendations_beat_best_sellers_and_hold_nothing_bought(spark):
    """Shoppers made up for the test: each likes one of five shelves; one purchase of each is held out."""
    rng = random.Random(2)
    rows, held = [], {}
    for user in range(200):
        shelf = [user % 5 * 40 + i for i in range(40)]
        liked = rng.sample(shelf, 13)
        held[user] = set(liked[:1])
        rows += [(user, item, "buy") for item in liked[1:9]] + [(user, item, "pv") for item in liked[9:]]
        rows += [(user, rng.randrange(200), "pv") for _ in range(2)]
    rows += [(999, item, "buy") for item in range(195)] + [(998, 3, "unknown"), (997, 3, None)]
    bought = {(user, item) for user, item, behavior in rows if behavior == "buy"}
    found = defaultdict(list)
    for panel in (50, 1000):
        found.clear()
        for r in baskets.recommend(_events(spark, rows), panel=panel).orderBy("user_id", "rank").collect():
            found[r.user_id].append(r.item_id)
        assert not bought & {(user, item) for user, items in found.items() for item in items}
        assert all(len(set(found[user])) == 10 for user in range(200)) and len(found[999]) <= 5 and 998 not in found
    sellers = [item for item, _ in Counter(item for _, item in sorted(bought)).most_common()]
    best = {user: [i for i in sellers if (user, i) not in bought][:10] for user in held}
    hits = lambda lists: sum(len(held[user] & set(lists[user])) for user in held)
    assert hits(found) > 2 * hits(best)
    assert baskets.recommend(_events(spark, rows[:0])).count() == 0


def _readings(spark, rows):
    return spark.createDataFrame(rows, "seq long, id string, timestamp long, temperature double")


@pytest.mark.parametrize("span", [1, 7, 1000])
def test_drift_alerts_equal_a_plain_loop(spark, span):
    rng = random.Random(3)
    rows = [(i, rng.choice("aaab"), i, 20 + 6 * (i // 60 % 3) + rng.gauss(0, 3)) for i in range(500)]
    expected = []
    for sensor in "ab":
        own = [r for r in rows if r[1] == sensor]
        mean, up, down = sum(r[3] for r in own) / len(own), 0.0, 0.0
        for seq, _, _, value in own:
            new_up, new_down = max(0, up + value - mean - 2), max(0, down + mean - value - 2)
            expected += [(seq, sensor, "up", new_up)] if new_up > 15 >= up else []
            expected += [(seq, sensor, "down", new_down)] if new_down > 15 >= down else []
            up, down = new_up, new_down
    assert len(expected) > 5
    assert_same_bag(rows_of(series.drift_alerts(_readings(spark, rows), 2, 15, span)), expected, rel=1e-9)


def test_grid_equals_a_search_for_both_neighbours(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice("ab"), rng.choice([10 * rng.randrange(60), rng.randrange(-50, 600)]), rng.random()) for i in range(60)]
    rows += [(100, "c", 2 ** 63 - 1, 1.0), (101, "c", -2 ** 63 + 5, 1.0), (102, "d", 40, 7.0)]
    expected = [("d", 40, 7.0)]
    for sensor in "ab":
        value = {t: v for _, s, t, v in sorted(rows) if s == sensor}
        for m in range(-50, 610, 10):
            before, after = max((t for t in value if t <= m), default=None), min((t for t in value if t >= m), default=None)
            if before is not None and after is not None and after - before <= 25:
                share = (m - before) / (after - before) if after > before else 0
                expected.append((sensor, m, value[before] + (value[after] - value[before]) * share))
    assert_same_bag(rows_of(series.on_grid(_readings(spark, rows), 10, 25, 30)), expected, rel=1e-9)


def test_quantiles_of_any_days_come_from_small_summaries(spark, scratch):
    rng = random.Random(5)
    rows = [(rng.choice("aaaab"), rng.lognormvariate(3, 1), dt.datetime(2026, 3, 1 + rng.randrange(4), 12)) for _ in range(60_000)]
    readings = spark.createDataFrame(rows, "id string, temperature double, arrived_at timestamp")
    series.daily_summaries(readings).write.partitionBy("day").parquet(scratch + "/days")
    summaries = spark.read.parquet(scratch + "/days")
    assert summaries.agg(F.max(F.length("summary"))).first()[0] < 30_000  # the largest stands for 96 kB of readings
    shares = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    for first, last in [(None, None), ("2026-03-02", "2026-03-03"), ("2026-03-04", None)]:
        days = [day for day in range(1, 5) if (first or "") <= f"2026-03-0{day}" <= (last or "3")]
        found = series.quantiles(summaries, shares, first, last).collect()
        assert {r.id for r in found} == {"a", "b"}
        for r in found:
            own = np.array([value for sensor, value, when in rows if sensor == r.id and when.day in days])
            assert r.readings == len(own)
            for name, share in shares.items():
                assert r[name] in own
                assert (own <= r[name]).mean() >= share - 0.01 and (own < r[name]).mean() <= share + 0.01
    assert series.quantiles(summaries, shares, "2027-01-01").count() == 0


def _requests(spark, rows):
    rows = [(seq, ip, dt.datetime.fromtimestamp(t, dt.timezone.utc), url) for seq, ip, t, url in rows]
    return spark.createDataFrame(rows, "seq long, ip string, event_time timestamp, url string")


def _random_requests(n, pages, seed):
    rng = random.Random(seed)
    return [(i, f"ip{rng.choice([0, 0, 0, 1, 2, 3])}", 1_000_000 + rng.randrange(0, 90_000, 100),
             f"/p{int(rng.paretovariate(0.8)) % pages}" + rng.choice(["", "?q=1"])) for i in range(n)]


def _by_visitor(rows):
    visitors = defaultdict(list)
    for seq, ip, t, url in sorted(rows, key=lambda r: (r[2], r[0])):
        visitors[ip].append((t, url.split("?")[0]))
    return visitors.values()


@pytest.mark.parametrize("n,pages", [(1, 5), (300, 12), (700, 300)])
def test_page_importance_equals_the_exact_solution(spark, n, pages):
    rows = _random_requests(n, pages, n)
    names = sorted({url.split("?")[0] for *_, url in rows})
    steps = np.zeros((len(names), len(names)))
    for visits in _by_visitor(rows):
        for (t, page), (later, following) in zip(visits, visits[1:]):
            if later - t < 1800 and page != following:
                steps[names.index(page), names.index(following)] += 1
    left = steps.sum(axis=1)
    chances = np.where(left[:, None] > 0, steps / np.maximum(left, 1)[:, None], 1 / len(names))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * chances.T, np.full(len(names), 0.15 / len(names)))
    found = dict(rows_of(site_paths.page_importance(_requests(spark, rows))))
    assert abs(sum(found.values()) - 1) < 1e-9
    assert np.allclose([found[name] for name in names], exact, rtol=1e-3)


def test_frequent_paths_equal_counting_every_path(spark):
    rows = _random_requests(250, 6, 8) + [(1000 + i, "robot", 5_000_000 + i, f"/r{i % 2}") for i in range(9)]
    counts = Counter()
    for requests in _by_visitor(rows):
        visit, last = [], None
        for t, page in requests + [(10 ** 12, "")]:
            if last is not None and t - last >= 1800:
                counts.update(tuple(visit[a:b]) for a, b in combinations(range(len(visit) + 1), 2) if b - a > 1)
                visit = []
            if not visit or visit[-1] != page:
                visit.append(page)
            last = t
    expected = {path: n for path, n in counts.items() if n >= 3}
    assert max(map(len, expected)) > 3
    found = site_paths.frequent_paths(_requests(spark, rows), least_times=3)
    assert {tuple(r.path): r.times for r in found.collect()} == expected
    assert site_paths.frequent_paths(_requests(spark, rows), least_times=2, one_in=2).count() == 0


def test_frequent_words_keep_their_bounds_across_batches_and_a_restart(spark, scratch):
    rng = random.Random(6)
    schema, counts = "line_id long, value string", Counter()
    for upto in (3, 6):
        for i in range(upto - 3, upto):
            lines = [" ".join(f"w{min(int(rng.paretovariate(0.7)), 10 ** 6 + rng.randrange(10 ** 6))}" for _ in range(50)) for _ in range(80)]
            counts.update(word for line in lines for word in line.split())
            spark.createDataFrame(list(enumerate(lines)), schema).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
                  .option("maxFilesPerTrigger", "1").parquet(scratch + "/in"))
        frequent.track_frequent_words(spark, stream, scratch + "/table", scratch + "/checkpoint", 0.01, 300)
        total = counts.total()
        found = dict(rows_of(frequent.frequent_words(spark, scratch + "/table", 0.03, 0.01)))
        assert {word for word, n in counts.items() if n > 0.03 * total} <= set(found)
        assert all(counts[word] >= 0.02 * total and 0 <= counts[word] - n <= 0.01 * total for word, n in found.items())
        assert read_part(spark, scratch + "/table", "counts", frequent.COUNTS_SCHEMA).count() <= 100
    assert len(os.listdir(scratch + "/table/counts")) <= 4  # of six versions


def test_retention_counts_from_the_first_day_whatever_the_order(spark):
    day = 86_400
    rows = [(1, 2 * day), (1, day - 1), (1, 5), (2, 7), (2, day), (3, day + 9), (3, day + 9)]
    found = journeys.retention(spark.createDataFrame(rows, "user_id long, ts long"))
    first, second = dt.date(1970, 1, 1), dt.date(1970, 1, 2)
    assert sorted(rows_of(found)) == [(first, 0, 2, 1.0), (first, 1, 1, 0.5), (first, 2, 1, 0.5), (second, 0, 1, 1.0)]


def test_password_sprays_alert_once_while_an_attack_goes_on(spark):
    """Login attempts made up for the test, against a count of every window."""
    rng = random.Random(7)
    rows = [(rng.randrange(6), rng.choice(["x", "x", "y", None]), rng.choice(["fail", " FAIL", "success"]), rng.randrange(0, 3000, 5))
            for _ in range(300)]
    failed = {(ip, t, user) for user, ip, status, t in rows if ip and status != "success"}
    expected = []
    for ip in "xy":
        before = 0
        for t in sorted({when for own, when, _ in failed if own == ip}):
            near = [(when, user) for own, when, user in failed if own == ip and t - 40 <= when <= t]
            accounts = len({user for _, user in near})
            expected += [(ip, t, min(near)[0], accounts)] if accounts >= 3 > before else []
            before = accounts
    assert len(expected) > 3
    df = spark.createDataFrame(rows, "user_id long, ip string, status string, ts long")
    assert_same_bag(rows_of(journeys.password_sprays(df, 40)), expected)


def test_looking_up_a_word_reads_one_folder_of_the_index(spark, scratch):
    rows = [("f1", 1, "a b  a"), ("f1", 2, "b"), ("f2", 1, "a\tB"), ("f2", 9, None), ("f1", 1, "a")]
    text_index.write_index(spark.createDataFrame(rows, "file_path string, line_no int, value string"), scratch + "/index")
    found = text_index.look_up(spark, scratch + "/index", "a")
    assert sorted(rows_of(found)) == [("a", "f1", 3, [1]), ("a", "f2", 1, [1])]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(folder" in plan and "(folder#" in plan and "PushedFilters: [IsNotNull(word), EqualTo(word,a)]" in plan
    assert text_index.look_up(spark, scratch + "/index", "none").count() == 0
