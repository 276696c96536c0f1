"""Approximate queries within their stated error bounds, JSON text and whole-row dedup."""

import json
import math
import os

import pytest

from tidemark.plans import actor_queries as AQ
from tidemark.plans import device_queries as DQ
from tidemark.plans import game_queries as GQ
from tidemark.plans import web_queries as WQ
from tests.compare import duck_rows, norm


@pytest.fixture(params=["sf0.01", "odd"])
def data(request):
    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


def _duck(data, sql):
    return duck_rows(data, sql)[1]


def test_daily_unique_visitors_within_bound(spark, data):
    exact = {(h, d): v for h, d, _, v, _ in _duck(data, "WITH " + WQ.KEYS_CTE + " SELECT host, activity_date, hits, visitors, 0 FROM daily")}
    got = {(r.host, r.activity_date): r.approx_visitors for r in WQ.host_daily_unique_visitors_approx(spark, data).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v + 2


def test_monthly_unique_visitors_within_bound(spark, data):
    exact = {(r[0], r[1]): r[4] for r in _duck(data, WQ.HOST_MONTHLY_TOTALS_SQL)}
    got = {(r.host, r.month_start): r.approx_visitors for r in WQ.host_monthly_unique_visitors_approx(spark, data).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v + 2


def _rank_ok(sorted_values, q, value):
    n = len(sorted_values)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    ranks = [i + 1 for i, x in enumerate(sorted_values) if x == value]
    return any(abs(r - target) <= slack for r in ranks)


def test_daily_hits_quantiles_are_near_rank(spark, data):
    rows = _duck(data, "WITH " + WQ.KEYS_CTE + " SELECT host, list(hits ORDER BY hits) FROM daily GROUP BY host")
    series = {h: v for h, v in rows}
    out = WQ.host_daily_hits_quantiles_approx(spark, data).collect()
    assert {r.host for r in out} == set(series)
    for r in out:
        values = series[r.host]
        assert r.active_days == len(values)
        assert _rank_ok(values, 0.5, r.p50) and _rank_ok(values, 0.95, r.p95)


def test_score_quantiles_are_near_rank(spark, data):
    rows = _duck(data, "WITH " + AQ.YEARLY_SCORES_CTE + " SELECT year, list(score ORDER BY score) FROM scored WHERE score IS NOT NULL GROUP BY year")
    series = {y: [norm(x) for x in v] for y, v in rows}
    out = AQ.actor_score_quantiles_approx(spark, data).collect()
    assert {r.year for r in out} == set(series)
    for r in out:
        values = series[r.year]
        assert r.scored_actors == len(values)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(values, q, norm(v))


def test_frequent_urls_bounds(spark, data):
    counts = {(h, u): c for h, u, c in _duck(data, "WITH " + WQ.KEYS_CTE + " SELECT host, url, count(*) FROM keys GROUP BY ALL")}
    total = sum(counts.values())
    got = {(r.host, r.url): r for r in WQ.frequent_urls_approx(spark, data).collect()}
    for pair, c in counts.items():
        if c >= 0.005 * total:
            assert pair in got
        if c < 0.004 * total:
            assert pair not in got
    for pair, r in got.items():
        assert abs(r.approx_hits - counts[pair]) <= 0.001 * total
        assert r.share == pytest.approx(r.approx_hits / total)


def test_json_exports_are_compact_and_ordered(spark, data):
    lists = {r.user_id: r.device_activity_datelist for r in DQ.user_devices_datelist(spark, data).collect()}
    for r in DQ.user_devices_datelist_json(spark, data).collect():
        m = lists[r.user_id]
        want = json.dumps({k: [d.isoformat() for d in m[k]] for k in sorted(m)}, separators=(",", ":"), ensure_ascii=False)
        assert r.datelist_json == want
    masks = {r.user_id: r.datelist_int for r in DQ.user_devices_datelist_int(spark, data).collect()}
    for r in DQ.datelist_int_json(spark, data).collect():
        m = masks[r.user_id]
        assert r.datelist_int_json == json.dumps({k: m[k] for k in sorted(m)}, separators=(",", ":"), ensure_ascii=False)


def test_game_dedup_keeps_one_whole_input_row_per_key(spark, data):
    out = GQ.game_details_dedup(spark, data)
    assert out.columns[:3] == ["game_id", "team_id", "player_id"]
    raw = spark.read.parquet(os.path.join(data, "game_details.parquet"))
    inputs = {norm(r.asDict()) for r in raw.collect()}
    rows = [r.asDict() for r in out.collect()]
    keys = [(r["game_id"], r["team_id"], r["player_id"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(norm(r) in inputs for r in rows)
    distinct_keys = _duck(data, "SELECT count(*) FROM (SELECT DISTINCT game_id, team_id, player_id FROM game_details)")[0][0]
    assert len(keys) == distinct_keys
