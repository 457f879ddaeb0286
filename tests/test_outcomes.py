"""How deals end, over deals made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from crmforge.operators.outcomes import sales_cycle, win_forecast
from crmforge.plans.store import DEAL_COLS, DEAL_SCHEMA, conform

START, EXPORTED = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)


def deals_df(spark, rows):
    columns = "id string, status string, pipeline_id string, owner_id string, source_id string, created_at timestamp, won_at timestamp"
    return conform(spark.createDataFrame(rows, columns), DEAL_SCHEMA).select(DEAL_COLS)


def made_up(n, wins, seed=3):
    """Deals whose chance to be won is ``wins(owner, source)``; a fifth of them are still open."""
    rnd = random.Random(seed)
    for k in range(n):
        owner, source = rnd.choice(["u1", "u2", "u3", None]), rnd.choice(["s1", "s2", ""])
        status = "ongoing" if k % 5 == 0 else "won" if rnd.random() < wins(owner, source) else "lost"
        yield (f"d{k}", status, rnd.choice(["p1", "p2"]), owner, source, START, None)


def test_sales_cycle(spark):
    rnd = random.Random(1)
    rows = []
    for k in range(600):
        created = START + dt.timedelta(hours=rnd.randrange(900))
        end = created + dt.timedelta(hours=rnd.randrange(-30, 400))
        rows.append((f"d{k}", rnd.choice(["won", "lost", "ongoing", "paused"]), rnd.choice(["p1", "p2"]), None, None, created,
                     None if k % 11 == 0 else end))
    exports = spark.createDataFrame([(EXPORTED,), (START,)], "exported_at timestamp")
    aged = [(r[2], r[1], max(0, (end - r[5]).days)) for r in rows if r[1] != "paused"
            and (end := EXPORTED if r[1] == "ongoing" else r[6]) is not None]
    expected = []
    for pipeline in ("p1", "p2"):
        left, shares = 1.0, [0.0, 0.0]
        for day in sorted({d for p, s, d in aged if p == pipeline and s != "ongoing"}):
            n_open = sum(p == pipeline and d >= day for p, _, d in aged)
            ended = [aged.count((pipeline, s, day)) for s in ("won", "lost")]
            shares = [share + left * n / n_open for share, n in zip(shares, ended)]
            left *= 1 - sum(ended) / n_open
            expected.append((pipeline, day, n_open, *ended, *(pytest.approx(s) for s in shares)))
    got = sorted(map(tuple, sales_cycle(deals_df(spark, rows), exports).collect()))
    assert got == expected
    assert sales_cycle(deals_df(spark, []), exports.where("false")).count() == 0


@pytest.mark.parametrize("wins, best_loss", [
    (lambda owner, source: 0.3, 1.03), (lambda owner, source: float(owner == "u1" or owner is None), 0.2),
    (lambda owner, source: 0.9 if (owner == "u1") == (source == "s1") else 0.1, 0.75)])
def test_forecast(spark, wins, best_loss):
    rows = list(made_up(3000, wins))
    forecast = {r.id: r.p_won for r in win_forecast(deals_df(spark, rows)).collect()}
    assert forecast.keys() == {r[0] for r in rows} and all(0 < p < 1 for p in forecast.values())
    closed = [(forecast[r[0]], r[1] == "won") for r in rows if r[1] != "ongoing"]
    share = sum(won for _, won in closed) / len(closed)
    loss = lambda pairs: -sum(math.log(p if won else 1 - p) for p, won in pairs) / len(pairs)
    assert loss(closed) <= best_loss * loss([(share, won) for _, won in closed])


def test_a_deal_does_not_foretell_itself(spark):
    rows = list(made_up(400, lambda owner, source: 0.5))
    flipped = next(r for r in rows if r[1] == "lost")
    other = [(*r[:1], "won", *r[2:]) if r is flipped else r for r in rows]
    p = [{r.id: r.p_won for r in win_forecast(deals_df(spark, some)).collect()}[flipped[0]] for some in (rows, other)]
    assert p[0] == pytest.approx(p[1], abs=1e-12)


def test_no_forecast_without_both_outcomes(spark):
    rows = [r for r in made_up(50, lambda owner, source: 1.0)]
    assert {r.p_won for r in win_forecast(deals_df(spark, rows)).collect()} == {None}
    assert win_forecast(deals_df(spark, [])).count() == 0


def test_forecast_adds_no_counts_per_deal(spark):
    """Totals of a group's folds are stored with the group, not summed again for each deal of it."""
    forecast = win_forecast(deals_df(spark, list(made_up(200, lambda owner, source: 0.5))))
    assert "aggregate(" not in forecast._jdf.queryExecution().optimizedPlan().toString()
