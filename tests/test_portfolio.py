"""A portfolio with few positions, replayed day by day."""

from collections import defaultdict

from tradelens.operators.backtest import candidates
from tradelens.plans.portfolio import simulate_portfolio
from tradelens.sources.tables import read_stage_signals


def test_portfolio_matches_a_plain_replay_of_all_signals(spark, sf001):
    events = read_stage_signals(spark, sf001)
    rows = simulate_portfolio(events, positions=2).collect()
    buys = [r.Buy_Date for r in candidates(events).select("Buy_Date").collect()]
    assert len(rows) == sum(b[:4] > min(buys)[:4] for b in buys)

    days, open_, want = defaultdict(list), [], set()
    for r in rows:
        days[r.Buy_Date].append(r)
    for day in sorted(days):
        open_ = [r for r in open_ if r.Sell_Date > day]
        for r in sorted(days[day], key=lambda r: (-(r.score or 0), r.first_event_id)):
            if len(open_) < 2 and r.score is not None and r.score > 0.5:
                open_.append(r)
                want.add(r.first_event_id)
    assert want and {r.first_event_id for r in rows if r.taken} == want


def test_no_signals_give_no_rows(spark, sf001):
    assert simulate_portfolio(read_stage_signals(spark, sf001).limit(0)).count() == 0
