"""Q1 to Q3 and their reports on the hand-made golden ticks."""

import pytest

from ticklens.plans import history
from tests.golden import at, write_history


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_history(spark, str(tmp_path_factory.mktemp("golden")))


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_moving_avg_close(spark, folder):
    got = _rows(history.moving_avg_close(spark, folder), "window_end", "symbol", "avg_close", "n")
    expected = {
        "00:05:00": [("BTC", 105.0, 2), ("ETH", 51.0, 1)],
        "00:10:00": [("ADA", 1.0, 1), ("BTC", 105.0, 2), ("ETH", 54.5, 2), ("LTC", 19.0, 1), ("XRP", 6.0, 1)],
        "00:15:00": [("ADA", 1.0, 1), ("BTC", 105.0, 1), ("ETH", 58.0, 1), ("LTC", 19.0, 1), ("XRP", 6.0, 1)],
        "00:20:00": [("BTC", 105.0, 1), ("LTC", 17.0, 1)],
        "00:25:00": [("LTC", 17.0, 1)],
        "00:35:00": [("BTC", 104.0, 1)],
        "00:40:00": [("BTC", 104.0, 1)],
    }
    want = sorted((at(e), s, a, n) for e, rows in expected.items() for s, a, n in rows)
    assert got == want
    assert sum(r[3] for r in got) == 2 * 10


def test_top_profit_keeps_negative_winners_and_breaks_ties_by_symbol(spark, folder):
    got = _rows(history.top_profit(spark, folder), "window_end", "symbol", "profit")
    assert got == [(at("00:05:00"), "BTC", 3.0), (at("00:10:00"), "ETH", 4.0), (at("00:15:00"), "ETH", 7.0),
                   (at("00:20:00"), "BTC", -1.0), (at("00:25:00"), "LTC", -2.0), (at("00:35:00"), "BTC", -1.0),
                   (at("00:40:00"), "BTC", -1.0)]


def test_profit_ranking_rank_one_is_top_profit(spark, folder):
    ranking = history.profit_ranking(spark, folder)
    ones = _rows(ranking.where("rank = 1"), "window_end", "symbol", "profit")
    assert ones == _rows(history.top_profit(spark, folder), "window_end", "symbol", "profit")
    # XRP ties ETH at 4.0 in the window ending 00:10; ETH is the smaller symbol.
    w10 = _rows(ranking.where(f"window_end = timestamp'2024-01-01 00:10:00'"), "rank", "symbol", "profit")
    assert w10[:2] == [(1, "ETH", 4.0), (2, "XRP", 4.0)]


def test_window_and_cumulative_volume(spark, folder):
    per_window = _rows(history.window_top_volume(spark, folder), "window_end", "rank", "symbol", "volume")
    assert per_window == [
        (at("00:10:00"), 1, "ETH", 35.0), (at("00:10:00"), 2, "BTC", 30.0), (at("00:10:00"), 3, "LTC", 8.0),
        (at("00:10:00"), 4, "XRP", 8.0), (at("00:20:00"), 1, "LTC", 50.0), (at("00:20:00"), 2, "BTC", 40.0),
        (at("00:40:00"), 1, "BTC", 2.0)]
    top = _rows(history.top_volume(spark, folder), "window_end", "rank", "symbol", "cum_volume")
    board = {}
    for e, r, s, v in top:
        board.setdefault(e, []).append((s, v))
    assert board[at("00:10:00")] == [("ETH", 35.0), ("BTC", 30.0), ("LTC", 8.0), ("XRP", 8.0)]
    assert board[at("00:20:00")] == [("BTC", 70.0), ("LTC", 58.0), ("ETH", 35.0), ("XRP", 8.0)]
    assert board[at("00:30:00")] == board[at("00:20:00")]
    assert board[at("00:40:00")] == [("BTC", 72.0), ("LTC", 58.0), ("ETH", 35.0), ("XRP", 8.0)]


def test_running_volume_carries_idle_intervals(spark, folder):
    run = _rows(history.running_volume(spark, folder), "symbol", "window_end", "volume", "cum_volume")
    ada = [r for r in run if r[0] == "ADA"]
    assert ada == [("ADA", at(t), v, 1.0) for t, v in
                   [("00:10:00", 1.0), ("00:20:00", 0.0), ("00:30:00", 0.0), ("00:40:00", 0.0)]]
    for sym in {r[0] for r in run}:
        cum = [r[3] for r in run if r[0] == sym]
        assert cum == sorted(cum)


def test_volume_pick_and_leader_changes(spark, folder):
    picks = _rows(history.volume_pick(spark, folder), "window_end", "symbol", "cum_volume")
    assert picks == [(at("00:10:00"), "ETH", 35.0), (at("00:20:00"), "BTC", 70.0),
                     (at("00:30:00"), "BTC", 70.0), (at("00:40:00"), "BTC", 72.0)]
    changes = _rows(history.volume_leader_changes(spark, folder), "window_end", "previous_symbol", "symbol")
    assert changes == [(at("00:20:00"), "ETH", "BTC")]


def test_quiet_symbols(spark, folder):
    quiet = _rows(history.quiet_symbols(spark, folder), "window_end", "symbol", "last_seen")
    assert (at("00:20:00"), "ETH", at("00:05:00")) in quiet
    assert (at("00:25:00"), "BTC", at("00:10:00")) in quiet
    assert (at("00:30:00"), "LTC", at("00:16:00")) in quiet
    assert all(e <= at("00:40:00") for e, _, _ in quiet)


def test_reports(spark, folder):
    lines = _rows(history.report_moving_avg(spark, folder), "window_end", "position", "line")
    assert (at("00:10:00"), 3, "(ETH,54.5)") in lines
    reports = dict(_rows(history.report_top_profit(spark, folder), "window_end", "report"))
    assert reports[at("00:10:00")] == "Top Cryptocurrency to buy:\nETH Profit: 4.0"
    assert reports[at("00:20:00")].endswith("BTC Profit: -1.0")
    vol = _rows(history.report_top_volume(spark, folder), "window_end", "rank", "line")
    assert (at("00:10:00"), 1, "ETH --> 35.0") in vol


def test_report_overflow_line(spark, tmp_path):
    # Made up for the test: twelve symbols ticking in the same minute.
    ticks = [("00:01:00", f"S{i:02d}", 1, 2, 1) for i in range(12)]
    folder = write_history(spark, str(tmp_path), ticks)
    lines = _rows(history.report_moving_avg(spark, folder).where("window_end = timestamp'2024-01-01 00:05:00'"),
                  "position", "line")
    assert len(lines) == 11 and lines[-1] == (11, "...") and lines[0] == (1, "(S00,2.0)")


def test_pane_rollup_equals_direct_windows(spark, folder):
    direct = _rows(history.window_price_totals(spark, folder), "window_end", "symbol", "n", "sum_open", "sum_close")
    rolled = _rows(history.pane_rollup(spark, folder), "window_end", "symbol", "n", "sum_open", "sum_close")
    assert direct == rolled


def test_window_alignment_offset(spark, folder):
    from ticklens.sources.tables import price_ticks

    shifted = _rows(history.moving_avg_close_of(price_ticks(spark, folder), offset_min=2),
                    "window_end", "symbol", "avg_close", "n")
    assert (at("00:07:00"), "BTC", 105.0, 2) in shifted and (at("00:07:00"), "ETH", 54.5, 2) in shifted
    assert all(e.minute % 5 == 2 for e, _, _, _ in shifted)
    vol = _rows(history.running_volume_of(price_ticks(spark, folder), offset_min=3), "window_end", "symbol")
    assert all(e.minute % 10 == 3 for e, _ in vol)
