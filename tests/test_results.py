"""Answers, checks and pages built on game results, with the rows that each rule gives.

Pages, teams, users and requests here are made up for the tests.
"""

import datetime as dt

import pytest

from pennant import jobs
from pennant.plans import boxscores, results
from pennant.sources import archive
from pennant.sources.tables import SCHEMAS, read_table
from test_views import _box, _url

T0 = dt.datetime(2026, 6, 30, 1, 0)
DAY = dt.date
LIVE, TABLE = "https://live.example.test/{}/today", "https://stats.example.test/{}/standings?season=2026"


def _save(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(f"{folder}/{name}.parquet")


# --- requests for past days --------------------------------------------------------

@pytest.mark.parametrize("button,now_date,shown,has_next", [
    ("prev", "2026-06-29 00:00:00", DAY(2026, 6, 28), True),
    ("next", "2026-6-9", DAY(2026, 6, 10), True),
    ("next", "2026-06-29 18:05:11.2", DAY(2026, 6, 30), False),
    (None, "2026-01-01", DAY(2026, 6, 30), False), ("", None, DAY(2026, 6, 30), False), ("Prev", "x", DAY(2026, 6, 30), False),
    ("prev", "2026-02-30", None, None), ("prev", None, None, None), ("next", "", None, None), ("next", " 2026-06-29", None, None),
    ("next", "26-06-29", None, None), ("next", "2026-06-29T10:00", None, None),
])
def test_requested_day(spark, button, now_date, shown, has_next):
    at = dt.datetime(2026, 6, 30, 16)  # the next day has begun in league time
    (row,) = results.requested_days(spark.createDataFrame([(1, at, "LX", button, now_date)], SCHEMAS["match_requests"])).collect()
    assert (row.shown_date, row.has_next) == (shown, has_next)


def test_requests_fill_the_archive_once(spark, tmp_path, monkeypatch):
    game = _box(["결과", "1경기 (P)"], ["s", "최종 9 회 A : 3 B : 1", "승 X (1-0) 패 Y (0-1)"])
    broken = _box(["결과", "1경기 (P)", "2경기 (Q)"], ["s", "C 우천취소 D"])
    data, root = str(tmp_path / "data"), str(tmp_path / "archive")
    _save(spark, data, fetched_pages=[
        (1, _url("LX", "2026-06-29"), T0, 200, game), (2, _url("LX", "2026-06-28"), T0, 200, _box(["결과"], ["s"])),
        (3, _url("LX", "2026-06-27"), T0, 200, broken), (4, _url("LX", "2026-06-20"), T0, 200, game),
    ], match_requests=[
        (seq, T0, league, "prev", shown) for seq, league, shown in [
            (1, "LX", "2026-06-30"), (2, "LX", "2026-06-30"), (3, "LX", "2026-06-29"), (4, "LX", "2026-06-28"), (5, "OLD", "2026-06-30"), (6, "LX", "x")]])
    want = {1: ("archived", 1), 2: ("archived", 1), 3: ("archived", 0), 4: ("missing", 0), 5: ("missing", 0), 6: ("bad_date", 0)}
    parsed = []
    monkeypatch.setattr(archive, "page_records", lambda pages: parsed.append(pages.count()) or boxscores.page_records(pages))
    for _ in range(2):
        rows = jobs.serve_match_requests(spark, data, root).collect()
        assert {r.seq: (r.status, len(r.games)) for r in rows} == want
        assert parsed == [3]  # only requested days, and no page in two runs
    assert [tuple(g) for r in rows if r.seq == 1 for g in r.games] == [(0, "P", "A", 3, "B", 1, "X", "Y", False)]
    # A sound page of the failed day arrives; the day is archived, and so is the day asked for next.
    _save(spark, data, fetched_pages=[(5, _url("LX", "2026-06-27"), T0, 200, game)], match_requests=[(7, T0, "LX", "next", "2026-06-19")])
    rows = jobs.serve_match_requests(spark, data, root).collect()
    assert {r.seq: (r.status, len(r.games)) for r in rows} == want | {4: ("archived", 1), 7: ("archived", 1)}
    assert parsed == [3, 2]


def test_requests_show_what_a_full_archive_holds(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    got = jobs.serve_match_requests(spark, folder).collect()
    games, ledger = jobs.archive_preview(spark, folder)
    held = {(r.league, r.game_date): 0 for r in ledger.collect()}
    for r in games.collect():
        held[r.league, r.game_date] += 1
    assert len(got) == read_table(spark, folder, "match_requests").count()
    for r in got:
        known = held.get((r.league, r.shown_date))
        assert r.status == ("bad_date" if r.shown_date is None else "missing" if known is None else "archived")
        assert len(r.games) == (known or 0)


# --- scoreboard against archive ------------------------------------------------------

def test_each_kind_of_disagreement_is_named(spark):
    d1, d2 = DAY(2026, 6, 29), DAY(2026, 6, 30)
    latest = spark.createDataFrame([
        ("LX", d1, 0, "final", "A", "B", 1, 2), ("LX", d1, 3, "final", "A", "B", 5, 4),  # a doubleheader
        ("LX", d1, 1, "cancelled", "C", "D", None, None), ("LX", d1, 2, "live", "E", "F", 1, 0),
        ("LX", d1, 4, "final", "G", "H", 1, 0), ("LX", d1, 5, "final", None, "H", 1, 0), ("LX", d1, 6, "final", "I", "J", None, 0),
        ("LX", d1, 7, "final", "K", "L", 1, 0), ("LX", d2, 0, "final", "A", "B", 1, 2),
    ], "league string, game_date date, pos int, state string, away_team string, home_team string, away_score int, home_score int")
    games = spark.createDataFrame([
        ("LX", d1, 9, "A", 5, "B", 3, False), ("LX", d1, 1, "A", 1, "B", 2, False), ("LX", d1, 2, "C", None, "D", None, True),
        ("LX", d1, 3, "E", 1, "F", 0, False), ("LX", d1, 4, "H", 1, "G", 0, False), ("LX", d1, 5, None, 1, "H", 0, False),
        ("LX", d1, 6, "I", None, "J", 0, False), ("LX", d1, 7, "K", None, "L", None, True),
    ], "league string, game_date date, pos int, team1 string, score1 int, team2 string, score2 int, rainout boolean")
    ledger = spark.createDataFrame([("LX", d1)], "league string, game_date date")
    rows = results.reconcile_games(latest, ledger, games).collect()
    assert {(r.away_team, r.home_team, r.board_pos, r.archive_pos): r.status for r in rows} == {
        ("A", "B", 0, 1): "match", ("A", "B", 3, 9): "differs", ("C", "D", 1, 2): "match", ("E", "F", 2, 3): "not_final",
        ("G", "H", 4, None): "only_scoreboard", ("H", "G", None, 4): "only_archive",
        (None, "H", 5, None): "only_scoreboard", (None, "H", None, 5): "only_archive",
        ("I", "J", 6, 6): "differs", ("K", "L", 7, 7): "differs", ("A", "B", 0, None): "day_not_archived",
    }
    assert len(rows) == 11


# --- results of favourite teams --------------------------------------------------------

def test_newest_result_of_each_favourite_team(spark):
    d1, d2 = DAY(2026, 6, 29), DAY(2026, 6, 30)
    games = spark.createDataFrame([
        ("LX", d2, 0, "A", 1, "B", 2, False), ("LX", d2, 1, "B", 3, "A", 3, False), ("LX", d1, 5, "A", 9, "C", 0, False),
        ("LX", d2, 2, "D", None, "E", None, True), ("LY", d2, 9, "C", 1, "Z", 0, False),
    ], "league string, game_date date, pos int, team1 string, score1 int, team2 string, score2 int, rainout boolean")
    teams = spark.createDataFrame([(t, "LX") for t in "ABCDF"], "team string, league string")
    snapshot = spark.createDataFrame([("u", ["C", "A", "gone"]), ("v", ["D", "F"]), ("w", []), ("x", None)], "user_id string, my_team array<string>")
    got = results.favorite_team_results(snapshot, results.newest_results(teams, games)).collect()
    assert {tuple(r) for r in got} == {
        ("u", 0, "C", "LX", d1, "A", 0, 9, "loss"), ("u", 1, "A", "LX", d2, "B", 3, 3, "draw"),
        ("u", 2, "gone", None, None, None, None, None, None),
        ("v", 0, "D", "LX", d2, "E", None, None, "rainout"), ("v", 1, "F", "LX", None, None, None, None, None),
    }


def test_stored_tables_give_the_same_rows(spark, data_root, tmp_path):
    folder, latest, archived = f"{data_root}/odd", str(tmp_path / "latest"), str(tmp_path / "archive")
    jobs.scoreboard_latest(spark, folder, latest)
    jobs.game_archive_update(spark, folder, archived)
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(jobs.game_outcome(spark, folder, latest)) == rows(jobs.game_outcome(spark, folder))
    assert rows(jobs.game_reconciliation(spark, folder, archived, latest)) == rows(jobs.game_reconciliation(spark, folder))


# --- home page ---------------------------------------------------------------------------
