"""Views built on the archive and on the favourites snapshot, checked on small inputs.

Pages, accounts, teams and players here are made up for the tests.
"""

import datetime as dt

from pennant.plans import accounts as A
from pennant.plans import boxscores
from pennant.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 6, 30, 1, 0)


def _box(titles, blocks):
    t = "".join(f'<h3 class="box-title">{x}</h3>' for x in titles)
    b = "".join(f'<div class="box-body">{x}</div>' for x in blocks)
    return f"<html><body>{t}{b}</body></html>"


def _url(league, day):
    return f"https://stats.example.test/{league}/boxscore?date={day}"


def _days(spark):
    game = _box(["결과", "1경기 (P)"], ["s", "최종 9 회 A : 3 B : 1", "승 X (1-0) 패 Y (0-1)"])
    rain = _box(["결과", "1경기 (Q)"], ["s", "C 우천취소 D"])
    rows = [
        (1, _url("LX", "2026-06-29"), T0, 200, game),
        (2, _url("LX", "2026-06-29"), T0 - dt.timedelta(hours=1), 200, rain),  # older page
        (3, _url("LY", "2026-06-29"), T0, 200, rain),
        (4, _url("LX", "2026-06-30"), T0, 500, ""),  # failed day
        (5, _url("LY", "2026-06-28"), T0, 200, _box(["결과"], ["s"])),  # empty day
    ]
    pages = spark.createDataFrame(rows, SCHEMAS["fetched_pages"])
    return boxscores.choose_archive_pages(boxscores.page_records(pages))


def test_board_and_counts(spark):
    chosen = _days(spark)
    board = {(r.league, r.game_date.isoformat()): r for r in boxscores.game_outcomes(chosen).collect()}
    assert board[("LX", "2026-06-29")].outcome == "team1_win"
    assert board[("LX", "2026-06-29")].pitcher1 == "X"
    assert board[("LY", "2026-06-29")].outcome == "rainout"
    assert board[("LY", "2026-06-28")].games_that_day == 0 and board[("LY", "2026-06-28")].pos is None
    assert ("LX", "2026-06-30") not in board


def test_games_on_date_and_missing_days(spark):
    chosen = _days(spark)
    games = boxscores.archived_games(chosen)
    shown = boxscores.games_on_date(games, as_of="2026-07-01", step=-1).collect()
    assert {(r.league, r.team1) for r in shown} == {("LX", "A"), ("LY", "C")}
    assert all(r.has_next and r.shown_date == dt.date(2026, 6, 29) for r in shown)
    nxt = boxscores.games_on_date(games, as_of="2026-07-01", step=0).collect()
    assert nxt == []  # 2026-06-30 failed, so nothing is shown
    leagues = spark.createDataFrame([("LX",), ("LY",), ("LX",)], "league string")
    missing = boxscores.missing_dates(
        leagues, chosen.select("league", "game_date"), "2026-06-28", "2026-06-30"
    ).collect()
    got = {(r.league, r.game_date.isoformat()) for r in missing}
    assert got == {("LX", "2026-06-28"), ("LX", "2026-06-30"), ("LY", "2026-06-30")}


def test_mypage_rows(spark):
    snapshot = spark.createDataFrame(
        [("u1", "d", ["T1", "T9"], [("T1", "7"), ("T1", "8")]), ("u2", "d", [], None)],
        SCHEMAS["account_docs"],
    )
    teams = spark.createDataFrame([("T1", "L", "Full One", "One", 2000, "c", "-", "d", None)],
                                  SCHEMAS["teams"])
    players = spark.createDataFrame(
        [(" Park ", "7", None, "P", None, None, None, None, None, None, None, "T1")], SCHEMAS["players"]
    )
    rows = {(r.kind, r.pos): r for r in A.mypage_favorites(snapshot, teams, players).collect()}
    assert set(rows) == {("team", 0), ("team", 1), ("player", 0), ("player", 1)}
    assert rows[("team", 0)].team_fullname == "Full One" and rows[("team", 0)].league == "L"
    assert rows[("team", 1)].team_fullname is None  # a team no longer listed
    assert rows[("player", 0)].name == "Park" and rows[("player", 0)].league == "L"
    assert rows[("player", 1)].name is None  # a stale favourite keeps its row
    assert {(r.team_count, r.player_count) for r in rows.values()} == {(2, 2)}


def test_games_on_date_prunes_pages_without_changing_rows(spark, data_root):
    from pennant import jobs

    d = f"{data_root}/odd"
    pruned = jobs.games_on_date(spark, d, "2026-07-01", -1)
    games, _ = jobs.archive_preview(spark, d)
    whole = boxscores.games_on_date(games, as_of="2026-07-01", step=-1)
    assert pruned.count() == whole.count()
    assert pruned.exceptAll(whole).count() == 0
