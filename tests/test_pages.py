"""Extraction from fetched pages, on small pages built here.

The pages, teams and players below are made up for the tests; their markup
follows the shapes the jobs expect (scoreboard cards, standings tables, box
score titles and blocks).
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pennant.plans import boxscores
from pennant.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 5, 1, 3, 0, 0)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["fetched_pages"])


def card(top, status, away, home):
    def side(cls, s):
        inner = f'<img alt="{s["team"]}">'
        if "score" in s:
            inner += f'<div class="score">{s["score"]}</div>'
        if "name" in s:
            inner += f'<span class="nm">{s["name"]}</span>'
        if "pitcher" in s:
            inner += f'<div class="today-pitcher"><p>{s["pitcher"]}</p></div>'
        return f'<div class="team {cls}">{inner}</div>'

    items = "".join(f"<li>{t}</li>" for t in top)
    return (
        f'<li class="game-cont"><div class="top"><ul>{items}</ul></div>'
        f'<div class="middle"><p>{status}</p>{side("away", away)}{side("home", home)}</div></li>'
    )


def board(*cards):
    return f'<html><body><div class="today-game"><ul>{"".join(cards)}</ul></div></body></html>'


URL_TODAY = "https://live.example.test/LX/today"


def standings_page(rows, tables_before=2):
    pre = "<table><tr><td>x</td></tr></table>" * tables_before
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f"<html><body>{pre}<table><tr><th>h</th></tr>{body}</table></body></html>"


URL_STAND = "https://stats.example.test/LX/standings?season=2026"


def box_page(titles, blocks):
    t = "".join(f'<h3 class="box-title">{x}</h3>' for x in titles)
    b = "".join(f'<div class="box-body">{x}</div>' for x in blocks)
    return f"<html><body>{t}{b}</body></html>"


URL_BOX = "https://stats.example.test/LX/boxscore?date=2026-06-29"


def test_boxscore_records_and_decode(spark):
    html = box_page(
        ["결과", "1경기 (North Park)", "2경기 (Dome (B))", "3경기 (Field)", "4경기 (Yard)"],
        [
            "summary",
            "최종 9 회 Owls : 10 Foxes : 9",
            "승 Kim (1-0) 패 Lee (0-1) 세 Park (3) Best Kim",
            "최종 9 회 Ants : 3 Bees : 3",
            "Best Cho",
            "Elk 우천취소 Yak",
            "최종 9 회 Cats : 2 Dogs : 7",
            "패 Moon (0-2) Best Seo",
        ],
    )
    pages = pages_df(spark, [(1, URL_BOX, T0, 200, html)])
    stad = {r.pos: r.stadium for r in boxscores.boxscore_stadiums(pages).collect()}
    assert stad == {0: "North Park", 1: "Dome", 2: "Field", 3: "Yard"}
    dec = {r.pos: r for r in boxscores.decode_boxscores(boxscores.boxscore_records(pages)).collect()}
    assert (dec[0].team1, dec[0].score1, dec[0].team2, dec[0].score2) == ("Owls", 10, "Foxes", 9)
    assert (dec[0].winner, dec[0].loser) == ("Kim", "Lee")
    assert dec[1].winner is None and dec[1].score1 == dec[1].score2 == 3
    assert dec[2].rainout and (dec[2].team1, dec[2].team2) == ("Elk", "Yak")
    assert dec[3].repaired and dec[3].winner is None and dec[3].loser == "Moon"
    games, ledger = boxscores.archive_plan(boxscores.page_records(pages))
    g = {r.pos: r for r in games.collect()}
    assert (g[0].pitcher1, g[0].pitcher2) == ("Kim", "Lee")
    assert g[1].pitcher1 is None and g[3].pitcher1 is None
    assert ledger.count() == 1


def test_boxscore_surplus_and_failed_dates(spark):
    surplus = box_page(["결과", "1경기 (A)", "2경기 (B)"], ["s", "최종 9 회 X : 1 Y : 0", "승 P (1-0) 패 Q (0-1)"])
    url2 = "https://stats.example.test/LX/boxscore?date=2026-06-30"
    empty_day = box_page(["결과"], ["s"])
    pages = pages_df(spark, [
        (1, URL_BOX, T0, 200, surplus),
        (2, URL_BOX, T0, 500, ""),
        (3, url2, T0, 200, empty_day),
    ])
    recs = boxscores.boxscore_records(pages)
    assert {r.page_id: r.error for r in recs.collect()} == {1: "stadium_surplus", 2: "http_status"}
    chosen = boxscores.choose_archive_pages(boxscores.page_records(pages))
    assert boxscores.archived_games(chosen).count() == 0
    assert [r.game_date for r in chosen.collect()] == [dt.date(2026, 6, 30)]
    per_day = boxscores.games_per_day(chosen).collect()
    assert [(r.game_date, r.games) for r in per_day] == [(dt.date(2026, 6, 30), 0)]
    (board,) = boxscores.game_outcomes(chosen).collect()
    assert board.pos is None and board.outcome is None and board.games_that_day == 0


@pytest.mark.parametrize("text,expected", [("2026-06-05", dt.date(2026, 6, 5)), ("2026-02-30", None)])
def test_date_key_parse(spark, text, expected):
    from pennant.plans.pages import boxscore_pages

    url = f"https://stats.example.test/LX/boxscore?date={text}&x=1"
    (row,) = boxscore_pages(pages_df(spark, [(1, url, T0, 404, "")])).select(
        "date_text", "game_date", F.col("league")).collect()
    assert row.date_text == text and row.game_date == expected and row.league == "LX"


def test_tree_builder_edge_cases():
    from pennant.operators import html as H

    page = (
        '<div class="today-game"><ul><li class="game-cont"><div class="top"><ul>'
        "<li>A &amp; B</li><li>1</li></ul></div><div class='middle'><p>x<br>y</p>"
        '<div class="team away"><IMG ALT="T&lt;1" /><div class="score">3</div></div>'
        "</div></li></ul></div>"
    )
    (card,) = H.scoreboard_fields(page)["cards"]
    assert card["top_items"] == ["A & B", "1"]
    assert card["status"] == "xy" and card["away_team"] == "T<1" and card["away_score_text"] == "3"
    assert card["home_team"] is None
    tables = "<table><tr><td>1<td>2</tr></table><table></table><table><tr><th>h<tr><td> a <td>b</table>"
    assert H.standings_fields(tables) == {"n_tables": 3, "rows": [[" a ", "b"]]}
    hidden = (
        '<h3 class="box-title">x</h3><!-- <h3 class="box-title">no</h3> -->'
        '<script>var s = "<div class=box-body>";</script><div class="box-body">a&nbsp;b</div>'
    )
    assert H.boxscore_fields(hidden) == {"titles": ["x"], "blocks": ["a\xa0b"]}


def test_building_a_page_plan_starts_no_job(spark):
    from pennant.operators.html import parse_boxscores

    pages = spark.createDataFrame([(1, "<p>x</p>")], "page_id long, html string")
    spark.sparkContext.setJobGroup("page plans", "")
    parse_boxscores(pages.join(pages.select("page_id"), "page_id"))
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("page plans")
    spark.sparkContext.setJobGroup("tests", "")
    assert not started
