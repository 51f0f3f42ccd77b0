"""Box score and scoreboard jobs equal a plain-Python reading of the same pages.

The Python side applies the page rules one page at a time with regular
expressions, a different method from the jobs' array expressions, over every
page of the odd tables (error pages, late and refetched pages included).
"""

import re
from html import unescape

import pytest

from pennant.plans import boxscores
from pennant.sources.tables import read_table

BOX_URL = re.compile(r"^[^?#]*/([^/?#]+)/boxscore/?\?(?:.*&)?date=([^&]*)")
TODAY_URL = re.compile(r"^[^?#]*/([^/?#]+)/today/?(?:[?#].*)?$")


def _texts(html, pattern):
    return [unescape(re.sub(r"<[^>]+>", "", m)) for m in re.findall(pattern, html, re.S)]


def decode_page(html):
    titles = _texts(html, r'<h3 class="box-title">(.*?)</h3>')[1:]
    blocks = [t.split() for t in _texts(html, r'<div class="box-body">(.*?)</div>')]
    for i in range(1, len(blocks)):
        if blocks[i][:1] == ["패"]:
            blocks[i] = ["승", "수정", "(-)"] + blocks[i]
            blocks[i].append("\0repaired")
    records = []
    for i in range(1, len(blocks)):
        b = [t for t in blocks[i] if t != "\0repaired"]
        repaired = "\0repaired" in blocks[i]
        prev = [t for t in blocks[i - 1] if t != "\0repaired"]
        if b[:1] in (["승"], ["Best"]):
            records.append((prev + b, repaired))
        elif len(b) > 1 and b[1] == "우천취소":
            records.append((b, repaired))
    if len(titles) > len(records):
        return "stadium_surplus", []
    out = []
    for pos, (title, (tokens, repaired)) in enumerate(zip(titles, records)):
        stadium = None
        if "(" in title:
            piece = title.split("(", 1)[1].split("(", 1)[0]
            stadium = piece[:-1]
        t = [stadium] + tokens

        def g(i):
            return t[i] if i < len(t) else None

        def num(x):
            return int(x) if x is not None and re.fullmatch(r"[+-]?\d+", x) else None

        row = dict(pos=pos, stadium=stadium, repaired=repaired, error=None)
        if g(2) == "우천취소":
            if g(1) is None or g(3) is None:
                row.update(error="bad_record")
            else:
                row.update(team1=g(1), team2=g(3), rainout=True)
        else:
            s1, s2 = num(g(6)), num(g(9))
            draw = g(6) == g(9)
            ok = g(4) and g(7) and s1 is not None and s2 is not None and (draw or (g(11) and g(14)))
            if not ok:
                row.update(error="bad_record")
            else:
                row.update(team1=g(4), score1=s1, team2=g(7), score2=s2, rainout=False)
                if not draw:
                    row.update(winner=None if g(11) == "수정" else g(11), loser=g(14))
        out.append(row)
    return None, out


def test_decode_equals_python_reading(spark, data_root):
    pages = read_table(spark, f"{data_root}/odd", "fetched_pages")
    expected = set()
    for p in pages.collect():
        m = BOX_URL.match(p.url)
        if not m:
            continue
        if p.http_status != 200:
            expected.add((p.page_id, None, "http_status"))
            continue
        error, rows = decode_page(p.html)
        if error:
            expected.add((p.page_id, None, error))
        for r in rows:
            expected.add((p.page_id, r["pos"], r["error"], r["stadium"], r.get("team1"), r.get("score1"),
                          r.get("team2"), r.get("score2"), r.get("winner"), r.get("loser"),
                          r.get("rainout"), r["repaired"]))
    got = set()
    for r in boxscores.decode_boxscores(boxscores.boxscore_records(pages)).collect():
        if r.pos is None:
            got.add((r.page_id, None, r.error))
        else:
            got.add((r.page_id, r.pos, r.error, r.stadium, r.team1, r.score1, r.team2, r.score2,
                     r.winner, r.loser, r.rainout, r.repaired))
    assert got == expected


STAND_URL = re.compile(r"^[^?#]*/([^/?#]+)/standings/?(?:[?#].*)?$")


def test_archive_choice_equals_python_reading(spark, data_root):
    import datetime as dt

    pages = read_table(spark, f"{data_root}/odd", "fetched_pages")
    clean = {}
    for p in pages.collect():
        m = BOX_URL.match(p.url)
        if not m or p.http_status != 200:
            continue
        try:
            day = dt.date.fromisoformat(m.group(2)) if re.fullmatch(r"\d{4}-\d\d-\d\d", m.group(2)) else None
        except ValueError:
            day = None
        if day is None:
            continue
        error, rows = decode_page(p.html)
        if error or any(r["error"] for r in rows):
            continue
        key = (m.group(1), day)
        if key not in clean or (p.fetched_at, p.page_id) > clean[key][0]:
            clean[key] = ((p.fetched_at, p.page_id), rows)
    expected = set()
    for (league, day), ((_, page_id), rows) in clean.items():
        for r in rows:
            decided = not r["rainout"] and r["score1"] != r["score2"] and r.get("winner") and r.get("loser")
            first = r.get("score1") is not None and r["score1"] > r["score2"]
            p1 = (r["winner"] if first else r["loser"]) if decided else None
            p2 = (r["loser"] if first else r["winner"]) if decided else None
            expected.add((league, day, r["pos"], r["team1"], r.get("score1"), r["team2"],
                          r.get("score2"), p1, p2, r["rainout"], page_id))
    games, ledger = boxscores.archive_plan(boxscores.page_records(pages))
    got = {(g.league, g.game_date, g.pos, g.team1, g.score1, g.team2, g.score2, g.pitcher1,
            g.pitcher2, g.rainout, g.page_id) for g in games.collect()}
    assert got == expected
    assert {(r.league, r.game_date) for r in ledger.collect()} == set(clean)
