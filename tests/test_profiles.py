"""Profiles on small frames: qualification order, first rows, positions, lookups.

Players, teams and statistics below are made up for the tests.
"""

from pennant.plans import profiles, teams
from pennant.sources.tables import SCHEMAS


def pitchers(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["pitcher_seasons"])


def test_pitchers_qualify_before_bounds(spark):
    df = pitchers(spark, [
        (1, "A", 2024, 43.0, 0.5, 1.0, 1.0, 9.0, 3.0, 1.0, "T", "L"),   # 43.0 does not qualify
        (2, "B", 2024, 43.1, 2.0, 3.0, 1.2, 8.0, 2.0, 2.0, "T", "L"),
        (3, "C", 2024, 100.0, 4.0, 5.0, 1.4, 7.0, 1.0, 3.0, "T", "L"),
        (4, "B", 2024, 50.0, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0, "T", "L"),   # later row of B's key
    ])
    got = {(r.name, r.metric): r.value for r in profiles.pitcher_profile(df).collect()}
    assert ("A", "era") not in got
    # era negated: B (-2.0) is best among qualified rows -2, -4, -9.
    assert got[("B", "era")] == 1.0 and got[("C", "era")] == (-4.0 + 9.0) / 7.0
    assert len({k[0] for k in got}) == 2


def test_defense_axes_follow_primary_position(spark):
    rows = [
        (1, "K", 2024, "C", 10, 90.0, 50, 5, 1, 0.98, 0.3, 2.0, None, "T", "L"),
        (2, "K", 2024, "LF", 5, 40.0, 10, 1, 0, 1.0, None, None, 1.0, "T", "L"),
        (3, "M", 2024, "CF", 20, 150.0, 40, 2, 2, 0.95, None, None, 3.0, "T", "L"),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["fielder_seasons"])
    out = profiles.defense_profile(df).collect()
    k = sorted((r.axis, r.metric) for r in out if r.name == "K")
    m = sorted((r.axis, r.metric) for r in out if r.name == "M")
    assert k[-2:] == [(7, "cs_rate"), (8, "passed_balls")] and len(k) == 8
    assert m[-1] == (7, "of_assists") and len(m) == 7
    assert {r.position for r in out if r.name == "K"} == {"C"}


def test_player_profile_lookup_status(spark):
    team_rows = [("T", "L", "Full", "En", 2000, "City", "-", "d", None)]
    t = spark.createDataFrame(team_rows, SCHEMAS["teams"])
    roster = [
        (" Kim ", "1", None, "P", None, None, None, None, None, None, None, "T"),
        ("Kim", "2", None, "P", None, None, None, None, None, None, None, "T"),  # namesake
        ("Lee", "3", None, "P", None, None, None, None, None, None, None, "X"),  # unknown team
    ]
    p = spark.createDataFrame(roster, SCHEMAS["players"])
    ps = pitchers(spark, [(1, "Kim", 2024, 60.0, 3.0, 3.0, 1.1, 8.0, 2.0, 2.0, "T", "L")])
    empty_h = spark.createDataFrame([], SCHEMAS["hitter_seasons"])
    empty_f = spark.createDataFrame([], SCHEMAS["fielder_seasons"])
    out = profiles.player_profile_lookup(
        p, t, profiles.pitcher_profile(ps), profiles.hitter_profile(empty_h),
        profiles.defense_profile(empty_f),
    )
    rows = {(r.number, r.season, r.role): r for r in out.collect()}
    assert len(rows) == 3 * 7 * 3
    assert rows[("1", 2024, "pitcher")].status == 1 and rows[("1", 2024, "pitcher")].name == "Kim"
    assert rows[("2", 2024, "pitcher")].axes == rows[("1", 2024, "pitcher")].axes
    assert [a.axis for a in rows[("1", 2024, "pitcher")].axes] == [1, 2, 3, 4, 5, 6]
    assert rows[("1", 2023, "pitcher")].status == -1 and rows[("1", 2023, "pitcher")].axes is None
    assert rows[("1", 2024, "hitter")].status == -1
    assert rows[("3", 2024, "pitcher")].status == -1 and rows[("3", 2024, "pitcher")].league is None


def test_team_page_location_and_trend(spark):
    team_rows = [
        ("A", "L", "FA", "EA", 2000, "ㅤ", "3회", "x\ny", None),
        ("B", "L", "FB", "EB", 2001, " Seoul ", "-", "z", "red"),
    ]
    t = spark.createDataFrame(team_rows, SCHEMAS["teams"])
    ts = spark.createDataFrame(
        [(2, 2020, "A", "L", 1, 1, 0, 0, 0.3, 0.5, 0.7, 1, 3.0, 1.2, 1, 1, 1, 1, 1),
         (1, 2019, "A", "L", 1, 1, 0, 0, 0.3, 0.4, 0.7, 1, 3.0, 1.2, 1, 1, 1, 1, 1)],
        SCHEMAS["team_seasons"],
    )
    got = {r.team: r for r in teams.team_page(t, ts).collect()}
    assert got["A"].location is None and got["A"].color == "gray"
    assert [(p.season, p.wpct) for p in got["A"].trend] == [(2019, 0.4), (2020, 0.5)]
    assert got["B"].location == " Seoul " and got["B"].trend == []


def test_team_lookup_and_roster_order(spark):
    t = spark.createDataFrame([("T", "L", "Full", "En", 2000, "City", "-", "d", None)], SCHEMAS["teams"])
    assert [r.team_fullname for r in teams.team_lookup(t, "T").collect()] == ["Full"]
    assert teams.team_lookup(t, "missing").count() == 0
    roster = [(f"P{n}", n, None, "P", None, None, None, None, None, None, None, "T")
              for n in ("10", "00", "0", "2", "x")]
    p = spark.createDataFrame(roster, SCHEMAS["players"])
    got = [(r.roster_pos, r.number) for r in teams.team_roster(p).orderBy("roster_pos").collect()]
    assert got == [(1, "0"), (2, "00"), (3, "2"), (4, "10"), (5, "x")]
