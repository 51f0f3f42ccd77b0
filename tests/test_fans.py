"""Fans per day equal those of a plain replay of the commands."""

import datetime as dt
import random

from pennant.plans.fans import fan_history
from pennant.sources.tables import SCHEMAS


def _followers(start, commands):
    """The accounts that follow each item after the commands, in seq order."""
    fans = {}
    for user, items in start.items():
        for item in items:
            fans.setdefault(item, set()).add(user)
    for _, _, user, item, op in sorted(set(commands)):
        if user in start and op in ("0", "1"):
            (set.add if op == "1" else set.discard)(fans.setdefault(item, set()), user)
    return fans


def test_fans_equal_a_replay_of_each_day(spark):
    rng = random.Random(3)
    items = [(team, number) for team in ("t1", "t2") for number in (None, "7", "07", "")]
    start = {f"u{k}": rng.sample(items, rng.randrange(4)) for k in range(8)}
    midnight = dt.datetime(2026, 4, 1, 15, tzinfo=dt.timezone.utc)  # in UTC+9
    commands = [
        # Some commands carry an earlier time than those before them, some come from unknown accounts.
        (seq, midnight + dt.timedelta(hours=seq / 5 + rng.choice([0, 0, -30])), f"u{rng.randrange(10)}", rng.choice(items), rng.choice(["1", "0", "2"]))
        for seq in rng.sample(range(1000), 250)
    ]
    day_of = lambda ts: (ts + dt.timedelta(hours=9)).date()
    want, before = set(), _followers(start, [])
    for day in sorted({day_of(c[1]) for c in commands}):
        after = _followers(start, [c for c in commands if day_of(c[1]) <= day])
        for team, number in items:
            old, new = before.get((team, number), set()), after.get((team, number), set())
            if old != new:
                want.add(("team" if number is None else "player", team, number, day, len(new), len(new - old), len(old - new)))
        before = after
    accounts = spark.createDataFrame(
        [(u, "d", [t for t, n in own if n is None] or None, [(t, n) for t, n in own if n is not None]) for u, own in start.items()],
        SCHEMAS["account_docs"])
    log = commands + rng.sample(commands, 40)  # redelivered
    rng.shuffle(log)
    rows = spark.createDataFrame([(seq, ts, user, team, number, op) for seq, ts, user, (team, number), op in log], SCHEMAS["fav_commands"])
    got = [tuple(r) for r in fan_history(accounts, rows).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert fan_history(accounts, rows.limit(0)).count() == 0
