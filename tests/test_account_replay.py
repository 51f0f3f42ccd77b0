"""The account table after a mixed log equals replaying the events one at a time.

Accounts, passwords and clicks here are made up for the tests.
"""

import hashlib
import random

import pytest

from pennant import jobs
from pennant.plans import accounts as A
from pennant.sources.tables import SCHEMAS, read_table


def _digest(password):
    return hashlib.sha256(password.encode()).hexdigest()


def _frames(spark, docs, signups, requests, clicks):
    make = spark.createDataFrame
    return (
        make(docs, SCHEMAS["account_docs"]),
        make([(seq, None, user, pw, again) for seq, user, pw, again in signups], SCHEMAS["signups"]),
        make([(seq, None, user, action, None) for seq, user, action in requests], SCHEMAS["auth_requests"]),
        make([(seq, None, user, team, number, op) for seq, user, team, number, op in clicks], SCHEMAS["fav_commands"]),
    )


def _result(df):
    return {r.user_id: (r.digest, list(r.my_team), [tuple(p) for p in r.my_player], r.created_seq) for r in df.collect()}


def _replay(docs, signups, requests, clicks):
    """One event at a time, in order of seq, then signup, deletion, click."""
    table = {u: [d, list(dict.fromkeys(t or [])), list(dict.fromkeys(tuple(p) for p in p_ or [])), None] for u, d, t, p_ in docs}
    events = [(e[0], 0, e) for e in set(signups)] + [(e[0], 1, e) for e in set(requests) if e[2] == "delete"]
    events += [(e[0], 2, e) for e in set(clicks)]
    for _, kind, event in sorted(events, key=lambda e: e[:2]):
        user = event[1]
        if kind == 0:
            _, _, password, again = event
            if user and password and again and len(password) >= 6 and password == again and user not in table:
                table[user] = [_digest(password), [], [], event[0]]
        elif kind == 1:
            table.pop(user, None)
        elif user in table:
            _, _, team, number, op = event
            items, item = (table[user][1], team) if number is None else (table[user][2], (team, number))
            if op == "1" and item not in items:
                items.append(item)
            elif op == "0" and item in items:
                items.remove(item)
    return {u: tuple(v) for u, v in table.items()}


def test_only_the_last_lifetime_shows(spark):
    docs = [("stays", "d1", ["A", "B", "A"], None), ("leaves", "d2", ["A"], None), ("returns", "d3", ["A"], [("A", "7")])]
    signups = [
        (5, "returns", "secret1", "secret1"),  # the id is still taken
        (10, "returns", "secret2", "secret2"),  # at the deletion's seq: comes before it
        (12, "returns", "secret3", "secret3"), (12, "returns", "secret3", "secret3"),
        (14, "returns", "secret4", "secret4"), (20, "new", "secret5", "secret5"), (21, "bad", "short", "short"),
    ]
    requests = [(10, "returns", "delete"), (11, "leaves", "delete"), (13, "new", "delete"), (30, "stays", "login")]
    clicks = [
        (9, "returns", "C", None, "1"), (11, "returns", "D", None, "1"),  # an earlier lifetime, and none
        (12, "returns", "E", None, "1"), (15, "returns", "A", "9", "1"), (16, "returns", "C", None, "1"),
        (19, "new", "A", None, "1"), (22, "new", "B", None, "1"), (23, "stays", "B", None, "0"), (24, "stays", "B", None, "1"),
        (25, "leaves", "A", None, "1"),
    ]
    got = _result(A.replay_accounts(*_frames(spark, docs, signups, requests, clicks)))
    assert got == {
        "stays": ("d1", ["A", "B"], [], None),
        "returns": (_digest("secret3"), ["E", "C"], [("A", "9")], 12),
        "new": (_digest("secret5"), ["B"], [], 20),
    }


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_plain_replay(spark, seed):
    rng = random.Random(seed)
    users, teams = [f"u{i}" for i in range(8)], ["A", "B", "C"]
    docs = [(u, "d", rng.choices(teams, k=rng.randrange(4)), None) for u in users[:4]]
    seqs = lambda n: [rng.randrange(150) for _ in range(n)]
    # One event of a kind has one seq; events of different kinds may share one.
    signups = [(s, rng.choice(users), pw, pw) for s in set(seqs(40)) for pw in [rng.choice(["secret1", "secret2", "short"])]]
    requests = [(s, rng.choice(users), rng.choice(["delete", "login"])) for s in set(seqs(25))]
    clicks = [(s, rng.choice(users), rng.choice(teams), rng.choice([None, "7"]), rng.choice(["1", "1", "0", "2", None])) for s in set(seqs(300))]
    for log in (signups, requests, clicks):
        log += rng.sample(log, len(log) // 5)  # delivered again
        rng.shuffle(log)
    assert _result(A.replay_accounts(*_frames(spark, docs, signups, requests, clicks))) == _replay(docs, signups, requests, clicks)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_equals_a_plain_replay_of_the_stored_logs(spark, data_root, tmp_path, folder):
    data = f"{data_root}/{folder}"
    rows = lambda name, *columns: [tuple(r) for r in read_table(spark, data, name).select(*columns).collect()]
    want = _replay(
        rows("account_docs", "user_id", "digest", "my_team", "my_player"), rows("signups", "seq", "user_id", "password", "confirmation"),
        rows("auth_requests", "seq", "user_id", "action"), rows("fav_commands", "seq", "user_id", "team", "number", "op"))
    got = jobs.account_replay(spark, data, out_dir=str(tmp_path / "accounts"))
    assert _result(got) == want
