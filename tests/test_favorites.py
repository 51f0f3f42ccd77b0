"""The favourite fold equals replaying the commands one by one, in seq order."""

import random

from pennant.operators.favorites import apply_favorites
from pennant.plans import accounts as A
from pennant.sources.tables import SCHEMAS
from pennant.streaming import favorites as S


def replay(start, commands):
    """Reference semantics: apply each distinct command in seq order."""
    lists = {}
    for user, items in start.items():
        seen = []
        for it in items or []:
            if it not in seen:
                seen.append(it)
        lists[user] = seen
    for seq, user, item, op in sorted(set(commands)):
        if user not in lists:
            continue
        if op == "1" and item not in lists[user]:
            lists[user].append(item)
        elif op == "0" and item in lists[user]:
            lists[user].remove(item)
    return lists


def _random_case(rng, users=6, teams=5, n=300):
    start = {f"u{i}": [f"t{rng.randrange(teams)}" for _ in range(rng.randrange(4))] for i in range(users)}
    start["u0"] = None  # a missing list reads as empty
    ops = ["1", "0", "2", "", None]
    cmds = []
    for seq in rng.sample(range(10 * n), n):
        user = f"u{rng.randrange(users + 2)}"  # some users do not exist
        cmds.append((seq, user, f"t{rng.randrange(teams)}", rng.choice(ops)))
    cmds += rng.sample(cmds, n // 10)  # redelivered commands
    rng.shuffle(cmds)  # stored out of seq order
    return start, cmds


def _frames(spark, start, cmds):
    acc = spark.createDataFrame(
        [(u, "d", items, None) for u, items in start.items()], SCHEMAS["account_docs"]
    )
    rows = [(seq, None, u, t, None, op) for seq, u, t, op in cmds]
    return acc, spark.createDataFrame(rows, SCHEMAS["fav_commands"])


def test_team_fold_equals_replay(spark):
    rng = random.Random(7)
    for _ in range(3):
        start, cmds = _random_case(rng)
        acc, log = _frames(spark, start, cmds)
        got = {r.user_id: list(r.my_team) for r in A.apply_team_favorites(acc, log).collect()}
        assert got == replay(start, cmds)


def test_player_items_compare_as_text(spark):
    schema = SCHEMAS["account_docs"]
    acc = spark.createDataFrame([("a", "d", None, [("x", "0"), ("x", "0"), ("y", "1")])], schema)
    log = spark.createDataFrame(
        [(1, None, "a", "x", "00", "1"), (2, None, "a", "x", "0", "0"), (3, None, "a", "x", "0", "1")],
        SCHEMAS["fav_commands"],
    )
    (row,) = A.apply_player_favorites(acc, log).collect()
    assert [tuple(p) for p in row.my_player] == [("y", "1"), ("x", "00"), ("x", "0")]


def test_summary_merge_is_order_free(spark):
    """Merging per-batch summaries in any split equals the whole-log fold."""
    rng = random.Random(11)
    start, cmds = _random_case(rng, n=200)
    acc, log = _frames(spark, start, cmds)
    expected = {r.user_id: list(r.my_team) for r in A.apply_team_favorites(acc, log).collect()}
    summary = spark.createDataFrame([], S.SUMMARY_SCHEMA)
    for part in (cmds[:50], cmds[50:120], cmds[120:]):
        _, batch = _frames(spark, start, part)
        summary = S.merge_summaries(summary, S.batch_summary(batch))
    got = apply_favorites(acc, None, kinds=("team",), summary=S.as_command_summary(summary))
    assert {r.user_id: list(r.my_team) for r in got.collect()} == expected


def test_lists_never_null(spark):
    acc = spark.createDataFrame([("a", "d", None, None)], SCHEMAS["account_docs"])
    log = spark.createDataFrame([], SCHEMAS["fav_commands"])
    (row,) = A.apply_all_favorites(acc, log).collect()
    assert row.my_team == [] and row.my_player == []



def test_summary_compaction_within_lateness(spark):
    """With commands arriving in seq order, compacting below the horizon loses nothing."""
    from pyspark.sql import functions as F

    rng = random.Random(5)
    start, cmds = _random_case(rng, n=240)
    acc, log = _frames(spark, start, cmds)
    expected = {r.user_id: list(r.my_team) for r in A.apply_team_favorites(acc, log).collect()}
    ordered = sorted(set(cmds))
    summary = spark.createDataFrame([], S.SUMMARY_SCHEMA)
    for part in (ordered[:80], ordered[80:160], ordered[160:]):
        _, batch = _frames(spark, start, part + part[:5])  # with redeliveries
        horizon = F.lit(max(seq for seq, *_ in part))
        summary = S.merge_summaries(summary, S.batch_summary(batch), horizon).checkpoint()
    got = apply_favorites(acc, None, kinds=("team",), summary=S.as_command_summary(summary))
    assert {r.user_id: list(r.my_team) for r in got.collect()} == expected
    longest = max(len(r.adds) for r in summary.collect())
    assert longest <= 1
