"""Apply on/off favourite commands to ordered, duplicate-free lists.

A command ``'1'`` appends an item if it is absent, ``'0'`` removes it if it is
present, and any other op does nothing.  Replaying a log one command at a time
needs no sequential fold: an item ends up in the list exactly when its last
effective command is an add (or it had no command and was in the starting
list), and its place is the ``seq`` of the first add after its last removal.
Items of the starting list count as adds that come before every command,
ordered by their first place in the list.

Both lists of an account are folded together.  An item is keyed by its kind
(``team`` when the command has no jersey number, else ``player``), the team
and the number (empty for a team), so one pass over the command log serves
both lists.

Everything is a grouped aggregate keyed by ``(user, item)``, so redelivered
commands (same ``seq``) change nothing: ``max`` and ``min`` are idempotent.
The aggregates run with map-side partial aggregation, which keeps a hot user
(a shared demo account sending a tenth of all commands) from landing whole in
one task before it is reduced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADD = "1"
REMOVE = "0"
TEAM_KIND = "team"
PLAYER_KIND = "player"
# List column of each kind of item.
LIST_OF_KIND = {TEAM_KIND: "my_team", PLAYER_KIND: "my_player"}
KEYS = ("user_id", "kind", "team", "item_no")


def item_keys(df: DataFrame) -> DataFrame:
    """Add ``kind`` and ``item_no`` (the number, empty for a team) to command rows."""
    return df.withColumns({
        "kind": F.when(F.col("number").isNull(), F.lit(TEAM_KIND)).otherwise(F.lit(PLAYER_KIND)),
        "item_no": F.coalesce(F.col("number"), F.lit("")),
    })


def command_summary(commands: DataFrame, since: DataFrame | None = None) -> DataFrame:
    """Per (user, item): last removal, last add and the first add after the removal.

    Returns ``user_id, kind, team, item_no, last_remove, last_add,
    first_add_after``; ``first_add_after`` is the lowest add seq above
    ``last_remove`` (or the lowest add at all when nothing was removed).

    ``since`` (``user_id, created_seq``) names users whose lists began empty at
    ``created_seq``.  For each of their items that counts as a removal just
    before it, so earlier commands have no effect.  It is joined to the reduced
    statistics, never to the commands, of which one user may send a large part.
    """
    keys = list(KEYS)
    # Keys are never null for an effective command; saying so up front lets
    # both uses of the per-key statistics share one shuffle.
    effective = item_keys(commands).where(
        F.col("op").isin(ADD, REMOVE) & F.col("seq").isNotNull()
        & F.col("user_id").isNotNull() & F.col("team").isNotNull()
    ).select(*keys, "seq", "op")
    is_add = F.col("op") == ADD
    stats = effective.groupBy(*keys).agg(
        F.max(F.when(~is_add, F.col("seq"))).alias("last_remove"),
        F.max(F.when(is_add, F.col("seq"))).alias("last_add"),
        F.min(F.when(is_add, F.col("seq"))).alias("first_add"),
    )
    if since is not None:
        began = since.select("user_id", (F.col("created_seq") - 1).alias("cleared"))
        stats = stats.join(began, "user_id", "left").withColumn(
            "last_remove", F.greatest("last_remove", "cleared")).drop("cleared")
    # Only keys whose first add precedes a later removal that is itself
    # followed by another add need a second look at their adds.
    needs_scan = (
        F.col("last_remove").isNotNull()
        & (F.col("last_add") > F.col("last_remove"))
        & (F.col("first_add") < F.col("last_remove"))
    )
    pending = stats.where(needs_scan).select(*keys, "last_remove")
    adds = effective.where(is_add).select(*keys, "seq")
    rescanned = (
        adds.join(pending, keys, "inner")
        .where(F.col("seq") > F.col("last_remove"))
        .groupBy(*keys)
        .agg(F.min("seq").alias("rescanned_add"))
    )
    first_after = F.when(
        F.col("last_remove").isNull() | (F.col("first_add") > F.col("last_remove")),
        F.col("first_add"),
    ).when(F.col("last_add") > F.col("last_remove"), F.col("rescanned_add"))
    return stats.join(rescanned, keys, "left").select(
        *keys, "last_remove", "last_add", first_after.alias("first_add_after")
    )


def start_entries(accounts: DataFrame, kinds: Sequence[str] = (TEAM_KIND, PLAYER_KIND)) -> DataFrame:
    """Starting list entries of the chosen kinds, each item at its first place."""
    parts = []
    if TEAM_KIND in kinds:
        parts.append(F.transform(LIST_OF_KIND[TEAM_KIND], lambda t, i: F.struct(
            F.lit(TEAM_KIND).alias("kind"), t.alias("team"), F.lit("").alias("item_no"),
            i.alias("pos"))))
    if PLAYER_KIND in kinds:
        parts.append(F.transform(LIST_OF_KIND[PLAYER_KIND], lambda p, i: F.struct(
            F.lit(PLAYER_KIND).alias("kind"), p["team"].alias("team"),
            p["number"].alias("item_no"), i.alias("pos"))))
    listed = [F.coalesce(p, F.array()) for p in parts]
    both = F.concat(*listed) if len(listed) > 1 else listed[0]
    entries = accounts.select("user_id", F.inline(both))
    return entries.groupBy(*KEYS).agg(F.min("pos").alias("start_pos"))


def apply_favorites(
    accounts: DataFrame, commands: DataFrame | None,
    kinds: Sequence[str] = (TEAM_KIND, PLAYER_KIND), summary: DataFrame | None = None,
) -> DataFrame:
    """Next favourite lists after ``commands``: one row per account.

    ``commands`` has ``seq, user_id, team, number, op``; commands of users
    missing from ``accounts`` are ignored.  ``kinds`` picks the lists to
    compute (``my_team`` for teams, ``my_player`` for players).  ``summary``
    may pass a precomputed :func:`command_summary`, as the streaming job does.
    """
    kinds = tuple(kinds)
    if summary is None:
        summary = command_summary(commands)
    if len(kinds) == 1:
        summary = summary.where(F.col("kind") == kinds[0])
    start = start_entries(accounts, kinds)
    merged = start.join(summary, list(KEYS), "full")
    survives = F.when(F.col("last_remove").isNull() & F.col("last_add").isNull(),
                      F.col("start_pos").isNotNull()).otherwise(
        F.col("last_add").isNotNull()
        & (F.col("last_remove").isNull() | (F.col("last_add") > F.col("last_remove")))
    )
    # Order: starting entries first (by place), then adds by seq.
    kept_start = F.col("last_remove").isNull() & F.col("start_pos").isNotNull()
    order_key = F.struct(
        F.when(kept_start, F.lit(0)).otherwise(F.lit(1)).alias("phase"),
        F.when(kept_start, F.col("start_pos").cast("long"))
        .otherwise(F.col("first_add_after")).alias("at"),
    )
    entries = merged.where(survives).select(
        "user_id", "kind", F.struct(order_key.alias("k"), "team", "item_no").alias("e")
    )
    # One list per user and kind, bounded by the distinct items a user keeps;
    # collect_list skips the nulls of the other kind.
    lists = entries.groupBy("user_id").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.col("e")))).alias(kind)
        for kind in kinds
    ])
    out = [F.col("user_id")]
    for kind in kinds:
        item_type = accounts.schema[LIST_OF_KIND[kind]].dataType
        if kind == TEAM_KIND:
            items = F.transform(kind, lambda e: e["team"])
        else:
            items = F.transform(
                kind, lambda e: F.struct(e["team"].alias("team"), e["item_no"].alias("number"))
            )
        out.append(F.coalesce(items, F.array().cast(item_type)).alias(LIST_OF_KIND[kind]))
    # Other columns of the account (its digest, an untouched list) pass through.
    base = accounts.drop(*[LIST_OF_KIND[k] for k in kinds])
    return base.join(lists, "user_id", "left").select(*base.columns, *out[1:])
