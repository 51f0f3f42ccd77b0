"""Accounts and favourites: batch forms of signup, deletion, login and list updates.

The account table is a keyed snapshot; every job reads one snapshot and a
table of commands and returns the next snapshot (and, where useful, a row per
command saying what happened to it).  Snapshots are never written over their
input: writers put each one in a new folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions.columns import sha256_hex, strip_ws
from pennant.operators.favorites import PLAYER_KIND, TEAM_KIND, apply_favorites, command_summary

MIN_PASSWORD_LENGTH = 6
TEAM_LIST = "my_team"
PLAYER_LIST = "my_player"
ACCOUNT_COLUMNS = ("user_id", "digest", TEAM_LIST, PLAYER_LIST)


def distinct_by_seq(df: DataFrame) -> DataFrame:
    """One row per seq; rows sharing a seq are redelivered copies."""
    return df.dropDuplicates(["seq"])


def signup_rule(min_length: int = MIN_PASSWORD_LENGTH):
    """The first failing form rule of a signup, or null when all pass."""
    def empty(c):
        return F.col(c).isNull() | (F.col(c) == "")

    return (
        F.when(empty("user_id") | empty("password") | empty("confirmation"), F.lit("empty"))
        .when(F.length("password") < min_length, F.lit("short"))
        .when(F.col("password") != F.col("confirmation"), F.lit("mismatch"))
    )


def validate_signups(signups: DataFrame, min_length: int = MIN_PASSWORD_LENGTH) -> DataFrame:
    return distinct_by_seq(signups).select("seq", "user_id", signup_rule(min_length).alias("rule"))


def credential_digest(signups: DataFrame) -> DataFrame:
    """Password replaced by its hex SHA-256; the plaintext never leaves this step."""
    return distinct_by_seq(signups).select("seq", "user_id", sha256_hex("password").alias("digest"))


def _creating_signups(accounts: DataFrame, signups: DataFrame) -> DataFrame:
    """The signup that creates each new account: first valid one of a new id."""
    valid = distinct_by_seq(signups).where(signup_rule().isNull())
    first = valid.groupBy("user_id").agg(
        F.min_by(F.struct("seq", sha256_hex("password").alias("digest")), F.col("seq")).alias("s")
    )
    return first.join(accounts.select("user_id"), "user_id", "left_anti").select(
        "user_id", F.col("s.seq").alias("seq"), F.col("s.digest").alias("digest")
    )


def register_accounts(accounts: DataFrame, signups: DataFrame) -> DataFrame:
    """Next snapshot: every account plus one per new id with a valid signup."""
    schema = accounts.schema
    new = _creating_signups(accounts, signups).select(
        "user_id", "digest",
        F.array().cast(schema[TEAM_LIST].dataType).alias(TEAM_LIST),
        F.array().cast(schema[PLAYER_LIST].dataType).alias(PLAYER_LIST),
    )
    return accounts.select(*ACCOUNT_COLUMNS).unionByName(new)


def signup_outcomes(accounts: DataFrame, signups: DataFrame) -> DataFrame:
    """Per distinct signup: its failing rule, 'created' or 'duplicate'."""
    created = _creating_signups(accounts, signups).select("seq", F.lit(True).alias("creates"))
    checked = validate_signups(signups)
    return checked.join(created, "seq", "left").select(
        "seq", "user_id",
        F.coalesce(
            F.col("rule"),
            F.when(F.col("creates"), F.lit("created")).otherwise(F.lit("duplicate")),
        ).alias("result"),
    )


def deletions(auth_requests: DataFrame) -> DataFrame:
    return auth_requests.where(F.col("action") == "delete")


def delete_accounts(accounts: DataFrame, auth_requests: DataFrame) -> DataFrame:
    """Next snapshot without the deleted accounts (and so their favourites)."""
    gone = deletions(auth_requests).select("user_id")
    return accounts.join(gone, "user_id", "left_anti").select(*ACCOUNT_COLUMNS)


def deletion_outcomes(accounts: DataFrame, auth_requests: DataFrame) -> DataFrame:
    """Per delete request: true for the first request of an existing id."""
    reqs = deletions(auth_requests).select("seq", "user_id")
    first = reqs.groupBy("user_id").agg(F.min("seq").alias("first_seq")).join(
        accounts.select("user_id"), "user_id", "left_semi"
    )
    return reqs.join(first, "user_id", "left").select(
        "seq", "user_id", F.coalesce(F.col("seq") == F.col("first_seq"), F.lit(False)).alias("deleted")
    )


def replay_accounts(accounts: DataFrame, signups: DataFrame, auth_requests: DataFrame,
                    fav_commands: DataFrame) -> DataFrame:
    """The account table after all signups, deletions and favourite clicks in ``seq`` order.

    An id can be deleted and registered again, so an account has lifetimes; only
    the last one shows at the end.  It begins with the first valid signup after
    the id's last deletion, or stands since ``accounts`` if the id was never
    deleted.  Clicks before that signup belong to earlier lifetimes.  At equal
    ``seq`` a signup comes first, then a deletion, then a click.  Redelivered
    rows change nothing.  ``created_seq`` is the signup's seq, null for accounts
    that stand since the start.
    """
    deleted = deletions(auth_requests).groupBy("user_id").agg(F.max("seq").alias("deleted_seq"))
    standing = accounts.join(deleted, "user_id", "left_anti")
    valid = signups.where(signup_rule().isNull()).select("user_id", "seq", "password")
    after = valid.join(deleted, "user_id", "left").where(F.col("deleted_seq").isNull() | (F.col("seq") > F.col("deleted_seq")))
    created = (
        after.groupBy("user_id").agg(F.min_by(F.struct("seq", sha256_hex("password").alias("digest")), "seq").alias("s"))
        .join(standing.select("user_id"), "user_id", "left_anti")
        .select("user_id", F.col("s.digest").alias("digest"), F.col("s.seq").alias("created_seq"))
    )
    no_items = {c: F.array().cast(accounts.schema[c].dataType) for c in (TEAM_LIST, PLAYER_LIST)}
    start = standing.select(*ACCOUNT_COLUMNS, F.lit(None).cast("long").alias("created_seq")).unionByName(
        created.withColumns(no_items))
    summary = command_summary(fav_commands, since=created.select("user_id", "created_seq"))
    return apply_favorites(start, None, summary=summary).select(*ACCOUNT_COLUMNS, "created_seq")


def login_audit(auth_requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per login attempt: whether id and password digest both match an account."""
    logins = auth_requests.where(F.col("action") == "login").select("seq", "user_id", "password")
    return logins.join(accounts.select("user_id", "digest"), "user_id", "left").select(
        "seq", "user_id",
        F.coalesce(F.col("digest") == sha256_hex("password"), F.lit(False)).alias("success"),
    )


# --- favourites ---------------------------------------------------------------

def favorites_of(accounts: DataFrame) -> DataFrame:
    """Both favourite lists as ordered rows; a missing list gives no rows."""
    teams = accounts.select(
        "user_id", F.lit("team").alias("kind"),
        F.posexplode(TEAM_LIST).alias("pos", "team"),
    ).select("user_id", "kind", "pos", "team", F.lit(None).cast("string").alias("number"))
    players = accounts.select(
        "user_id", F.lit("player").alias("kind"),
        F.posexplode(PLAYER_LIST).alias("pos", "item"),
    ).select("user_id", "kind", "pos", "item.team", "item.number")
    return teams.unionByName(players)


def _list_sizes() -> list[Column]:
    return [
        F.coalesce(F.array_size(TEAM_LIST), F.lit(0)).alias("team_count"),
        F.coalesce(F.array_size(PLAYER_LIST), F.lit(0)).alias("player_count"),
    ]


def favorite_counts(accounts: DataFrame) -> DataFrame:
    return accounts.select("user_id", *_list_sizes())


def apply_team_favorites(accounts: DataFrame, fav_commands: DataFrame) -> DataFrame:
    return apply_favorites(accounts, fav_commands, kinds=(TEAM_KIND,)).select("user_id", TEAM_LIST)


def apply_player_favorites(accounts: DataFrame, fav_commands: DataFrame) -> DataFrame:
    return apply_favorites(accounts, fav_commands, kinds=(PLAYER_KIND,)).select(
        "user_id", PLAYER_LIST
    )


def apply_all_favorites(accounts: DataFrame, fav_commands: DataFrame) -> DataFrame:
    """Next account snapshot after a log of favourite commands (both lists in one pass)."""
    return apply_favorites(accounts, fav_commands).select(*ACCOUNT_COLUMNS)


def favorite_flags(fav_commands: DataFrame, accounts: DataFrame) -> DataFrame:
    """Whether each viewed (user, team, number) is among the user's favourites.

    The join runs on the single favourite, so a user with many views neither
    fills one task nor carries the whole list to each view.
    """
    views = fav_commands.select("user_id", "team", "number").distinct()
    # A team has no number; a player without one cannot be viewed.
    listed = favorites_of(accounts).where(
        F.when(F.col("kind") == "team", F.col("team").isNotNull()).otherwise(F.col("number").isNotNull())
    ).select("user_id", "team", "number").distinct()
    v, f = views.alias("v"), listed.alias("f")
    same = (
        (F.col("v.user_id") == F.col("f.user_id"))
        & F.col("v.team").eqNullSafe(F.col("f.team"))
        & F.col("v.number").eqNullSafe(F.col("f.number"))
    )
    return v.join(f, same, "left").select(
        "v.user_id", "v.team", "v.number", F.col("f.user_id").isNotNull().alias("is_favorite")
    )


def favorite_player_details(accounts: DataFrame, players: DataFrame) -> DataFrame:
    """Each favourite player resolved to roster details; stale entries keep nulls."""
    favs = accounts.select("user_id", F.posexplode(PLAYER_LIST).alias("pos", "item")).select(
        "user_id", "pos", "item.team", "item.number"
    )
    roster = players.select("team", "number", strip_ws("name").alias("name"), "position")
    return favs.join(roster, ["team", "number"], "left").select(
        "user_id", "pos", "team", "number", "name", "position"
    )


def mypage_favorites(snapshot: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Every user's favourites page rows with team and player details and counts.

    Both lists and their sizes come from one pass over the snapshot.
    """
    no_number = F.lit(None).cast("string").alias("number")
    entries = F.concat(
        F.transform(F.coalesce(TEAM_LIST, F.array()), lambda team, pos: F.struct(
            F.lit("team").alias("kind"), pos.alias("pos"), team.alias("team"), no_number)),
        F.transform(F.coalesce(PLAYER_LIST, F.array()), lambda item, pos: F.struct(
            F.lit("player").alias("kind"), pos.alias("pos"), item["team"].alias("team"), item["number"].alias("number"))),
    )
    listed = snapshot.select("user_id", *_list_sizes(), F.explode(entries).alias("entry")).select("*", "entry.*")
    roster = players.select(
        F.col("team").alias("roster_team"), F.col("number").alias("roster_number"), strip_ws("name").alias("name"), "position"
    )
    facts = teams.select(F.col("team").alias("known_team"), "team_fullname", "league")
    is_team = F.col("kind") == "team"
    # A stale entry (no such player on the roster) looks up no team, so its league stays null too.
    wanted_team = F.when(is_team | F.col("roster_team").isNotNull(), F.col("team"))
    return (
        listed.join(roster, (F.col("team") == F.col("roster_team")) & (F.col("number") == F.col("roster_number")), "left")
        .withColumn("wanted_team", wanted_team)
        .join(facts, F.col("wanted_team") == F.col("known_team"), "left")
        .select(
            "user_id", "kind", "pos", "team", "number", F.when(is_team, F.col("team_fullname")).alias("team_fullname"),
            "league", "name", "position", "team_count", "player_count",
        )
    )
