"""Game results seen from the requests, users and pages that ask for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.functions.columns import local_game_date

_SHOWN_GAME = ("pos", "stadium", "team1", "score1", "team2", "score2", "pitcher1", "pitcher2", "rainout")
_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


# --- requests of the page that shows a past day -----------------------------------

def requested_days(match_requests: DataFrame) -> DataFrame:
    """The day that each request asks for: ``seq, league, shown_date, has_next``.

    'prev' and 'next' turn one day from the date on the visitor's page, which
    is the text of ``now_date`` up to its first space and null if that is no
    date.  Any other button shows the day before the request's own day.
    ``has_next`` tells whether the next day is over as well.
    """
    today = local_game_date("ts")
    text = F.substring_index("now_date", " ", 1)
    on_page = F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-M-d"))
    shown = (
        F.when(F.col("button") == "prev", F.date_sub(on_page, 1))
        .when(F.col("button") == "next", F.date_add(on_page, 1))
        .otherwise(F.date_sub(today, 1))
    )
    return match_requests.select("seq", "league", shown.alias("shown_date"), (F.datediff(today, shown) > 1).alias("has_next"))


def answer_requests(requested: DataFrame, ledger: DataFrame, games: DataFrame) -> DataFrame:
    """Each request with the archived games of its day and whether the archive holds that day."""
    listed = games.groupBy("league", "game_date").agg(F.array_sort(F.collect_list(F.struct(*_SHOWN_GAME))).alias("games"))
    days = ledger.join(listed, ["league", "game_date"], "left").select(
        "league", F.col("game_date").alias("shown_date"), F.lit(True).alias("archived"), "games")
    status = F.when(F.col("shown_date").isNull(), F.lit("bad_date")).when(F.col("archived"), F.lit("archived")).otherwise(F.lit("missing"))
    no_games = F.array().cast(listed.schema["games"].dataType)
    return requested.join(days, ["league", "shown_date"], "left").select(
        "seq", "league", "shown_date", "has_next", status.alias("status"), F.coalesce("games", no_games).alias("games"))


# --- scoreboard against archive ---------------------------------------------------

def reconcile_games(latest: DataFrame, ledger: DataFrame, games: DataFrame) -> DataFrame:
    """Every game of the scoreboard and the archive, paired, with each gap or conflict named.

    Within a league day the nth scoreboard game of two teams pairs with the nth
    archived one, so the games of a doubleheader pair in order.
    """
    match = ["league", "game_date", "away_team", "home_team", "nth"]
    nth = F.row_number().over(Window.partitionBy(*match[:-1]).orderBy("pos")).alias("nth")
    board = latest.select(
        *match[:-1], nth, F.col("pos").alias("board_pos"), "state",
        F.col("away_score").alias("board_away_score"), F.col("home_score").alias("board_home_score"))
    archived = games.withColumnsRenamed({"team1": "away_team", "team2": "home_team"}).select(
        *match[:-1], nth, F.col("pos").alias("archive_pos"),
        F.col("score1").alias("archive_away_score"), F.col("score2").alias("archive_home_score"), "rainout")
    paired = board.join(archived, match, "full").join(
        ledger.select("league", "game_date", F.lit(True).alias("day_archived")), ["league", "game_date"], "left")
    same_scores = (F.col("board_away_score") == F.col("archive_away_score")) & (F.col("board_home_score") == F.col("archive_home_score"))
    agrees = F.when(F.col("rainout"), F.col("state") == "cancelled").otherwise((F.col("state") == "final") & same_scores)
    status = (
        F.when(F.col("board_pos").isNull(), F.lit("only_archive"))
        .when(F.col("archive_pos").isNull(), F.when(F.col("day_archived"), F.lit("only_scoreboard")).otherwise(F.lit("day_not_archived")))
        .when(F.col("state").isin("scheduled", "live"), F.lit("not_final"))
        .when(agrees, F.lit("match")).otherwise(F.lit("differs"))
    )
    return paired.select(
        *match[:-1], "board_pos", "archive_pos", "state", "board_away_score", "board_home_score",
        "archive_away_score", "archive_home_score", "rainout", status.alias("status"))


# --- results of favourite teams -----------------------------------------------------

def newest_results(teams: DataFrame, games: DataFrame) -> DataFrame:
    """Each team with its newest archived game, told from its own side; nulls without one."""
    def side(own: int, other: int):
        return F.struct(
            F.col(f"team{own}").alias("team"), F.col(f"team{other}").alias("opponent"),
            F.col(f"score{own}").alias("team_score"), F.col(f"score{other}").alias("opponent_score"))

    sides = games.select("league", "game_date", "pos", "rainout", F.inline(F.array(side(1, 2), side(2, 1))))
    score, against = F.col("team_score"), F.col("opponent_score")
    outcome = (
        F.when(F.col("rainout"), F.lit("rainout")).when(score > against, F.lit("win"))
        .when(score < against, F.lit("loss")).when(score == against, F.lit("draw"))
    )
    told = F.struct("game_date", "opponent", "team_score", "opponent_score", outcome.alias("outcome"))
    newest = sides.groupBy("league", "team").agg(F.max_by(told, F.struct("game_date", "pos")).alias("game"))
    return teams.select("team", "league").join(newest, ["league", "team"], "left").select("team", "league", "game.*")


def favorite_team_results(snapshot: DataFrame, results: DataFrame) -> DataFrame:
    """Every favourite team of every user beside the team's newest result.

    ``results`` has one row per team, so only its size decides how it is
    joined; the users of a popular team are never gathered.
    """
    listed = snapshot.select("user_id", F.posexplode("my_team").alias("pos", "team"))
    return listed.join(results, "team", "left").select(
        "user_id", "pos", "team", "league", "game_date", "opponent", "team_score", "opponent_score", "outcome")


# --- standings computed from results ------------------------------------------------

def standings_by_day(ledger: DataFrame, games: DataFrame) -> DataFrame:
    """Each league's standings after every archived day, from the results up to that day; rainouts count for nothing.

    Teams are ranked by their share of wins among decided games, equal shares
    alike and teams without a decided game last.  The totals of a day are added
    up per team first, so the windows hold a row for each day or team.
    """
    def side(own: int, other: int):
        score, against = F.col(f"score{own}"), F.col(f"score{other}")
        return F.struct(F.col(f"team{own}").alias("team"), *[
            F.coalesce(test.cast("int"), F.lit(0)).alias(name) for name, test in (("wins", score > against), ("losses", score < against), ("draws", score == against))])

    totals = ("wins", "losses", "draws")
    played = games.where(~F.col("rainout")).select("league", "game_date", F.inline(F.array(side(1, 2), side(2, 1))))
    by_day = played.groupBy("league", "team", "game_date").agg(*[F.sum(c).alias(c) for c in totals])
    first = by_day.groupBy("league", "team").agg(F.min("game_date").alias("first_day"))
    days = ledger.select("league", "game_date").join(first, "league").where(F.col("game_date") >= F.col("first_day"))
    so_far = Window.partitionBy("league", "team").orderBy("game_date")
    table = days.join(by_day, ["league", "team", "game_date"], "left").select(
        "league", "game_date", "team", *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).cast("int").alias(c) for c in totals])
    decided = F.col("wins") + F.col("losses")
    table = table.withColumn("wpct", F.when(decided > 0, F.col("wins") / decided))
    day = Window.partitionBy("league", "game_date")
    best = F.struct(F.coalesce("wpct", F.lit(-1.0)), "wins", -F.col("losses"))
    leader = F.max_by(F.struct("wins", "losses"), best).over(day)
    behind = ((leader["wins"] - F.col("wins")) + (F.col("losses") - leader["losses"])) / 2
    return table.select(
        "league", "game_date", "team", F.rank().over(day.orderBy(F.col("wpct").desc_nulls_last())).alias("rank"),
        (decided + F.col("draws")).alias("games"), *totals, behind.alias("games_behind"), "wpct")
