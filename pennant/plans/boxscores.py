"""Box scores: from a day's result page to decoded games and the game archive.

A box score page lists game titles ("N경기 (stadium)") and text blocks: a page
summary, then per game a score block followed by a pitcher block, or a single
rainout block.  All per-page logic (repairing blocks, pairing them into
records, attaching the nth stadium to the nth record) is written with Spark's
array functions over the page's own arrays, so it needs no shuffle and no
Python beyond the HTML parse.

Token layout of a record once the stadium is put first (t0):

* rainout: t2 is '우천취소' (rained out); t1 and t3 are the teams.
* otherwise: t4 team 1, t6 score 1, t7 team 2, t9 score 2; a draw when t6
  equals t9, else t11 is the winning and t14 the losing pitcher.  A save entry
  comes after t14 and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions.columns import split_ws, strict_int
from pennant.operators.html import parse_boxscores
from pennant.plans.pages import boxscore_pages

# First tokens of the blocks: win, loss, the repair placeholder and the
# "no record" pitcher marker; the rainout marker is a second token.
WIN = "승"
LOSS = "패"
PLACEHOLDER = "수정"
BEST = "Best"
RAINOUT = "우천취소"
# Tokens put in front of a pitcher block that starts with its loser.
REPAIR_PREFIX = (WIN, PLACEHOLDER, "(-)")

RECORD_TYPE = "array<struct<pos:int,stadium:string,tokens:array<string>,repaired:boolean>>"
DECODED_FIELDS = ("team1", "score1", "team2", "score2", "winner", "loser", "rainout")


def _stadium_expr(t: Column) -> Column:
    """Text after the first '(' up to a second '(', minus its last character."""
    idx = F.instr(t, "(")
    rest = F.when(idx > 0, F.substring(t, idx + 1, 1 << 30))
    piece = F.split_part(rest, F.lit("("), F.lit(1))
    return F.when(idx > 0, F.substring(piece, 1, F.char_length(piece) - 1))


def _box_pages(fetched_pages: DataFrame, day: Column | None = None) -> DataFrame:
    """Box score pages, optionally of one game date only, which the URL tells before any parse."""
    box = boxscore_pages(fetched_pages)
    return box if day is None else box.where(F.col("game_date") == day)


def _parsed_boxscores(fetched_pages: DataFrame, day: Column | None = None) -> DataFrame:
    """Box score pages with status 200, parsed into titles and token blocks."""
    pages = _box_pages(fetched_pages, day).where(F.col("http_status") == 200).select(
        "page_id", "league", "game_date", "fetched_at", "html"
    )
    parsed = parse_boxscores(pages)
    return parsed.select(
        "page_id", "league", "game_date", "fetched_at",
        F.col("parsed.titles").alias("titles"),
        F.transform("parsed.blocks", split_ws).alias("blocks"),
    )


def boxscore_stadiums(fetched_pages: DataFrame) -> DataFrame:
    p = _parsed_boxscores(fetched_pages)
    kept = F.slice("titles", 2, 1 << 30)
    return p.select("page_id", "league", "game_date", F.posexplode(kept).alias("pos", "title")).select(
        "page_id", "league", "game_date", "pos", _stadium_expr(F.col("title")).alias("stadium")
    )


def boxscore_tokens(fetched_pages: DataFrame) -> DataFrame:
    p = _parsed_boxscores(fetched_pages)
    return p.select("page_id", "league", "game_date", F.posexplode("blocks").alias("pos", "tokens"))


def _page_records(p: DataFrame) -> DataFrame:
    """Per page: ``records`` (stadium first in each) and a page-level ``error``.

    Each step is its own projection so that later lambdas read a column
    instead of re-evaluating the arrays they index into.
    """
    def needs_repair(b: Column, i: Column) -> Column:
        return (i >= 1) & F.coalesce(F.get(b, 0) == LOSS, F.lit(False))

    prefix = F.array(*map(F.lit, REPAIR_PREFIX))
    step1 = p.select(
        "page_id", "league", "game_date", "fetched_at", "titles",
        F.transform("blocks", lambda b, i: F.when(needs_repair(b, i), F.concat(prefix, b)).otherwise(b))
        .alias("fixed"),
        F.transform("blocks", needs_repair).alias("repaired"),
    )
    fixed, repaired = F.col("fixed"), F.col("repaired")

    def opens_pair(i: Column) -> Column:
        return F.coalesce(F.get(F.get(fixed, i), 0).isin(WIN, BEST), F.lit(False))

    def is_rainout(i: Column) -> Column:
        return F.coalesce(F.get(F.get(fixed, i), 1) == RAINOUT, F.lit(False))

    n = F.size(fixed)
    idx = F.when(n >= 2, F.sequence(F.lit(1), n - 1)).otherwise(F.array().cast("array<int>"))
    starts = F.filter(idx, lambda i: opens_pair(i) | is_rainout(i))
    records = F.transform(
        starts,
        lambda i: F.struct(
            F.when(opens_pair(i), F.concat(F.get(fixed, i - 1), F.get(fixed, i)))
            .otherwise(F.get(fixed, i)).alias("tokens"),
            F.get(repaired, i).alias("repaired"),
        ),
    )
    stadiums = F.transform(F.slice("titles", 2, 1 << 30), _stadium_expr)
    step2 = step1.select(
        "page_id", "league", "game_date", "fetched_at",
        records.alias("recs"), stadiums.alias("stadiums"),
    )
    paired = F.transform(
        F.slice("recs", 1, F.size("stadiums")),
        lambda r, i: F.struct(
            i.alias("pos"), F.get(F.col("stadiums"), i).alias("stadium"),
            F.concat(F.array(F.get(F.col("stadiums"), i)), r["tokens"]).alias("tokens"),
            r["repaired"].alias("repaired"),
        ),
    )
    surplus = F.size("stadiums") > F.size("recs")
    return step2.select(
        "page_id", "league", "game_date", "fetched_at",
        F.when(surplus, F.array().cast(RECORD_TYPE)).otherwise(paired).alias("records"),
        F.when(surplus, F.lit("stadium_surplus")).alias("error"),
    )


def _failed_pages(fetched_pages: DataFrame, day: Column | None = None) -> DataFrame:
    return _box_pages(fetched_pages, day).where(F.col("http_status") != 200).select(
        "page_id", "league", "game_date", "fetched_at",
        F.array().cast(RECORD_TYPE).alias("records"), F.lit("http_status").alias("error"),
    )


def page_records(fetched_pages: DataFrame, day: Column | None = None) -> DataFrame:
    """Every box score page with its records array and page-level error.

    ``day`` keeps only the pages of one game date, by their URL, so the others
    are never parsed.
    """
    return _page_records(_parsed_boxscores(fetched_pages, day)).unionByName(
        _failed_pages(fetched_pages, day)
    )


def _explode_records(pages: DataFrame) -> DataFrame:
    ok = pages.where(F.col("error").isNull()).select(
        "page_id", "league", "game_date", F.inline("records"), F.lit(None).cast("string").alias("error")
    )
    bad = pages.where(F.col("error").isNotNull()).select(
        "page_id", "league", "game_date", F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("stadium"), F.lit(None).cast("array<string>").alias("tokens"),
        F.lit(None).cast("boolean").alias("repaired"), "error",
    )
    return ok.unionByName(bad)


def boxscore_records(fetched_pages: DataFrame) -> DataFrame:
    return _explode_records(page_records(fetched_pages))


def decode_tokens(tokens: Column) -> Column:
    """Decode one record's tokens into a struct of game fields and an error."""
    def t(i: int) -> Column:
        return F.get(tokens, i)

    rainout = F.coalesce(t(2) == RAINOUT, F.lit(False))
    s1, s2 = strict_int(t(6)), strict_int(t(9))
    draw = t(6) == t(9)
    rain_ok = t(1).isNotNull() & t(3).isNotNull()
    game_ok = (
        t(4).isNotNull() & t(7).isNotNull() & s1.isNotNull() & s2.isNotNull()
        & (draw | (t(11).isNotNull() & t(14).isNotNull()))
    )
    ok = F.when(rainout, rain_ok).otherwise(game_ok)
    decided = ~rainout & ~F.coalesce(draw, F.lit(False))
    winner = F.when(decided & (t(11) != PLACEHOLDER), t(11))
    null_s, null_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    return F.when(
        ok,
        F.struct(
            F.when(rainout, t(1)).otherwise(t(4)).alias("team1"),
            F.when(rainout, null_i).otherwise(s1).alias("score1"),
            F.when(rainout, t(3)).otherwise(t(7)).alias("team2"),
            F.when(rainout, null_i).otherwise(s2).alias("score2"),
            winner.alias("winner"),
            F.when(decided, t(14)).alias("loser"),
            rainout.alias("rainout"),
            null_s.alias("error"),
        ),
    ).otherwise(
        F.struct(
            null_s.alias("team1"), null_i.alias("score1"), null_s.alias("team2"),
            null_i.alias("score2"), null_s.alias("winner"), null_s.alias("loser"),
            F.lit(None).cast("boolean").alias("rainout"), F.lit("bad_record").alias("error"),
        )
    )


DECODE_COLUMNS = (
    "page_id", "league", "game_date", "pos", "stadium", "team1", "score1", "team2", "score2",
    "winner", "loser", "rainout", "repaired", "error",
)


def decode_boxscores(records: DataFrame) -> DataFrame:
    d = decode_tokens(F.col("tokens"))
    fields = [d[f].alias(f) for f in DECODED_FIELDS]
    return records.select(
        "page_id", "league", "game_date", "pos", "stadium", *fields, "repaired",
        F.coalesce(F.col("error"), d["error"]).alias("error"),
    ).select(*DECODE_COLUMNS)


# --- game archive ---------------------------------------------------------------

ARCHIVE_COLUMNS = (
    "league", "game_date", "pos", "stadium", "team1", "score1", "team2", "score2",
    "pitcher1", "pitcher2", "rainout", "repaired", "page_id",
)
_GAME = (
    "struct<pos:int,stadium:string,team1:string,score1:int,team2:string,score2:int,"
    "winner:string,loser:string,rainout:boolean,repaired:boolean,error:string>"
)


def decode_pages(pages: DataFrame) -> DataFrame:
    """Page records decoded in place; ``ok`` when the page and all records are clean."""
    def decode(r: Column) -> Column:
        d = decode_tokens(r["tokens"])
        return F.struct(
            r["pos"].alias("pos"), r["stadium"].alias("stadium"),
            *[d[f].alias(f) for f in DECODED_FIELDS], r["repaired"].alias("repaired"),
            d["error"].alias("error"),
        )

    games = F.transform("records", decode)
    return pages.select(
        "page_id", "league", "game_date", "fetched_at", games.alias("games"),
        (F.col("error").isNull() & ~F.exists(games, lambda g: g["error"].isNotNull())).alias("ok"),
    )


def choose_archive_pages(page_recs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """The page to archive for each (league, date) not in the ledger yet.

    The chosen page is the newest (``fetched_at``, then ``page_id``) clean
    page of the day.  A date without a clean page fails: it is absent here,
    gets neither games nor a ledger entry, and a later run tries it again.  A
    clean page without records is an archived day without games.
    """
    pages = page_recs.where(F.col("game_date").isNotNull())
    if ledger is not None:
        pages = pages.join(ledger.select("league", "game_date"), ["league", "game_date"], "left_anti")
    return newest_clean_pages(decode_pages(pages))


def newest_clean_pages(decoded: DataFrame) -> DataFrame:
    """The newest page of each (league, date) among the pages that decoded without an error."""
    return decoded.where("ok").groupBy("league", "game_date").agg(
        F.max_by(F.struct("page_id", "games"), F.struct("fetched_at", "page_id")).alias("c")
    )


def _aligned(g: DataFrame) -> list:
    decided = (
        (~F.col("rainout")) & (F.col("score1") != F.col("score2"))
        & F.col("winner").isNotNull() & F.col("loser").isNotNull()
    )
    first_won = F.col("score1") > F.col("score2")
    return [
        "pos", "stadium", "team1", "score1", "team2", "score2",
        F.when(decided, F.when(first_won, F.col("winner")).otherwise(F.col("loser"))).alias("pitcher1"),
        F.when(decided, F.when(first_won, F.col("loser")).otherwise(F.col("winner"))).alias("pitcher2"),
        "rainout", "repaired",
    ]


def archived_games(chosen: DataFrame) -> DataFrame:
    """Games of the chosen pages with pitchers aligned to team 1 and team 2."""
    g = chosen.select("league", "game_date", F.col("c.page_id").alias("page_id"),
                      F.explode("c.games").alias("g")).select("league", "game_date", "page_id", "g.*")
    return g.select("league", "game_date", *_aligned(g), "page_id")


def archive_plan(page_recs: DataFrame, ledger: DataFrame | None = None
                 ) -> tuple[DataFrame, DataFrame]:
    """Games to archive and the ledger entries to add, for dates not yet archived."""
    chosen = choose_archive_pages(page_recs, ledger)
    return archived_games(chosen), chosen.select("league", "game_date")


def game_outcomes(chosen: DataFrame) -> DataFrame:
    """Every archived day with its games, outcome labels and the day's game count.

    Works on one row per archived day (its chosen page and games), so the
    count is the size of the day's list and no join is needed; a day without
    games gives one row of nulls with a count of 0.
    """
    days = chosen.select(
        "league", "game_date", F.size("c.games").cast("long").alias("games_that_day"),
        F.explode_outer("c.games").alias("g"),
    ).select("league", "game_date", "games_that_day", "g.*")
    return _board(days.select("league", "game_date", *_aligned(days), "games_that_day"))


def _board(games: DataFrame) -> DataFrame:
    outcome = (
        F.when(F.col("rainout"), F.lit("rainout"))
        .when(F.col("score1") == F.col("score2"), F.lit("draw"))
        .when(F.col("score1") > F.col("score2"), F.lit("team1_win"))
        .when(F.col("score1") < F.col("score2"), F.lit("team2_win"))
    )
    return games.select(
        "league", "game_date", "pos", "stadium", "team1", "score1", "team2", "score2",
        "pitcher1", "pitcher2", outcome.alias("outcome"), "games_that_day",
    )


def stored_games_per_day(ledger: DataFrame, games: DataFrame) -> DataFrame:
    """:func:`games_per_day` of an archive's ledger and games."""
    counts = games.groupBy("league", "game_date").agg(F.count("*").alias("games"))
    return ledger.join(counts, ["league", "game_date"], "left").select(
        "league", "game_date", F.coalesce("games", F.lit(0)).cast("long").alias("games")
    )


def stored_game_outcomes(ledger: DataFrame, games: DataFrame) -> DataFrame:
    """:func:`game_outcomes` of an archive's ledger and games."""
    days = stored_games_per_day(ledger, games).withColumnRenamed("games", "games_that_day")
    return _board(days.join(games, ["league", "game_date"], "left"))


def games_per_day(chosen: DataFrame) -> DataFrame:
    """Archived games per league day, rainouts included; 0 for a day without games."""
    return chosen.select("league", "game_date", F.size("c.games").cast("long").alias("games"))


def games_on_date(games: DataFrame, as_of: str, step: int = 0, anchor: str | None = None
                  ) -> DataFrame:
    """Archived games of ``anchor + step`` days; anchor defaults to the day before ``as_of``.

    ``has_next`` holds when the shown day is more than one day before ``as_of``.
    """
    as_of_d = F.to_date(F.lit(as_of))
    anchor_d = F.to_date(F.lit(anchor)) if anchor else F.date_sub(as_of_d, 1)
    shown = F.date_add(anchor_d, step)
    return games.where(F.col("game_date") == shown).select(
        "league", "game_date", "pos", "stadium", "team1", "score1", "team2", "score2",
        "pitcher1", "pitcher2", shown.alias("shown_date"),
        (F.datediff(as_of_d, shown) > 1).alias("has_next"),
    )


def missing_dates(leagues: DataFrame, ledger: DataFrame, first_day: str, last_day: str
                  ) -> DataFrame:
    """League days of the season that the archive does not hold yet."""
    days = F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)), F.expr("interval 1 day"))
    wanted = leagues.select("league").distinct().select("league", F.explode(days).alias("game_date"))
    return wanted.join(ledger.select("league", "game_date"), ["league", "game_date"], "left_anti")
