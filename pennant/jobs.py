"""Runnable jobs: each reads the league tables under ``data_dir`` and returns a DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet file per
table (``teams.parquet``, ``fetched_pages.parquet`` and so on).  Jobs that
store results write them under the cluster's shared folder and return what
they stored or computed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.functions import columns as C
from pennant.operators.scaling import first_match as _first_match
from pennant.operators.scaling import metrics_long, minmax_scale
from pennant.plans import accounts, boxscores, fans, forecast, home_page, imports, profiles, rankings, results, scoreboard, teams
from pennant.plans.pages import boxscore_pages
from pennant.sources import archive, profile_store, sinks, storage
from pennant.sources.storage import run_dir
from pennant.sources.tables import read_table

# Team metrics scaled as stored (no turning), in table order.
TEAM_STORED_METRICS = (
    "avg", "wpct", "ops", "sv", "era", "whip", "runs", "runs_allowed", "hr", "sb", "errors",
)
# Team metrics of the radar chart as stored, in axis order.
TEAM_CHART_STORED = ("avg", "wpct", "ops", "sv", "era", "whip")


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# --- profiles ---------------------------------------------------------------

def team_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.team_profile(_t(spark, data_dir, "team_seasons"))


def season_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.season_baseline(_t(spark, data_dir, "team_seasons"))


def pitcher_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.pitcher_profile(_t(spark, data_dir, "pitcher_seasons"))


def hitter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.hitter_profile(_t(spark, data_dir, "hitter_seasons"))


def defense_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.defense_profile(_t(spark, data_dir, "fielder_seasons"))


def player_profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.player_profile_lookup(
        _t(spark, data_dir, "players"),
        _t(spark, data_dir, "teams"),
        profiles.pitcher_profile(_t(spark, data_dir, "pitcher_seasons")),
        profiles.hitter_profile(_t(spark, data_dir, "hitter_seasons")),
        profiles.defense_profile(_t(spark, data_dir, "fielder_seasons")),
    )


def player_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.player_trend(pitcher_profile(spark, data_dir), hitter_profile(spark, data_dir), defense_profile(spark, data_dir))


def import_seasons(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check all season statistics and write each table, parted into clean rows and a quarantine.

    Returns every row's ``source, row_id`` and ``problem``, null for clean rows.
    """
    out = out_dir or run_dir(spark, "season_imports")
    tables = {name: _t(spark, data_dir, name) for name in imports.SEASON_KEYS}
    sinks.publish(spark, out, imports.check_all_seasons(tables, _t(spark, data_dir, "teams")), partition_by=("status",))
    problems = [
        sinks.read_published(spark, out, name).select(F.lit(name).alias("source"), "row_id", "problem") for name in tables
    ]
    return reduce(DataFrame.unionByName, problems)


def minmax_scale_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    ts = _t(spark, data_dir, "team_seasons")
    return minmax_scale(
        ts.select("row_id", "league", "team", "season", *TEAM_STORED_METRICS),
        TEAM_STORED_METRICS,
    )


def reciprocal_team_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    ts = _t(spark, data_dir, "team_seasons")
    return ts.select("row_id", C.reciprocal("era").alias("inv_era"),
                     C.reciprocal("whip").alias("inv_whip"))


def negate_pitcher_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    ps = _t(spark, data_dir, "pitcher_seasons")
    return ps.withColumns({m: C.negate(m) for m in profiles.PITCHER_NEGATED})


def expand_hitter_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    hs = _t(spark, data_dir, "hitter_seasons")
    return hs.select("row_id", "name", C.expand_season("season").alias("season"), "team", "league")


def team_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    ts = _t(spark, data_dir, "team_seasons")
    return metrics_long(ts, ["row_id", "league", "team", "season"], TEAM_CHART_STORED)


def first_pitcher_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ps = _t(spark, data_dir, "pitcher_seasons")
    return _first_match(ps, ["league", "team", "name", "season"])


def qualified_pitchers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.qualified_pitchers(_t(spark, data_dir, "pitcher_seasons"))


# --- teams and rosters -------------------------------------------------------

def team_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.team_trend(_t(spark, data_dir, "team_seasons"))


def enrich_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.enrich_team(_t(spark, data_dir, "team_seasons"), _t(spark, data_dir, "teams"))


def team_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.team_page(_t(spark, data_dir, "teams"), _t(spark, data_dir, "team_seasons"))


def player_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.player_lookup(_t(spark, data_dir, "players"))


def team_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.team_roster(_t(spark, data_dir, "players"))


def player_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.player_card(_t(spark, data_dir, "players"), _t(spark, data_dir, "teams"))



# --- accounts and favourites ---------------------------------------------------

def validate_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.validate_signups(_t(spark, data_dir, "signups"))


def credential_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.credential_digest(_t(spark, data_dir, "signups"))


def register_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.register_accounts(
        _t(spark, data_dir, "account_docs"), _t(spark, data_dir, "signups")
    )


def signup_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate a batch of signups, write the next account table and the outcomes."""
    out = out_dir or run_dir(spark, "signup_batch")
    docs, signups = _t(spark, data_dir, "account_docs"), _t(spark, data_dir, "signups")
    sinks.publish(spark, out, {
        "accounts": accounts.register_accounts(docs, signups),
        "outcomes": accounts.signup_outcomes(docs, signups),
    })
    return sinks.read_published(spark, out, "outcomes")


def delete_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.delete_accounts(
        _t(spark, data_dir, "account_docs"), _t(spark, data_dir, "auth_requests")
    )


def account_deletion_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Apply delete requests, write the next account table and a row per request."""
    out = out_dir or run_dir(spark, "account_deletion_batch")
    docs, reqs = _t(spark, data_dir, "account_docs"), _t(spark, data_dir, "auth_requests")
    sinks.publish(spark, out, {
        "accounts": accounts.delete_accounts(docs, reqs),
        "outcomes": accounts.deletion_outcomes(docs, reqs),
    })
    return sinks.read_published(spark, out, "outcomes")


def account_replay(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay signups, deletions and favourite clicks; write and return the final account table."""
    out = out_dir or run_dir(spark, "account_replay")
    sinks.publish(spark, out, {"accounts": accounts.replay_accounts(
        *(_t(spark, data_dir, name) for name in ("account_docs", "signups", "auth_requests", "fav_commands")))})
    return sinks.read_published(spark, out, "accounts")


def login_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.login_audit(
        _t(spark, data_dir, "auth_requests"), _t(spark, data_dir, "account_docs")
    )


def favorites_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.favorites_of(_t(spark, data_dir, "account_docs"))


def favorite_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.favorite_counts(_t(spark, data_dir, "account_docs"))


def favorite_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.favorite_flags(
        _t(spark, data_dir, "fav_commands"), _t(spark, data_dir, "account_docs")
    )


def favorite_player_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.favorite_player_details(
        _t(spark, data_dir, "account_docs"), _t(spark, data_dir, "players")
    )


def apply_team_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.apply_team_favorites(
        _t(spark, data_dir, "account_docs"), _t(spark, data_dir, "fav_commands")
    )


def apply_player_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.apply_player_favorites(
        _t(spark, data_dir, "account_docs"), _t(spark, data_dir, "fav_commands")
    )


def favorites_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the whole favourite command log and write the next snapshot."""
    out = out_dir or run_dir(spark, "favorites_batch")
    snapshot = accounts.apply_all_favorites(
        _t(spark, data_dir, "account_docs"), _t(spark, data_dir, "fav_commands")
    )
    sinks.publish(spark, out, {"accounts": snapshot})
    return sinks.read_published(spark, out, "accounts")


def fan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return fans.fan_history(_t(spark, data_dir, "account_docs"), _t(spark, data_dir, "fav_commands"))


def mypage_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = accounts.apply_all_favorites(
        _t(spark, data_dir, "account_docs"), _t(spark, data_dir, "fav_commands")
    )
    return accounts.mypage_favorites(
        snapshot, _t(spark, data_dir, "teams"), _t(spark, data_dir, "players")
    )


# --- scoreboards -------------------------------------------------------------------

def scoreboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoreboard.scoreboard_cards(_t(spark, data_dir, "fetched_pages"))


def scoreboard_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoreboard.scoreboard_rows(_t(spark, data_dir, "fetched_pages"))


def scoreboard_latest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the latest state of every scoreboard game as a table and return it."""
    out = out_dir or run_dir(spark, "scoreboard_latest")
    latest = scoreboard.scoreboard_latest(_t(spark, data_dir, "fetched_pages"))
    sinks.publish_table(spark, latest, f"{out}/latest")
    return sinks.read_published(spark, f"{out}/latest")


def game_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoreboard.game_timeline(scoreboard.scoreboard_rows(_t(spark, data_dir, "fetched_pages")))


def _latest_games(spark: SparkSession, data_dir: str, latest_root: str | None) -> DataFrame:
    """The table that :func:`scoreboard_latest` stored under ``latest_root``, or else the same rows from all pages."""
    if latest_root:
        return sinks.read_published(spark, f"{latest_root}/latest")
    return scoreboard.scoreboard_latest(_t(spark, data_dir, "fetched_pages"))


def game_outcome(spark: SparkSession, data_dir: str, latest_root: str | None = None) -> DataFrame:
    return scoreboard.game_outcome(_latest_games(spark, data_dir, latest_root))


# --- standings and ranks --------------------------------------------------------------

def standings_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.standings_cells(_t(spark, data_dir, "fetched_pages"))


def standings_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.standings_rows(rankings.standings_cells(_t(spark, data_dir, "fetched_pages")))


def standings_latest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each league's current standings and return them."""
    out = out_dir or run_dir(spark, "standings_latest")
    pages = _t(spark, data_dir, "fetched_pages")
    latest = rankings.standings_latest(rankings.standings_rows(rankings.standings_cells(pages)))
    sinks.publish_table(spark, latest, f"{out}/standings")
    return sinks.read_published(spark, f"{out}/standings")


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.rank_series(_t(spark, data_dir, "rank_history"), _t(spark, data_dir, "fetched_pages"))


def union_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir)


def mean_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.mean_rank(_series(spark, data_dir))


def rank_predicted_vs_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.rank_predicted_vs_current(rankings.mean_rank(_series(spark, data_dir)))


def rank_history_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.rank_history_series(rankings.mean_rank(_series(spark, data_dir)))


def rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.rank_shift(rankings.mean_rank(_series(spark, data_dir)))


# --- box scores and the game archive ------------------------------------------------------

def boxscore_stadiums(spark: SparkSession, data_dir: str) -> DataFrame:
    return boxscores.boxscore_stadiums(_t(spark, data_dir, "fetched_pages"))


def boxscore_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return boxscores.boxscore_tokens(_t(spark, data_dir, "fetched_pages"))


def boxscore_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return boxscores.boxscore_records(_t(spark, data_dir, "fetched_pages"))


def decode_boxscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return boxscores.decode_boxscores(boxscores.boxscore_records(_t(spark, data_dir, "fetched_pages")))


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    box = boxscore_pages(_t(spark, data_dir, "fetched_pages"))
    valid = F.col("game_date").isNotNull()
    return box.select(
        "page_id", "league", "date_text", "game_date",
        F.when(valid, F.date_format("game_date", "yyyy/MM/dd")).alias("archive_key"),
        F.when(valid, F.date_format("game_date", "yyyy-MM-dd")).alias("page_key"),
    )


def game_archive_update(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Archive every league day not archived yet under ``root`` (a new folder by default)."""
    root = root or run_dir(spark, "game_archive")
    return archive.update_archive(spark, _t(spark, data_dir, "fetched_pages"), root)


def archive_preview(spark: SparkSession, data_dir: str):
    """Games and ledger days that a first archive run over all pages would store.

    The chosen pages are checkpointed so that using both results parses the
    pages once.
    """
    recs = boxscores.page_records(_t(spark, data_dir, "fetched_pages"))
    chosen = boxscores.choose_archive_pages(recs).checkpoint()
    return boxscores.archived_games(chosen), chosen.select("league", "game_date")


def archived_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per league day the archive would hold, with its chosen page's games."""
    return boxscores.choose_archive_pages(
        boxscores.page_records(_t(spark, data_dir, "fetched_pages"))
    )


# The four views below read the archive under ``archive_root`` and parse nothing.
# Without one they show what a first archive run over all fetched pages would store.

def match_day_board(spark: SparkSession, data_dir: str, archive_root: str | None = None) -> DataFrame:
    if archive_root:
        return boxscores.stored_game_outcomes(
            archive.read_ledger(spark, archive_root), archive.read_games(spark, archive_root))
    return boxscores.game_outcomes(archived_days(spark, data_dir))


def games_on_date(spark: SparkSession, data_dir: str, as_of: str = "2026-07-01", step: int = -1,
                  anchor: str | None = None, archive_root: str | None = None) -> DataFrame:
    """Archived games of one day: ``step`` days from ``anchor``, or from the day before ``as_of``.

    Which page a day archives depends on that day's pages only, so pages of
    other dates are dropped by their URL before the parse.
    """
    if archive_root:
        return boxscores.games_on_date(archive.read_games(spark, archive_root), as_of=as_of, step=step, anchor=anchor)
    shown = F.date_add(F.to_date(F.lit(anchor)) if anchor else F.date_sub(F.to_date(F.lit(as_of)), 1), step)
    recs = boxscores.page_records(_t(spark, data_dir, "fetched_pages"), day=shown)
    games = boxscores.archived_games(boxscores.choose_archive_pages(recs))
    return boxscores.games_on_date(games, as_of=as_of, step=step, anchor=anchor)


def games_per_day(spark: SparkSession, data_dir: str, archive_root: str | None = None) -> DataFrame:
    if archive_root:
        return boxscores.stored_games_per_day(
            archive.read_ledger(spark, archive_root), archive.read_games(spark, archive_root))
    return boxscores.games_per_day(archived_days(spark, data_dir))


# The regular season: opening day to the last scheduled day.
SEASON_FIRST_DAY = "2026-03-28"
SEASON_LAST_DAY = "2026-10-03"


def missing_dates(spark: SparkSession, data_dir: str, archive_root: str | None = None) -> DataFrame:
    days = archive.read_ledger(spark, archive_root) if archive_root else archived_days(spark, data_dir)
    ledger = days.select("league", "game_date")
    return boxscores.missing_dates(
        _t(spark, data_dir, "teams"), ledger, SEASON_FIRST_DAY, SEASON_LAST_DAY
    )


def serve_match_requests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Answer requests for past days from the archive under ``root``, which first takes in the days it lacks."""
    root = root or run_dir(spark, "match_archive")
    requested = results.requested_days(_t(spark, data_dir, "match_requests"))
    days = requested.where("shown_date is not null").select("league", F.col("shown_date").alias("game_date")).distinct()
    archive.update_archive(spark, _t(spark, data_dir, "fetched_pages"), root, days)
    return results.answer_requests(requested, archive.read_ledger(spark, root), archive.read_games(spark, root))


def _archive(spark: SparkSession, data_dir: str, archive_root: str | None) -> tuple[DataFrame, DataFrame]:
    """Games and ledger: stored ones, or those that a first run over all pages would store."""
    if archive_root:
        return archive.read_games(spark, archive_root), archive.read_ledger(spark, archive_root)
    return archive_preview(spark, data_dir)


def game_reconciliation(spark: SparkSession, data_dir: str, archive_root: str | None = None,
                        latest_root: str | None = None) -> DataFrame:
    games, ledger = _archive(spark, data_dir, archive_root)
    return results.reconcile_games(_latest_games(spark, data_dir, latest_root), ledger, games)


def standings_by_day(spark: SparkSession, data_dir: str, archive_root: str | None = None) -> DataFrame:
    games, ledger = _archive(spark, data_dir, archive_root)
    return results.standings_by_day(ledger, games)


def favorite_team_results(spark: SparkSession, data_dir: str, archive_root: str | None = None) -> DataFrame:
    games, _ = _archive(spark, data_dir, archive_root)
    newest = sinks.materialize(results.newest_results(_t(spark, data_dir, "teams"), games), "newest_results")
    snapshot = accounts.apply_team_favorites(_t(spark, data_dir, "account_docs"), _t(spark, data_dir, "fav_commands"))
    return results.favorite_team_results(snapshot, newest)


# --- home page ------------------------------------------------------------------

def _newest_content(spark: SparkSession, data_dir: str, root: str, kinds: Sequence[str]) -> list[DataFrame]:
    """Each league's newest content of the given kinds; the store under ``root`` keeps it and parses only newer pages."""
    pages, new, parsed = _t(spark, data_dir, "fetched_pages"), {}, 0
    held = storage.latest_version(spark, root) is not None
    for kind in kinds:
        before = [sinks.read_published(spark, root, name) for name in (kind, f"{kind}_without_content")] if held else []
        new[kind], new[f"{kind}_without_content"], count = home_page.find_newest(pages, kind, *before)
        parsed += count
    if parsed or not held:
        sinks.publish(spark, root, new)
    return [sinks.read_published(spark, root, kind) for kind in kinds]


def home_page_update(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each league's home page: its newest scoreboard and its current standings."""
    return home_page.home_pages(*_newest_content(spark, data_dir, root or run_dir(spark, "home_page"), ("boards", "standings")))


def ranking_page(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each league's ranking page: past, predicted and current ranks, the last from stored standings."""
    (standings,) = _newest_content(spark, data_dir, root or run_dir(spark, "ranking_page"), ("standings",))
    series = rankings.union_rankings(_t(spark, data_dir, "rank_history"), standings.select("league", F.inline("content")))
    return rankings.ranking_pages(rankings.mean_rank(series).checkpoint(), standings)


# --- stored profiles -------------------------------------------------------------

def _refresh(spark, build, bounds_df, job, root):
    """Fit bounds once, build the profiles with them and refresh the store."""
    root = root or run_dir(spark, job)
    bounds_df = bounds_df.checkpoint()
    _, stored = profile_store.refresh_store(
        spark, build(bounds_df), profiles.bounds_fingerprint(bounds_df), f"{root}/profiles"
    )
    return stored


def team_profile_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring the stored team profiles up to date, writing only what changed; return all of them."""
    ts = _t(spark, data_dir, "team_seasons")
    return _refresh(spark, lambda b: profiles.team_profile(ts, bounds=b), profiles.team_bounds(ts), "team_profiles", root)


def pitcher_profile_refresh(spark: SparkSession, data_dir: str, root: str | None = None
                            ) -> DataFrame:
    ps = _t(spark, data_dir, "pitcher_seasons")
    return _refresh(spark, lambda b: profiles.pitcher_profile(ps, bounds=b),
                    profiles.pitcher_bounds(ps), "pitcher_profiles", root)


def hitter_profile_refresh(spark: SparkSession, data_dir: str, root: str | None = None
                           ) -> DataFrame:
    hs = _t(spark, data_dir, "hitter_seasons")
    return _refresh(spark, lambda b: profiles.hitter_profile(hs, bounds=b),
                    profiles.hitter_bounds(hs), "hitter_profiles", root)


def defense_profile_refresh(spark: SparkSession, data_dir: str, root: str | None = None
                            ) -> DataFrame:
    fs = _t(spark, data_dir, "fielder_seasons")
    return _refresh(spark, lambda b: profiles.defense_profile(fs, bounds=b),
                    profiles.defense_bounds(fs), "defense_profiles", root)


# --- rank outputs ----------------------------------------------------------------

def rank_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_ranks(_t(spark, data_dir, "rank_history"), _t(spark, data_dir, "team_seasons"))


def rank_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the three rank outputs as one new version and publish it at once."""
    root = root or run_dir(spark, "rank_outputs")
    means = rankings.mean_rank(_series(spark, data_dir)).checkpoint()
    sinks.publish(spark, root, {
        "rank_predicted_vs_current": rankings.rank_predicted_vs_current(means),
        "rank_history_series": rankings.rank_history_series(means),
        "rank_shift": rankings.rank_shift(means),
    })
    return means
