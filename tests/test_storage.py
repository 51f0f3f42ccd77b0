"""Writers: reruns change nothing, moved bounds replace a league, outputs publish whole."""

import os
import tempfile

from pyspark.sql import functions as F

from pennant import jobs
from pennant.plans import profiles
from pennant.sources import archive, profile_store, sinks, storage
from pennant.sources.tables import read_table


def _fresh(spark):
    return tempfile.mkdtemp(prefix="store-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))


def test_profile_store_refresh(spark, data_root):
    d = f"{data_root}/odd"
    ts = read_table(spark, d, "team_seasons")
    path = os.path.join(_fresh(spark), "team")

    def refresh(data):
        counts, computed = profile_store.refresh_store(
            spark, profiles.team_profile(data),
            profiles.bounds_fingerprint(profiles.team_bounds(data)), path,
        )
        expected = profiles.team_profile(data)
        assert computed.select(*expected.columns).exceptAll(expected).count() == 0
        return counts

    def assert_store_equals(data):
        stored = profile_store.read_store(spark, path).drop("bounds_fp")
        expected = profiles.team_profile(data)
        assert stored.count() == expected.count()
        assert stored.select(*expected.columns).exceptAll(expected).count() == 0

    early = ts.where("season < 2025")
    first = refresh(early)
    assert first["appended"] == 0 and first["replaced"] > 0
    assert refresh(early) == {"replaced": 0, "appended": 0}
    assert_store_equals(early)
    refresh(ts)  # a new season moves the bounds of every league
    assert_store_equals(ts)
    assert refresh(ts) == {"replaced": 0, "appended": 0}
    refresh(early)  # bounds move back to ones stored before: no row twice
    stored = profile_store.read_store(spark, path).drop("bounds_fp")
    keys = ["league", "team", "season", "metric"]
    assert stored.count() == stored.select(*keys).distinct().count()
    expected = profiles.team_profile(early)
    assert expected.exceptAll(stored.select(*expected.columns)).count() == 0


def test_archive_rerun_changes_nothing(spark, data_root):
    d = f"{data_root}/odd"
    root = _fresh(spark)
    first = jobs.game_archive_update(spark, d, root)
    n_games = first.count()
    second = jobs.game_archive_update(spark, d, root)
    assert second.count() == 0
    stored = archive.read_games(spark, root)
    assert stored.count() == n_games
    assert stored.exceptAll(first).count() == 0
    games, ledger = jobs.archive_preview(spark, d)
    assert spark.read.parquet(f"{root}/ledger").count() == ledger.count()


def test_views_give_the_same_rows_from_the_archive(spark, data_root):
    d, root = f"{data_root}/odd", _fresh(spark)
    jobs.game_archive_update(spark, d, root)
    for view in (jobs.match_day_board, jobs.games_on_date, jobs.games_per_day, jobs.missing_dates):
        parsed, stored = view(spark, d), view(spark, d, archive_root=root)
        assert parsed.columns == stored.columns
        assert sorted(map(str, parsed.collect())) == sorted(map(str, stored.collect()))


def test_a_day_archived_by_two_runs_shows_once(spark, data_root):
    d, root = f"{data_root}/odd", _fresh(spark)
    added = jobs.game_archive_update(spark, d, root).count()
    # A second run that started before the first had committed.
    again = archive.read_games(spark, root).withColumn("run_id", F.lit("other-run"))
    days = archive.read_ledger(spark, root).withColumn("run_id", F.lit("other-run"))
    again, days = again.checkpoint(), days.checkpoint()
    sinks.append(again, f"{root}/games", ("game_date",))
    sinks.append(days, f"{root}/ledger")
    assert archive.read_games(spark, root).count() == added


def test_rank_refresh_publishes_whole_versions(spark, data_root):
    d = f"{data_root}/odd"
    root = _fresh(spark)
    jobs.rank_refresh(spark, d, root)
    v1 = storage.latest_version(spark, root)
    jobs.rank_refresh(spark, d, root)
    v2 = storage.latest_version(spark, root)
    assert v1 < v2
    shift = sinks.read_published(spark, root, "rank_shift")
    expected = jobs.rank_shift(spark, d)
    assert shift.exceptAll(expected.select(*shift.columns)).count() == 0
    assert shift.count() == expected.count()


def test_snapshot_rerun_publishes_a_new_version(spark, data_root):
    d = f"{data_root}/odd"
    root = _fresh(spark)
    out = jobs.favorites_batch(spark, d, root)
    assert out.count() == read_table(spark, d, "account_docs").count()
    assert out.where(F.col("my_team").isNull()).count() == 0
    first = storage.latest_version(spark, root)
    again = jobs.favorites_batch(spark, d, root)
    assert storage.latest_version(spark, root) > first
    assert again.exceptAll(spark.read.parquet(f"{root}/{first}/accounts")).count() == 0
    assert len(storage.committed_versions(spark, root)) == 2


def test_archive_run_stopped_midway_can_be_rerun(spark, data_root):
    from pennant.plans import boxscores
    from pennant.sources import sinks

    d = f"{data_root}/odd"
    root = _fresh(spark)
    pages = read_table(spark, d, "fetched_pages")
    games, _ = boxscores.archive_plan(boxscores.page_records(pages))
    # A run that wrote its games but stopped before its ledger entries.
    orphan = games.withColumn("run_id", F.lit("stopped-run"))
    sinks.append(orphan, f"{root}/games", ("game_date",))
    assert archive.read_games(spark, root).count() == 0
    added = archive.update_archive(spark, pages, root)
    stored = archive.read_games(spark, root)
    assert stored.count() == added.count() == games.count()
    assert stored.exceptAll(games).count() == 0


def test_archive_grows_day_by_day(spark, data_root):
    from pennant.plans import boxscores

    d = f"{data_root}/odd"
    pages = read_table(spark, d, "fetched_pages")
    root = _fresh(spark)
    early = pages.where("fetched_at < timestamp'2026-07-01 00:00:00'")
    first = archive.update_archive(spark, early, root)
    first_count = first.count()
    second = archive.update_archive(spark, pages, root)
    assert first_count > 0 and second.count() > 0
    games, ledger = boxscores.archive_plan(boxscores.page_records(pages))
    stored_days = archive.read_ledger(spark, root).select("league", "game_date")
    assert stored_days.exceptAll(ledger).count() == 0 and ledger.exceptAll(stored_days).count() == 0
    # Days archived by the second run were chosen among all pages.
    late = games.join(second.select("league", "game_date").distinct(), ["league", "game_date"], "left_semi")
    assert second.exceptAll(late).count() == 0 and late.exceptAll(second).count() == 0
    assert archive.read_games(spark, root).count() == first_count + second.count()


def _season(row_id, team, wins, league="007"):
    return (row_id, 2020, team, league, 10, wins, 10 - wins, 0, 0.2 + wins / 100, wins / 10, 0.7, 5, 4.0 + wins / 10, 1.2, 40, 40, 9, 9, 9)


TEAM_SEASONS = (
    "row_id long, season int, team string, league string, games int, wins int, losses int, draws int, avg double, wpct double, "
    "ops double, sv int, era double, whip double, runs int, runs_allowed int, hr int, sb int, errors int"
)


def test_stored_profiles_follow_corrections_and_removals(spark, tmp_path):
    """Teams inside the bounds are corrected, removed and come back; a league disappears."""
    low, high, other = _season(1, "a", 2), _season(2, "b", 8), _season(9, "z", 5, league="008")
    versions = [
        [low, high, _season(3, "c", 4), _season(4, "d", 5), other],
        [low, high, _season(3, "c", 6), other],  # c corrected, d removed
        [low, high, _season(3, "c", 6), _season(4, "d", 5)],  # d is back, the other league gone
    ]
    for k, data in enumerate(versions):
        folder = str(tmp_path / str(k))
        spark.createDataFrame(data, TEAM_SEASONS).write.parquet(f"{folder}/team_seasons.parquet")
        got = jobs.team_profile_refresh(spark, folder, root=str(tmp_path / "store"))
        stored = profile_store.read_store(spark, str(tmp_path / "store/profiles")).select(*got.columns)
        want = {tuple(r) for r in jobs.team_profile(spark, folder).collect()}
        assert {tuple(r) for r in stored.collect()} == want == {tuple(r) for r in got.collect()}
        assert stored.count() == len(want)
    runs = spark.read.parquet(str(tmp_path / "store/profiles/rows")).groupBy("run_id").count().orderBy("run_id").collect()
    assert runs[0]["count"] == 5 * 6 and all(r["count"] < 2 * 6 + 1 for r in runs[1:])


def test_stored_team_profiles_follow_the_league_means(spark, tmp_path):
    """A team inside the bounds moves the league's mean but not its bounds."""
    rows = [_season(1, "a", 2), _season(2, "b", 8), _season(3, "c", 4)]
    for k, data in enumerate((rows, [*rows, _season(4, "d", 7)])):
        folder = str(tmp_path / str(k))
        spark.createDataFrame(data, TEAM_SEASONS).write.parquet(f"{folder}/team_seasons.parquet")
        for _ in range(2):
            got = jobs.team_profile_refresh(spark, folder, root=str(tmp_path / "store"))
            stored = profile_store.read_store(spark, str(tmp_path / "store/profiles")).select(*got.columns)
            want = jobs.team_profile(spark, folder)
            assert stored.schema["league"].dataType.simpleString() == "string"
            assert {tuple(r) for r in stored.collect()} == {tuple(r) for r in want.collect()} == {tuple(r) for r in got.collect()}
    assert spark.read.parquet(str(tmp_path / "store/profiles/rows")).count() == 4 * 6  # each key is stored once
