"""Each query with a DuckDB statement returns exactly what DuckDB returns."""

import pytest

from oracle import SQL_DIR, assert_same, run_sql
from pennant import jobs

QUERIES = {
    "team_profile": jobs.team_profile,
    "season_baseline": jobs.season_baseline,
    "minmax_scale": jobs.minmax_scale_team_seasons,
    "reciprocal_metrics": jobs.reciprocal_team_metrics,
    "negate_metrics": jobs.negate_pitcher_metrics,
    "expand_year": jobs.expand_hitter_seasons,
    "metrics_to_long": jobs.team_metrics_long,
    "first_match": jobs.first_pitcher_rows,
    "qualified_pitchers": jobs.qualified_pitchers,
    "pitcher_profile": jobs.pitcher_profile,
    "hitter_profile": jobs.hitter_profile,
    "defense_profile": jobs.defense_profile,
    "team_trend": jobs.team_trend,
    "stats_import": jobs.import_seasons,
    "enrich_team": jobs.enrich_team,
    "team_page": jobs.team_page,
    "player_lookup": jobs.player_lookup,
    "player_card": jobs.player_card,
    "team_roster": jobs.team_roster,
    "validate_signups": jobs.validate_signups,
    "credential_digest": jobs.credential_digest,
    "register_accounts": jobs.register_accounts,
    "signup_batch": jobs.signup_batch,
    "delete_accounts": jobs.delete_accounts,
    "account_deletion_batch": jobs.account_deletion_batch,
    "login_audit": jobs.login_audit,
    "favorites_of": jobs.favorites_of,
    "favorite_counts": jobs.favorite_counts,
    "favorite_flags": jobs.favorite_flags,
    "favorite_player_details": jobs.favorite_player_details,
    "apply_team_favorites": jobs.apply_team_favorites,
    "apply_player_favorites": jobs.apply_player_favorites,
}


def test_every_statement_has_a_query():
    assert {p.stem for p in SQL_DIR.glob("*.sql")} == set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_duckdb(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    expected = run_sql((SQL_DIR / f"{name}.sql").read_text(), data_dir)
    assert_same(QUERIES[name](spark, data_dir), expected)
