"""Checked season statistics, by stated rows and by what the store holds."""

from pennant import jobs
from pennant.plans.imports import SEASON_KEYS, check_seasons
from pennant.sources import sinks
from pennant.sources.tables import SCHEMAS

NAN = float("nan")


def test_first_problem_of_each_row(spark):
    fields = "row_id long, league string, team string, season int, name string, war double, era double"
    rows = [
        (5, "A", "x", 2024, "kim", 1.0, NAN),
        (6, "A", "x", 2024, "kim", 1.0, NAN),    # equal but for its id
        (7, "A", "x", 2024, "kim", 1.0, None),   # null is not NaN
        (8, "A", "x", 2024, "kim", 1.0, None),
        (9, "A", "x", 2025, "kim", None, None),
        (1, "B", "x", 2024, "kim", 1.0, 1.0),    # x plays in league A
        (2, "B", "x", 2024, "kim", 1.0, 1.0),
    ]
    teams = spark.createDataFrame([("A", "x"), ("A", "x"), ("B", "y")], "league string, team string")
    checked = check_seasons(spark.createDataFrame(rows, fields), teams, SEASON_KEYS["pitcher_seasons"])
    assert {r.row_id: r.problem for r in checked.collect()} == {
        5: None, 6: "repeat", 7: "clash", 8: "repeat", 9: None, 1: "unknown_team", 2: "unknown_team"}
    assert checked.count() == len(rows)


def test_store_parts_clean_rows_from_the_quarantine(spark, data_root, tmp_path):
    data_dir, out = f"{data_root}/odd", str(tmp_path / "imports")
    result = jobs.import_seasons(spark, data_dir, out)
    for name, keys in SEASON_KEYS.items():
        stored = sinks.read_published(spark, out, name)
        clean = stored.where("status = 'clean'")
        assert set(SCHEMAS[name].names) < set(stored.columns)
        assert clean.where("problem is not null").count() == 0
        assert clean.count() == clean.select(*keys).distinct().count()
        assert stored.count() == result.where(f"source = '{name}'").count() == jobs.read_table(spark, data_dir, name).count()
