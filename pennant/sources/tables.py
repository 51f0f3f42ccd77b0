"""Declared schemas of the league tables and a reader that applies them.

Every table is read with its declared schema so that a file written with a
slightly different physical type (for example a timestamp without time zone)
fails loudly instead of silently changing the meaning of a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PLAYER_ITEM = T.StructType([T.StructField("team", _S), T.StructField("number", _S)])

SCHEMAS: dict[str, T.StructType] = {
    "teams": _schema(
        ("team", _S), ("league", _S), ("team_fullname", _S), ("team_en", _S),
        ("start_year", _I), ("location", _S), ("winning_year", _S), ("detail", _S),
        ("color", _S),
    ),
    "players": _schema(
        ("name", _S), ("number", _S), ("birth_date", _S), ("position", _S),
        ("height_weight", _S), ("career", _S), ("signing_bonus", _S), ("salary", _S),
        ("draft", _S), ("debut_year", _S), ("image_url", _S), ("team", _S),
    ),
    "team_seasons": _schema(
        ("row_id", _L), ("season", _I), ("team", _S), ("league", _S), ("games", _I),
        ("wins", _I), ("losses", _I), ("draws", _I), ("avg", _D), ("wpct", _D),
        ("ops", _D), ("sv", _I), ("era", _D), ("whip", _D), ("runs", _I),
        ("runs_allowed", _I), ("hr", _I), ("sb", _I), ("errors", _I),
    ),
    "pitcher_seasons": _schema(
        ("row_id", _L), ("name", _S), ("season", _I), ("innings", _D), ("era", _D),
        ("fip", _D), ("whip", _D), ("k_per_9", _D), ("bb_per_9", _D), ("war", _D),
        ("team", _S), ("league", _S),
    ),
    "hitter_seasons": _schema(
        ("row_id", _L), ("name", _S), ("season", _I), ("team", _S), ("pa", _I),
        ("avg", _D), ("obp", _D), ("slg", _D), ("ops", _D), ("hr", _I),
        ("bb_rate", _D), ("so_rate", _D), ("gidp_rate", _D), ("war", _D), ("league", _S),
    ),
    "fielder_seasons": _schema(
        ("row_id", _L), ("name", _S), ("season", _I), ("position", _S), ("games", _I),
        ("innings", _D), ("putouts", _I), ("assists", _I), ("errors", _I), ("fpct", _D),
        ("cs_rate", _D), ("passed_balls", _D), ("of_assists", _D), ("team", _S),
        ("league", _S),
    ),
    "rank_history": _schema(
        ("row_id", _L), ("team", _S), ("label", _S), ("wpct", _D), ("rank", _I),
        ("league", _S),
    ),
    "fetched_pages": _schema(
        ("page_id", _L), ("url", _S), ("fetched_at", _TS), ("http_status", _I),
        ("html", _S),
    ),
    "relayed_pages": _schema(
        ("page_id", _L), ("url", _S), ("fetched_at", _TS), ("http_status", _I),
        ("html", _S), ("arrived_at", _TS),
    ),
    "match_requests": _schema(
        ("seq", _L), ("ts", _TS), ("league", _S), ("button", _S), ("now_date", _S),
    ),
    "account_docs": _schema(
        ("user_id", _S), ("digest", _S), ("my_team", T.ArrayType(_S)),
        ("my_player", T.ArrayType(PLAYER_ITEM)),
    ),
    "signups": _schema(
        ("seq", _L), ("ts", _TS), ("user_id", _S), ("password", _S), ("confirmation", _S),
    ),
    "auth_requests": _schema(
        ("seq", _L), ("ts", _TS), ("user_id", _S), ("action", _S), ("password", _S),
    ),
    "fav_commands": _schema(
        ("seq", _L), ("ts", _TS), ("user_id", _S), ("team", _S), ("number", _S), ("op", _S),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one league table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
