"""Recognise the three kinds of fetched pages by their URL.

* scoreboard: ``…/{league}/today``
* box score:  ``…/{league}/boxscore?date=YYYY-MM-DD``
* standings:  ``…/{league}/standings``

Classification is a regular expression on the URL, so it runs before any HTML
is parsed and lets each job hand only its own pages to the parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCOREBOARD = r"^[^?#]*/([^/?#]+)/today/?(?:[?#].*)?$"
_BOXSCORE = r"^[^?#]*/([^/?#]+)/boxscore/?(?:\?.*)?$"
_STANDINGS = r"^[^?#]*/([^/?#]+)/standings/?(?:[?#].*)?$"
_DATE_PARAM = r"[?&]date=([^&]*)"


def _league(pattern: str) -> Column:
    return F.regexp_extract(F.col("url"), pattern, 1)


def _kind(pages: DataFrame, marker: str, pattern: str) -> DataFrame:
    # The plain substring test is pushed down to the Parquet scan; the regular
    # expression then checks the exact shape.
    return pages.where(F.col("url").contains(marker) & F.col("url").rlike(pattern))


def scoreboard_pages(pages: DataFrame) -> DataFrame:
    return _kind(pages, "/today", _SCOREBOARD).withColumn("league", _league(_SCOREBOARD))


def standings_pages(pages: DataFrame) -> DataFrame:
    return _kind(pages, "/standings", _STANDINGS).withColumn("league", _league(_STANDINGS))


def boxscore_pages(pages: DataFrame) -> DataFrame:
    """Box score pages with league, the raw date text and the parsed date."""
    box = _kind(pages, "/boxscore", _BOXSCORE).where(F.col("url").rlike(_DATE_PARAM))
    date_text = F.regexp_extract(F.col("url"), _DATE_PARAM, 1)
    return box.withColumns({
        "league": _league(_BOXSCORE),
        "date_text": date_text,
        "game_date": F.when(
            date_text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
            F.try_to_date(date_text, "yyyy-M-d"),
        ),
    })
