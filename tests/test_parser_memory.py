"""What a parsing worker holds at a time; the pages are made up for the tests."""

import gc

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pennant.operators import html


def test_few_parsed_pages_are_held_at_a_time(spark):
    held = {"now": 0}

    class Parsed(dict):
        def __init__(self):
            held["now"] += 1
            super().__init__(held=held["now"])

        def __del__(self):
            held["now"] -= 1

    pages = spark.range(3000).coalesce(1).select("id", F.lit("<p>").alias("html"))
    parsed = html._parse_column(pages, lambda page: Parsed(), T.StructType([T.StructField("held", T.IntegerType())]))
    n, most = parsed.agg(F.countDistinct("id"), F.max("parsed.held")).first()
    assert n == 3000
    assert most <= 2 * html._PAGES_AT_ONCE


def test_a_page_is_freed_without_garbage_collection():
    page = '<div class="today-game"><ul><li class="game-cont"><div class="top"><ul><li>North Park</ul></div></ul></div>'
    gc.collect()
    gc.disable()
    try:
        assert html.scoreboard_fields(page)["cards"][0]["top_items"] == ["North Park"]
        assert not [o for o in gc.get_objects() if isinstance(o, html.Node)]
    finally:
        gc.enable()


def test_rows_of_a_table_leave_out_those_of_tables_within():
    page = "<table><tr><th>Team<tr><td>Owls<td><table><tr><td>inner</table><tr><td>Foxes</table>"
    assert html.standings_fields(page, 0) == {"n_tables": 2, "rows": [["Owls", "inner"], ["Foxes"]]}
