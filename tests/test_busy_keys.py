"""Test that skewed keys are spread across tasks without changing the results."""

from collections import Counter
from itertools import combinations, product

import pytest

from pricepanel.operators import lookup
from pricepanel.operators.lookup import Lookup
from pricepanel.operators.neighbours import city_pairs_within_group
from pricepanel.operators.ranking import add_row_numbers
from pricepanel.operators.sheets import with_block_headings, with_block_numbers
from pricepanel.operators.tiles import cogroup_tiles
from pricepanel.streaming.quotes import compute_tax_wedges
from tests.support import assert_same_rows, create_df, partition_sizes, collect_rows


def test_lookup_is_broadcast_only_below_size_limit(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 10_000)
    assert Lookup.of(
        spark.range(10).selectExpr("id", "array('a') AS texts")
    ).fits_broadcast
    assert not Lookup.of(
        spark.range(10).selectExpr("array(repeat('a', 1000)) t")
    ).fits_broadcast
    assert not Lookup.of(spark.range(1000)).fits_broadcast


def test_join_spreads_duplicate_rows_across_tasks(shuffling_spark):
    df = shuffling_spark.range(0, 6000, 1, 24).selectExpr(
        "if(id % 10 = 0, id, 1) AS key"
    )
    lookup_table = Lookup.of(
        shuffling_spark.range(3000).selectExpr("id AS key", "id * 2 AS value")
    )
    joined_df = lookup_table.join(df, ["key"])
    assert max(partition_sizes(joined_df)) < 4000
    expected = [(key, key * 2 if key < 3000 else None) for (key,) in collect_rows(df)]
    assert_same_rows(collect_rows(joined_df), expected)


def test_null_safe_join_spreads_skewed_null_key_across_tasks(shuffling_spark):
    df = shuffling_spark.range(0, 6000, 1, 24).selectExpr(
        "if(id % 10 = 0, id, NULL) AS key"
    )
    lookup_table = Lookup.of(
        create_df(shuffling_spark, "key long, value int", [(None, 7)])
    )
    joined_df = lookup_table.join(df, ["key"], nulls_match=True)
    assert max(partition_sizes(joined_df)) < 4000
    assert joined_df.filter("value = 7").count() == 5400


def test_tax_wedge_join_spreads_corrections_of_one_price_across_tasks(shuffling_spark):
    quotes_df = shuffling_spark.range(200).selectExpr(
        *(
            "id quote_id",
            "'north' area",
            "'ORM' city",
            "'Premium' grade",
            "double(id) price",
        ),
        *("DATE '2016-01-05' price_date", "TIMESTAMP_NTZ '2016-01-06' received_at"),
        "if(id < 100, 'retail_exc_tax', 'retail_inc_tax') AS market",
    )
    wedges_df = compute_tax_wedges(quotes_df, within_hours=24, tile_rows=20)
    assert max(partition_sizes(wedges_df)) < 7000
    pairs = collect_rows(wedges_df.select("quote_id_inc", "quote_id_exc"))
    assert_same_rows(pairs, product(range(100, 200), range(100)))


@pytest.mark.parametrize(
    ("how", "kept"), [("left_semi", [1, 1]), ("left_anti", [2, None])]
)
def test_salting_preserves_semi_and_anti_join_results(shuffling_spark, how, kept):
    df = create_df(shuffling_spark, "key int", zip([1, 1, 2, None]))
    lookup_table = Lookup.of(create_df(shuffling_spark, "key int", zip([1, 3, None])))
    assert_same_rows(collect_rows(lookup_table.join(df, ["key"], how)), zip(kept))


def test_row_numbering_spreads_tied_rows_across_tasks(shuffling_spark):
    df = shuffling_spark.range(0, 3000, 1, 12).selectExpr(
        "if(id % 10 = 0, NULL, 'busy') AS line", "if(id % 7 = 0, id, 1500) AS value"
    )
    numbered_df = add_row_numbers(df, ["line"], ["value"], "number")
    assert max(partition_sizes(numbered_df)) < 2300
    for line in ("busy", None):
        actual = sorted(
            (number, value)
            for key, value, number in collect_rows(numbered_df)
            if key == line
        )
        values = sorted(value for key, value in collect_rows(df) if key == line)
        assert actual == list(enumerate(values, start=1))


def test_tiles_are_bounded_and_cover_each_pair_once(spark):
    left_df = spark.range(300).selectExpr("least(id, 5) AS key", "id AS a")
    right_df = spark.range(2, 200).selectExpr("least(id, 5) AS key", "id AS b")
    tiles = cogroup_tiles(left_df, right_df, ["key"], tile_rows=40, most_rows=300)
    tiles = collect_rows(tiles.select("lefts.a", "rights.b"))
    assert max(len(side) for tile in tiles for side in tile) < 60
    pair_counts = Counter(pair for tile in tiles for pair in product(*tile))
    assert pair_counts == Counter(
        collect_rows(left_df.join(right_df, "key").select("a", "b"))
    )


def test_city_pairs_are_complete_when_area_spans_multiple_tiles(spark):
    cities = sorted((f"City {i // 2}", "AB"[i % 2]) for i in range(40))
    rows = [(area, *city) for city in cities for area in ("north", "north", "south")]
    panel_df = create_df(spark, "area string, city_name string, state string", rows)
    expected = [(*a, *b) for a, b in combinations(cities, 2)]
    assert_same_rows(
        collect_rows(city_pairs_within_group(panel_df, "area", tile_rows=6)), expected
    )


def test_blocks_continue_across_sheet_chunk_boundaries(spark):
    df = spark.range(5, 200).selectExpr(
        "1L AS sheet_id",
        "id AS row_idx",
        "array(if(id % 23 = 0, '', string(id))) AS cells",
    )
    blocks_df = with_block_headings(with_block_numbers(df, stretch_rows=8))
    expected = [(i, i // 23, str(max(6, i // 23 * 23 + 1))) for i in range(5, 200)]
    assert_same_rows(
        collect_rows(blocks_df.select("row_idx", "block_no", "heading")), expected
    )
