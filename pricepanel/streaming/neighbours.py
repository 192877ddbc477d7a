"""Incrementally maintain each city's nearest neighbours and the prices imputed from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.conventions import (
    PANEL_KEY,
    CITY,
    NEIGHBOUR_COUNT,
    ORIGIN_KEY,
    CITY_PAIR_KEY,
    WHOLESALE,
)
from pricepanel.operators.imputation import NeighbourImputer, wholesale_cells
from pricepanel.operators.neighbours import symmetrize_distances, rank_neighbours
from pricepanel.plans.distances import parse_route_fields
from pricepanel.runtime import checkpoint
from pricepanel.sources.fetch_log import succeeded
from pricepanel.sources.tables import Table, order_by_day, order_by_hash
from pricepanel.streaming.trigger import run_stream

_DESTINATION_SCHEMA = "city_name_destination string, state_destination string"
_CELL_SCHEMA = "city_name string, state string, price_date date, grade string"
_NEAREST_SCHEMA = (
    f"city_name_origin string, state_origin string, {_DESTINATION_SCHEMA}, "
    "neighbour_rank int, road_distance double"
)
_CELL_PRICES_SCHEMA = f"{_CELL_SCHEMA}, price double, has_gap boolean"
_IMPUTATIONS_SCHEMA = (
    f"{_CELL_SCHEMA}, {_DESTINATION_SCHEMA}, rank_imputed int, price_imputed double"
)


def maintain_nearest_cities(
    responses_df: DataFrame,
    folder: str,
    k: int = NEIGHBOUR_COUNT,
    every: str | None = None,
) -> DataFrame:
    """Maintain each city's ``k`` nearest neighbours by minimum distance across all responses.

    Only the top ``k`` are kept as state. A pair's minimum distance can only decrease, so an evicted
    neighbour can re-enter only through a new response, which is then that pair's minimum.
    """
    spark = responses_df.sparkSession
    nearest_table = Table(
        spark,
        f"{folder}/nearest",
        _NEAREST_SCHEMA,
        ORIGIN_KEY,
        [order_by_hash(*ORIGIN_KEY)],
    )

    def upsert_neighbours(batch_df: DataFrame, _: int) -> None:
        new_distances_df = symmetrize_distances(checkpoint(batch_df))
        min_distances_df = (
            nearest_table.matching(new_distances_df, ORIGIN_KEY)
            .drop("neighbour_rank")
            .unionByName(new_distances_df)
            .groupBy(*CITY_PAIR_KEY)
            .agg(F.min("road_distance").alias("road_distance"))
        )
        nearest_table.append(rank_neighbours(min_distances_df, k))

    distances_df = parse_route_fields(responses_df.filter(succeeded())).select(
        *CITY_PAIR_KEY, "road_distance"
    )
    run_stream(distances_df.writeStream.foreachBatch(upsert_neighbours), folder, every)
    return nearest_table.read()


def maintain_imputed_prices(
    panel_df: DataFrame, distances_df: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Impute missing wholesale prices from the nearest donor, updating on nearer or lower prices.

    A donor must have the same date and grade. For the dates and grades in a micro-batch, only its
    cities and the cities they can donate to are recomputed, and only those and their neighbours are
    read. A cell may be stored more than once; duplicates don't affect its minimum price or gap flag.
    """
    order = [order_by_day("price_date"), order_by_hash(*CITY)]
    cells_table = Table(
        panel_df.sparkSession, f"{folder}/cells", _CELL_PRICES_SCHEMA, order=order
    )
    imputations_table = Table(
        panel_df.sparkSession, f"{folder}/fills", _IMPUTATIONS_SCHEMA, PANEL_KEY, order
    )
    imputer = NeighbourImputer(distances_df)

    def upsert_imputations(batch_df: DataFrame, _: int) -> None:
        new_cells_df = cells_df = checkpoint(wholesale_cells(batch_df).drop("n_gaps"))
        if cells_table.exists():
            affected_df = checkpoint(imputer.with_borrowers(new_cells_df))
            cells_df = (
                cells_table.matching(imputer.with_lenders(affected_df), PANEL_KEY)
                .unionByName(new_cells_df)
                .unionByName(
                    affected_df.withColumn("is_due", F.lit(True)),
                    allowMissingColumns=True,
                )
                .groupBy(*PANEL_KEY)
                .agg(
                    F.expr("min(price) price"),
                    F.expr("max(has_gap) AND max(is_due) has_gap"),
                )
            )
        imputations_table.append(
            imputer.fills(cells_df).filter("price_imputed IS NOT NULL")
        )
        cells_table.append(new_cells_df)

    wholesale_df = panel_df.filter(F.col("market") == WHOLESALE).select(
        *PANEL_KEY, "market", "price"
    )
    run_stream(wholesale_df.writeStream.foreachBatch(upsert_imputations), folder, every)
    return imputations_table.read()
