"""Nearest-neighbour imputation of missing prices.

A *cell* is a combination of city, date and grade; its *donor* is the city that supplies its imputed
price. Naively joining every cell to ten neighbours and then to their prices would shuffle each
cell ten times. Instead, cells are *packed* into one row per city, grade and year (at most 366
dates) and exploded only after the donors' prices have been joined.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.conventions import (
    PANEL_KEY,
    CITY,
    DESTINATION_KEY,
    NEIGHBOUR_COUNT,
    ORIGIN_KEY,
    WHOLESALE,
)
from pricepanel.operators.lookup import Lookup
from pricepanel.operators.neighbours import (
    city_struct,
    unpack_city_struct,
    find_nearest_cities,
)
from pricepanel.runtime import checkpoint, run_concurrently, store

_PACK_KEY = (*CITY, "grade", "year")
_DONOR_COLUMNS = ("city_name_source", "state_source")


def is_missing_wholesale_price() -> Column:
    """Return whether a panel row is a dated wholesale row without a price. Never null."""
    return F.expr(
        f"market <=> '{WHOLESALE}' AND price_date IS NOT NULL AND price IS NULL"
    )


def wholesale_cells(panel: DataFrame) -> DataFrame:
    """Aggregate dated wholesale rows to one row per cell, with the minimum ``price``.

    ``n_gaps`` counts the cell's rows with a null price. ``has_gap`` is true if there are any, even
    when another row has a price.
    """
    return (
        panel.filter(f"market = '{WHOLESALE}' AND price_date IS NOT NULL")
        .groupBy(*PANEL_KEY)
        .agg(
            F.min("price").alias("price"), F.count_if(F.isnull("price")).alias("n_gaps")
        )
        .withColumn("has_gap", F.col("n_gaps") > 0)
    )


@dataclass(frozen=True)
class ImputedPrices:
    """Packed imputation results: prices in ``known``, and dates without a donor in ``wanted``.

    ``gap_counts`` holds ``n_rows``, the number of panel rows that will join to each packed row.
    """

    packs: Lookup
    gap_counts: DataFrame

    def attach(
        self, panel: DataFrame, unpriced_rows: DataFrame | None = None
    ) -> DataFrame:
        """Add ``price_imputed`` to every panel row; ``price`` is never overwritten.

        If the lookup cannot be broadcast, only the gaps are shuffled. The other rows, most of the
        panel, bypass the join. Pass a materialized copy of the panel's ``unpriced_rows`` to avoid
        scanning the panel twice in that case.
        """
        if self.packs.fits_broadcast:
            return self._look_up(panel)
        gaps = self._look_up(
            (panel if unpriced_rows is None else unpriced_rows).filter(
                is_missing_wholesale_price()
            )
        )
        return gaps.unionByName(
            panel.filter(~is_missing_wholesale_price()), allowMissingColumns=True
        )

    def unfilled(self) -> DataFrame:
        """Count the gaps without a donor, by calendar year, city and grade."""
        incomplete = self.packs.table.filter("size(wanted) > 0")
        return incomplete.selectExpr(
            "year AS yr", *CITY, "grade", "bigint(size(wanted)) AS n_gaps"
        )

    def _look_up(self, df: DataFrame) -> DataFrame:
        keyed = df.withColumn(
            "year", F.when(is_missing_wholesale_price(), F.year("price_date"))
        )
        joined = self.packs.join(keyed, _PACK_KEY, counts=self.gap_counts)
        return joined.selectExpr(*df.columns, "known[price_date] AS price_imputed")


class NeighbourImputer:
    """Imputes prices from each city's ``k`` nearest cities, chosen independently of price data.

    All methods take the output of ``wholesale_cells``. A city is never its own donor.
    """

    def __init__(self, distances: DataFrame, k: int = NEIGHBOUR_COUNT):
        self._distances, self._k = distances, k

    def impute(self, cells: DataFrame) -> ImputedPrices:
        """Return the same prices as ``fills``, packed for joining to the panel."""
        packed = self._prepare(cells, "has_gap", F.sum("n_gaps").alias("n_rows"))
        return ImputedPrices(self._hop(packed, checkpoint), packed.table)

    def candidates(self, cells: DataFrame) -> DataFrame:
        """Return each neighbour's price for each gap. Rank 0 marks a city without neighbours."""
        return (
            self._beside_neighbours(self._prepare(cells, "has_gap"))
            .withColumn("price_date", F.explode("wanted"))
            .selectExpr(
                *PANEL_KEY,
                "ifnull(neighbour_rank, 0) AS neighbour_rank",
                *DESTINATION_KEY,
                "stock[price_date] AS price_destination",
            )
        )

    def fills(self, cells: DataFrame) -> DataFrame:
        """Return each gap with the nearest neighbour that observed a price, or nulls if none did."""
        nearest = self._nearest(self._prepare(cells, "has_gap"))
        return nearest.selectExpr(
            *PANEL_KEY,
            *DESTINATION_KEY,
            "neighbour_rank AS rank_imputed",
            "offered AS price_imputed",
        )

    def backtest(self, cells: DataFrame) -> DataFrame:
        """Compute the imputation error on observed prices, by state, grade and donor rank."""
        abs_error = F.abs(F.col("offered") - F.col("own"))
        return (
            self._nearest(self._prepare(cells, "price IS NOT NULL"))
            .groupBy("state", "grade", "neighbour_rank")
            .agg(
                F.count("offered").alias("n_cases"),
                F.avg(abs_error).alias("mean_abs_error"),
                F.max(abs_error).alias("max_abs_error"),
            )
            .filter("n_cases > 0")
        )

    def relay(self, cells: DataFrame) -> DataFrame:
        """Propagate prices through the neighbour graph until no more cells can be filled.

        Returns the cells without an observed price, with ``hops``, ``price_imputed`` and the source
        city, all null for unreachable cells. Any filled neighbour of a still-empty cell must have
        been filled in the latest hop, so each hop joins only the empty and the newly filled cells.
        """
        observed = F.when(
            F.col("price").isNotNull(), F.struct("price", city_struct().alias("source"))
        )
        packed = self._prepare(cells.withColumn("price", observed), "price IS NULL")
        hop_results: list[DataFrame] = []
        while not hop_results or (
            packed.measures["n_filled"] and packed.measures["n_empty"]
        ):
            packed = self._hop(packed, store)
            hop_results.append(
                packed.table.withColumn("hops", F.lit(len(hop_results) + 1))
            )
        filled = reduce(DataFrame.unionByName, hop_results).select(
            *CITY, "grade", "hops", F.explode("known").alias("price_date", "offered")
        )
        unfilled = packed.table.select(
            *CITY, "grade", F.explode("wanted").alias("price_date")
        )
        return filled.unionByName(unfilled, allowMissingColumns=True).select(
            *PANEL_KEY,
            "hops",
            F.col("offered.price").alias("price_imputed"),
            *unpack_city_struct("offered.source", _DONOR_COLUMNS),
        )

    def with_lenders(self, cells: DataFrame) -> DataFrame:
        """Return the city, date and grade of ``cells`` and of their potential donors."""
        return self._widened(cells, self._neighbours)

    def with_borrowers(self, cells: DataFrame) -> DataFrame:
        """Return the city, date and grade of ``cells`` and of their potential recipients."""
        swapped_cols = [*DESTINATION_KEY, *CITY]
        reversed_edges = self._neighbours.narrowed(
            lambda df: df.select(*swapped_cols).toDF(*CITY, *DESTINATION_KEY)
        )
        return self._widened(cells, reversed_edges)

    @staticmethod
    def _widened(cells: DataFrame, edges: Lookup) -> DataFrame:
        joined = edges.join(cells, CITY, "inner", even=True)
        adjacent_cells = joined.drop(*CITY).withColumnsRenamed(
            dict(zip(DESTINATION_KEY, CITY))
        )
        return (
            cells.select(*PANEL_KEY).union(adjacent_cells.select(*PANEL_KEY)).distinct()
        )

    @cached_property
    def _neighbours(self) -> Lookup:
        nearest = find_nearest_cities(self._distances, self._k).drop("road_distance")
        return Lookup.of(nearest.withColumnsRenamed(dict(zip(ORIGIN_KEY, CITY))))

    def _prepare(
        self, cells: DataFrame, impute_condition: str, *aggregates: Column
    ) -> Lookup:
        """Pack ``cells`` by year. On first use, rank the neighbours concurrently."""
        cells = cells.withColumn("year", F.year("price_date"))
        packed, _ = run_concurrently(
            cells.sparkSession,
            lambda: Lookup.of(
                _pack_by_year(cells, impute_condition, "price", *aggregates)
            ),
            lambda: self._neighbours,
        )
        return packed

    def _hop(
        self, packed: Lookup, materialize: Callable[[DataFrame], DataFrame]
    ) -> Lookup:
        """Impute one hop: ``known`` gets only the newly filled dates, and ``wanted`` the rest."""
        return Lookup.of(
            _pack_by_year(self._nearest(packed), "offered IS NULL", "offered"),
            materialize,
            n_filled=F.sum(F.size("known")),
            n_empty=F.sum(F.size("wanted")),
        )

    def _beside_neighbours(self, packed: Lookup) -> DataFrame:
        """Join each packed row with dates to impute to each neighbour's values, as ``stock``."""
        donor_prices = packed.narrowed(
            lambda table: table.filter("size(known) > 0")
            .selectExpr(*_PACK_KEY, "known AS stock")
            .withColumnsRenamed(dict(zip(CITY, DESTINATION_KEY)))
        )
        recipients = self._neighbours.join(
            packed.table.filter("size(wanted) > 0"), CITY, even=True
        )
        # Only one copy of the recipient's own values is needed, so keep it on the rank 1 row.
        recipients = recipients.withColumn(
            "known", F.expr("if(neighbour_rank = 1, known, NULL)")
        )
        return donor_prices.join(recipients, [*DESTINATION_KEY, "grade", "year"])

    def _nearest(self, packed: Lookup) -> DataFrame:
        """Return each cell to impute with its ``own`` value and its donor's value, ``offered``."""
        has_overlap = F.arrays_overlap("wanted", F.map_keys("stock"))
        donors = F.collect_list(
            F.when(has_overlap, F.struct("neighbour_rank", *DESTINATION_KEY, "stock"))
        )
        sorted_donors = F.array_sort(
            donors, lambda a, b: a.neighbour_rank - b.neighbour_rank
        )
        # Unrolling into one WHEN per rank allows code generation and stops at the first match.
        when_clauses = " ".join(
            f"WHEN get(donors, {idx}).stock[price_date] IS NOT NULL THEN {idx}"
            for idx in range(self._k)
        )
        return (
            self._beside_neighbours(packed)
            .groupBy(*_PACK_KEY)
            .agg(
                F.first("wanted").alias("wanted"),
                F.first("known", ignorenulls=True).alias("known"),
                sorted_donors.alias("donors"),
            )
            .withColumn("price_date", F.explode("wanted"))
            .withColumn("donor", F.expr(f"get(donors, CASE {when_clauses} END)"))
            .selectExpr(
                *PANEL_KEY,
                "year",
                *[f"donor.{name}" for name in (*DESTINATION_KEY, "neighbour_rank")],
                "donor.stock[price_date] AS offered",
                "known[price_date] AS own",
            )
        )


def _pack_by_year(
    cells: DataFrame, impute_condition: str, value_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate cells to one row per city, grade and year.

    ``wanted`` lists the dates that match ``impute_condition``, and ``known`` maps dates to the
    non-null values of ``value_col``.
    """
    entry = F.when(F.col(value_col).isNotNull(), F.struct("price_date", value_col))
    return cells.groupBy(*_PACK_KEY).agg(
        F.expr(f"collect_list(if({impute_condition}, price_date, NULL)) AS wanted"),
        F.map_from_entries(F.collect_list(entry)).alias("known"),
        *aggregates,
    )
