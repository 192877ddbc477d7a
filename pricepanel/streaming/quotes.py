"""Streaming jobs for price quotes. Redelivered quotes are exact duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.conventions import RETAIL_EXC_TAX, RETAIL_INC_TAX
from pricepanel.functions.dates import week_start
from pricepanel.operators.lookup import Lookup
from pricepanel.operators.matching import find_best_matches
from pricepanel.operators.tiles import TILE_ROWS, cogroup_tiles
from pricepanel.plans.taxes import TaxSchedule
from pricepanel.runtime import checkpoint, measured
from pricepanel.sources.catalog import SCHEMAS
from pricepanel.sources.tables import Table, order_by_day, order_by_hash
from pricepanel.streaming.trigger import run_stream

_LABEL_KEY = ("area", "city", "grade", "market")
_WEEK_KEY = ("area", "market", "week_start")
_PUMP_PRICE_KEY = ("area", "city", "grade", "price_date")

_LATEST_SCHEMA = (
    "area string, city string, grade string, market string, "
    "price_date date, quote_id bigint, price double"
)
_WEEK_SCHEMA = "area string, market string, week_start date"
_SEEN_QUOTES_SCHEMA = (
    f"quote_id bigint, {_WEEK_SCHEMA}, is_missing boolean, is_late boolean"
)
_COVERAGE_SCHEMA = f"{_WEEK_SCHEMA}, n_quotes bigint, n_missing bigint, n_late bigint"
_MATCHES_SCHEMA = "city string, city_name string, state string"
_ENRICHED_SCHEMA = (
    "quote_id bigint, area string, city_name string, state string, price_date date, "
    "grade string, market string, price double, tax double"
)
_TAX_WEDGES_SCHEMA = (
    "quote_id_inc bigint, quote_id_exc bigint, area string, city string, grade string, "
    "price_date date, tax_wedge double"
)


def maintain_latest_prices(
    quotes: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain the latest price per label by price date, breaking ties by latest arrival.

    State is bounded to one row per label, and each micro-batch writes only the updated rows.
    """
    latest_table = Table(
        quotes.sparkSession, f"{folder}/latest", _LATEST_SCHEMA, _LABEL_KEY
    )
    updates_df = (
        quotes.filter("price_date IS NOT NULL")
        .groupBy(*_LABEL_KEY)
        .agg(
            F.max(F.struct("price_date", "received_at", "quote_id", "price")).alias(
                "last"
            )
        )
        .select(*_LABEL_KEY, "last.price_date", "last.quote_id", "last.price")
    )
    writer = updates_df.writeStream.outputMode("update")
    run_stream(
        writer.foreachBatch(lambda batch_df, _: latest_table.append(batch_df)),
        folder,
        every,
    )
    return latest_table.read()


def watch_coverage(
    quotes: DataFrame, folder: str, late_after_days: int = 7, every: str | None = None
) -> DataFrame:
    """Count distinct, missing and late quotes per area, market and week of the price date."""
    sort_order = [order_by_day("week_start"), order_by_hash("area")]
    seen_table = Table(
        quotes.sparkSession, f"{folder}/seen", _SEEN_QUOTES_SCHEMA, order=sort_order
    )
    coverage_table = Table(
        quotes.sparkSession,
        f"{folder}/coverage",
        _COVERAGE_SCHEMA,
        _WEEK_KEY,
        sort_order,
    )

    def update_coverage(batch_df: DataFrame, _: int) -> None:
        counts_df = (
            seen_table.add_new(batch_df, ["quote_id"], _WEEK_KEY)
            .groupBy(*_WEEK_KEY)
            .agg(
                F.count("*").alias("n_quotes"),
                F.count_if("is_missing").alias("n_missing"),
                F.count_if("is_late").alias("n_late"),
            )
        )
        coverage_table.append(counts_df)

    flagged_df = quotes.filter("price_date IS NOT NULL").select(
        "quote_id",
        "area",
        "market",
        week_start("price_date").alias("week_start"),
        F.isnull("price").alias("is_missing"),
        (F.datediff(F.to_date("received_at"), "price_date") > late_after_days).alias(
            "is_late"
        ),
    )
    run_stream(flagged_df.writeStream.foreachBatch(update_coverage), folder, every)
    return coverage_table.read()


def enrich_quotes(
    quotes: DataFrame,
    places: DataFrame,
    rates: DataFrame,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate quotes and enrich them with the best-matching place and its effective tax.

    Each label is matched when it is first seen, and the match is persisted for later batches.
    """
    spark = quotes.sparkSession
    matches_table = Table(
        spark, f"{folder}/matches", _MATCHES_SCHEMA, order=[order_by_hash("city")]
    )
    sort_order = [order_by_day("price_date"), order_by_hash("area")]
    enriched_table = Table(
        spark, f"{folder}/enriched", _ENRICHED_SCHEMA, order=sort_order
    )
    tax_schedule = TaxSchedule(rates)

    def enrich_batch(batch_df: DataFrame, _: int) -> None:
        matches_df = matches_table.matching(batch_df, ["city"])
        new_labels_df, metrics = measured(
            checkpoint,
            batch_df.select("city").distinct().join(matches_df, "city", "left_anti"),
            n_labels=F.count("*"),
        )
        if metrics["n_labels"]:
            matches_df = matches_df.union(
                matches_table.append(
                    checkpoint(find_best_matches(new_labels_df, places))
                )
            )
        joined_df = Lookup.of(matches_df).join(batch_df, ["city"])
        enriched_table.add_new(
            tax_schedule.attach(joined_df), ["quote_id"], ["price_date", "area"]
        )

    projected_df = quotes.select(
        "quote_id", "area", "city", "price_date", "grade", "market", "price"
    )
    run_stream(projected_df.writeStream.foreachBatch(enrich_batch), folder, every)
    return enriched_table.read().drop("area")


def join_pump_prices(
    quotes: DataFrame, folder: str, within_hours: int = 168, every: str | None = None
) -> DataFrame:
    """Join tax-inclusive and tax-exclusive prices by label and date to compute ``tax_wedge``.

    Two quotes match if they were received at most ``within_hours`` apart, even across
    micro-batches. Corrections produce additional pairs.
    """
    spark = quotes.sparkSession
    sort_order = [order_by_day("price_date"), order_by_hash("area")]
    seen_table = Table(spark, f"{folder}/seen", SCHEMAS["raw_prices"], order=sort_order)
    wedges_table = Table(
        spark, f"{folder}/wedges", _TAX_WEDGES_SCHEMA, order=sort_order
    )

    def join_batch(batch_df: DataFrame, _: int) -> None:
        candidates_df = seen_table.add_new(batch_df, ["quote_id"], _PUMP_PRICE_KEY)
        wedges_table.add_new(
            compute_tax_wedges(candidates_df, within_hours),
            ["quote_id_inc", "quote_id_exc"],
            _PUMP_PRICE_KEY,
        )

    retail_df = quotes.filter(F.col("market").isin(RETAIL_INC_TAX, RETAIL_EXC_TAX))
    valid_df = retail_df.filter("price IS NOT NULL AND price_date IS NOT NULL")
    run_stream(valid_df.writeStream.foreachBatch(join_batch), folder, every)
    return wedges_table.read()


def compute_tax_wedges(
    quotes: DataFrame, within_hours: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Compute the ``join_pump_prices`` pairs from deduplicated quotes.

    The join key includes an arrival-time bucket to avoid a full cross product for frequently
    corrected prices. Skewed buckets are split into tiles and spread across several tasks.
    """
    epoch_hour = "timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01', received_at)"
    min_bucket, bucket, max_bucket = (
        f"floor(({epoch_hour} + {offset:d}) / {4 * within_hours + 4:d})"
        for offset in (-within_hours - 1, 0, within_hours + 1)
    )
    quote_struct = "struct(quote_id, price, received_at)"
    inc_tax_df = quotes.filter(F.col("market") == RETAIL_INC_TAX).selectExpr(
        *_PUMP_PRICE_KEY,
        f"{quote_struct} AS inc",
        f"explode(sequence({min_bucket}, {max_bucket})) AS period",
    )
    exc_tax_df = quotes.filter(F.col("market") == RETAIL_EXC_TAX).selectExpr(
        *_PUMP_PRICE_KEY, f"{quote_struct} AS exc", f"{bucket} AS period"
    )
    return (
        cogroup_tiles(inc_tax_df, exc_tax_df, [*_PUMP_PRICE_KEY, "period"], tile_rows)
        .selectExpr(*_PUMP_PRICE_KEY, "rights.exc", "inline(lefts)")
        .withColumn("exc", F.explode("exc"))
        .filter(
            f"abs(inc.received_at - exc.received_at) <= INTERVAL {within_hours:d} HOURS"
        )
        .selectExpr(
            "inc.quote_id AS quote_id_inc",
            "exc.quote_id AS quote_id_exc",
            *_PUMP_PRICE_KEY,
            "inc.price - exc.price AS tax_wedge",
        )
    )
