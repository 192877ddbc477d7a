"""Export and archive tables for downstream jobs or later runs, and validate the written data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.operators.editions import count_changes
from pricepanel.plans.distances import update_route_archive, get_route_archive
from pricepanel.plans.outputs import Outputs
from pricepanel.runtime import create_local_dataframe, run_concurrently, store
from pricepanel.sources.published import PartitionFingerprints

# Maps each archived table to its content column.
ARCHIVED_TABLES = {
    "price_pages": "body",
    "price_workbooks": "payload",
    "raw_prices": "price",
}

# Stage columns that vary between rows of the same place and year.
_VARYING_COLUMNS = (
    "price_date",
    "grade",
    "market",
    "price",
    "tax_date",
    "tax",
    "road_distance",
)


def export_stage_tables(
    stages: Mapping[str, DataFrame], outputs: Outputs
) -> dict[str, DataFrame]:
    """Write stage tables as CSV and return them as read back, raising on a row count mismatch."""

    def write_and_validate(name: str) -> DataFrame:
        table = outputs.stage(name)
        stored = table.replace(stages[name])
        n_written = table.n_rows_written()
        n_stored = stored.count()
        if n_stored != n_written:
            raise OSError(f"{table.path} holds {n_stored} rows instead of {n_written}")
        return stored

    validated = run_concurrently(
        outputs.spark, *[partial(write_and_validate, name) for name in stages]
    )
    return dict(zip(stages, validated))


def republish(stages: Mapping[str, DataFrame], outputs: Outputs) -> DataFrame:
    """Overwrite published stage tables and count the changes between versions by state.

    ``n_before`` and ``n_after`` count the rows as read back, and ``n_new`` counts the distinct rows
    absent from the previous version. States that no longer occur are omitted.
    """

    def snapshot_previous(name: str) -> tuple[DataFrame, int]:
        table = outputs.stage(name)
        if table.edition() is None:
            return create_local_dataframe(outputs.spark, [], table.schema), 0
        return store(table.read()), table.n_rows_written()

    def summarize_changes(name: str, before: DataFrame, n_before: int) -> DataFrame:
        after = exported[name]
        n_after = outputs.stage(name).n_rows_written()
        state_col = "state" if "state" in after.columns else "state_origin"
        return (
            count_changes(
                before,
                after,
                state_col,
                after.drop(*_VARYING_COLUMNS).columns,
                n_before + n_after,
            )
            .withColumnRenamed(state_col, "state")
            .select(F.lit(name).alias("table_name"), "*")
            .filter("n_after > 0")
        )

    snapshots = run_concurrently(
        outputs.spark, *[partial(snapshot_previous, name) for name in stages]
    )
    exported = export_stage_tables(stages, outputs)
    return reduce(
        DataFrame.union,
        [
            summarize_changes(name, *snapshot)
            for name, snapshot in zip(stages, snapshots)
        ],
    )


def archive_tables(tables: Mapping[str, DataFrame], outputs: Outputs) -> DataFrame:
    """Archive ``ARCHIVED_TABLES`` in full, partitioned by year, and return partition statistics.

    Only changed partitions are written. A year's ``outcome`` is ``added``, ``rewritten`` or
    ``kept``; years no longer present in the table are omitted.
    """

    def archive_and_summarize(name: str) -> DataFrame:
        snapshot = outputs.snapshot(name, "yr")
        content_col = ARCHIVED_TABLES[name]
        outcome = _partition_outcome("yr", snapshot.refresh(tables[name]))
        stored = snapshot.read()
        is_string_or_binary = dict(stored.dtypes)[content_col] in ("string", "binary")
        n_bytes = (
            F.ifnull(F.octet_length(content_col), F.lit(0))
            if is_string_or_binary
            else F.lit(0)
        )
        return stored.groupBy(F.lit(name).alias("table_name"), "yr").agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(content_col)).alias("n_null"),
            F.sum(n_bytes).alias("n_bytes"),
            outcome,
        )

    summaries = run_concurrently(
        outputs.spark, *[partial(archive_and_summarize, name) for name in tables]
    )
    return reduce(DataFrame.unionByName, summaries)


def archive_responses(
    panel: DataFrame, responses: DataFrame, outputs: Outputs
) -> DataFrame:
    """Archive the selected route response for each city pair and return monthly statistics.

    Each ``landed_month`` has ``n_pairs``, the total body size ``n_bytes`` and an ``outcome`` as in
    ``archive_tables``. Pairs without a response are counted under a null month.
    """
    outcome = _partition_outcome(
        "landed_month", update_route_archive(panel, responses, outputs)
    )
    stored = get_route_archive(outputs).read()
    return stored.groupBy("landed_month").agg(
        F.count("*").alias("n_pairs"),
        F.sum(F.ifnull(F.octet_length("body"), F.lit(0))).alias("n_bytes"),
        outcome,
    )


def _partition_outcome(partition_col: str, outcomes: PartitionFingerprints) -> Column:
    outcome_expr = F.when(F.lit(False), "")
    for partition_value, outcome in outcomes.items():
        outcome_expr = outcome_expr.when(
            F.col(partition_col).eqNullSafe(partition_value), outcome
        )
    return outcome_expr.alias("outcome")
