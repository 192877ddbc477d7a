"""Parallel record boundary detection for large CSV files with multiline values.

A task that starts in the middle of a file can't tell whether it is inside a quoted value. However,
only a line with an odd number of quotes (``is_turn``) toggles the quote state. A first pass counts
these lines per split, and their running sum over the file gives each split's initial state. A split
with no toggles that starts outside a quoted value contains only complete records and needs no
shuffle. In the other splits, each line gets a running toggle count, and the lines from an opening
toggle to its closing toggle are concatenated into one record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.operators.lookup import Lookup
from pricepanel.runtime import measured, store, cpu_bound_task_count

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_COMPLETE_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

# `from_csv` treats this Unicode noncharacter as a record terminator.
_SENTINEL_CHAR = "\uffff"

_SPLIT_KEY = ["file", "split"]


def is_misquoted(line: Column) -> Column:
    """Check whether a line has an unclosed quote, or a stray one in the middle of a value."""
    return line.contains('"') & ~line.rlike(_COMPLETE_RECORD)


def find_records(text_df: DataFrame, header: Sequence[str]) -> DataFrame | None:
    """Reassemble ``spark.read.text`` output into one row per CSV ``record``, excluding headers.

    Empty lines between records are dropped. Returns None if a stray or unclosed quote makes quote
    counting unreliable, or if a file's header doesn't match ``header``. These checks run before
    any lines are concatenated, so no group can grow beyond a single record.
    """
    lines_df = _add_line_positions(text_df)
    splits_df = store(_summarize_splits(lines_df))
    is_simple_split = F.expr("split > 0 AND n_turns = 0 AND turns_before % 2 = 0")
    is_invalid_split = (
        F.col("unclosed") | F.col("reserved") | is_simple_split & F.col("misquoted")
    )
    if not splits_df.filter(is_invalid_split).isEmpty():
        return None

    split_lookup = Lookup.of(
        _assign_splits_round_robin(splits_df.filter(~is_simple_split)), n=F.count("*")
    )
    n_tasks = max(
        split_lookup.measures["n"], cpu_bound_task_count(text_df.sparkSession)
    )
    shuffled_df = split_lookup.join(
        lines_df, _SPLIT_KEY, "inner", even=True
    ).repartitionById(n_tasks, "task")
    is_invalid_line = is_misquoted(_balance_line_quotes()) | F.col(
        "is_first"
    ) & ~_is_header(header)
    annotated_df, metrics = measured(
        store,
        _propagate_split_offsets(shuffled_df),
        n_wrong=F.count_if(is_invalid_line),
    )
    if metrics["n_wrong"]:
        return None

    is_fragment = F.expr("is_turn OR turns_before % 2 = 1")
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "position", "line")))
    multiline_df = (
        annotated_df.filter(is_fragment)
        .groupBy("file", F.expr("turns_before div 2"))
        .agg(F.array_join(sorted_lines["line"], "\n").alias("line"))
    )
    return (
        split_lookup.join(
            lines_df.select(*_SPLIT_KEY, "line"), _SPLIT_KEY, "left_anti", even=True
        )
        .select("line")
        .union(annotated_df.filter(~is_fragment & ~F.col("is_first")).select("line"))
        .union(multiline_df.select("line"))
        .filter("line != ''")
        .toDF("record")
    )


def _add_line_positions(text_df: DataFrame) -> DataFrame:
    """Add each line's file, split, position and quote toggle flag.

    A single task reads each split sequentially, so ``position`` orders the lines within a split.
    """
    return text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS position",
        "value AS line",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 AS is_turn""",
    )


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Return one row per split with error flags and ``turns_before``, its file's prior toggles."""
    file_window = Window.partitionBy("file")
    line = F.col("line")
    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        F.count_if("is_turn").alias("n_turns"),
        F.max(is_misquoted(line)).alias("misquoted"),
        F.max(line.contains(_SENTINEL_CHAR)).alias("reserved"),
    )
    prior_toggles = F.sum("n_turns").over(file_window.orderBy("split")) - F.col(
        "n_turns"
    )
    has_unclosed_quote = F.sum("n_turns").over(file_window) % 2 == 1
    return splits_df.withColumns(
        {"turns_before": prior_toggles, "unclosed": has_unclosed_quote}
    )


def _assign_splits_round_robin(splits_df: DataFrame) -> DataFrame:
    """Assign each file's splits to consecutive ``task`` IDs; hash partitioning would cause skew."""
    split_number = F.row_number().over(Window.partitionBy("file").orderBy("split"))
    task_id = F.shiftrightunsigned(F.hash("file"), 2) + split_number
    return splits_df.select(*_SPLIT_KEY, "turns_before", task_id.alias("task"))


def _propagate_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each line's ``turns_before`` from its split's offset; flag each file's first line."""
    split_window = Window.partitionBy("task", *_SPLIT_KEY).orderBy("position")
    toggles = F.col("is_turn").cast("long")
    prior_toggles = F.col("turns_before") + F.sum(toggles).over(split_window) - toggles
    is_first = (F.col("split") == 0) & (F.row_number().over(split_window) == 1)
    return lines_df.withColumns({"turns_before": prior_toggles, "is_first": is_first})


def _balance_line_quotes() -> Column:
    """Make a line a standalone record by adding a quote at each end that is inside a value."""
    return F.expr("""repeat('"', turns_before % 2) || line
                     || repeat('"', (turns_before + int(is_turn)) % 2)""")


def _is_header(column_names: Sequence[str]) -> Column:
    header_pattern = ",".join(rf'(\Q{name}\E|"\Q{name}\E")' for name in column_names)
    return F.col("line").rlike(rf"(?i)\A{header_pattern}\z")
