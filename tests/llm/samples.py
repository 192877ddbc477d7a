"""Small test corpora. All texts, including the insults, are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricepanel.llm.tables import SCHEMAS
from tests.support import create_df

SYLLABLES = {
    "aa": "ka lo mi ta ne su ri po".split(),
    "bb": "sch ung keit ver ach ein ber zu".split(),
    "cc": "éau que oi ment è tre eux ill".split(),
}

# Input column names that could collide with output or temporary columns.
CLASHING_COLUMNS = (
    "text_hash _id _own _salt _Guess _count _draw key n row start part node group digest count "
    "target size leak first rank_ `dotted.name`"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "one",
    "é",
    "\x00\x1f",
    "日本語のテキスト 🙂",
]


def words(rng: random.Random, n_words: int, language: str = "aa") -> list[str]:
    """Generate random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(words(rng, n_words, language))


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` tuples or bare texts, whose ID is their index."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (idx, row) for idx, row in enumerate(rows)
    ]
    return create_df(spark, "doc_id long, text string", rows_with_ids)


def with_clashing_columns(df, *output_columns):
    """Add ``CLASHING_COLUMNS``, plus the given output columns with the wrong data type."""
    return df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in (*CLASHING_COLUMNS, *output_columns))
    )


def assert_clashing_columns_preserved(df):
    assert {tuple(row) for row in df.select(*CLASHING_COLUMNS).collect()} == {
        ("mine",) * len(CLASHING_COLUMNS)
    }


def write_tables(folder, **rows_by_table):
    """Write all corpus tables as Parquet and return the folder. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
        table = pa.Table.from_struct_array(
            pa.array(rows_by_table.get(name, []), struct_type)
        )
        pq.write_table(table, Path(folder, f"{name}.parquet"))
    return str(folder)


def run_reference_sql(folder, sql):
    """Run ``sql`` in DuckDB against the corpus tables in ``folder`` and return the rows."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{Path(folder, name)}.parquet'"
        )
    return connection.sql(sql).fetchall()
