"""Small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from warnpanel.equivalent_sql import equivalent_sql
from warnpanel.session import create_local_dataframe

# Names that collide with the operators' intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = [
    *"key KEY_ found part before fields node root group side bucket block line position".split(),
    *"count id start end window term weight total host page others digest vector".split(),
    "a.b",
    "odd `name`",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_rows() -> list[tuple]:
    """Build (id, text) rows with nulls, empty and long texts, duplicate ids and duplicate rows."""
    passage = generate_text(1, 60)
    long_text = "\n".join(generate_text(seed, 300) + "." for seed in range(100, 300))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (None, None),
        (None, passage),
        (-4, f"{generate_text(2, 20)}\n{passage}"),
        (5, generate_text(3, 70)),
        (5, generate_text(3, 70)),
        (5, generate_text(4, 70)),
        (6, "Ünï çödé İ 語 🙂\x00 x\x1cy\x85z"),
        (7, long_text),
        (2**62, long_text[:20_000]),
    ]


def make_documents_df(spark, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with three partitions."""
    return create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, using its name as a literal value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    table = result.toArrow()
    assert all(set(table[name].to_pylist()) == {name} for name in CONFLICTING_COLUMNS)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a generated table as row tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet").select(columns)
    return list(zip(*arrow_table.to_pydict().values()))


def assert_job_matches_sql(spark, job, data_dir: str) -> None:
    """Assert that the job returns the same columns, types and rows as its equivalent SQL."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(equivalent_sql(job)).to_arrow_table()
    actual = job(spark, data_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )
