"""Synthetic text generators and sample corpus helpers for the text operator tests."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tablewright.llm import jobs


def make_filler_words(count: int, seed: int = 0) -> list[str]:
    """Generate random filler words that are unlikely to occur in other test data."""
    rng = random.Random(seed)
    return ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=7)) for _ in range(count)]


def prose(word_count: int, seed: int = 0) -> str:
    return " ".join(make_filler_words(word_count, seed))


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def read_sample_table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def assert_job_matches_its_sql(spark, data_dir: str, job, *tables: str) -> DataFrame:
    """Run a job and assert that its leading columns match its reference SQL run in DuckDB."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(jobs.expected_sql(job.__name__)).to_arrow_table()
    result_df = job(spark, data_dir)
    sort_keys = [(name, "ascending") for name in expected.column_names[:2]]
    actual = result_df.toArrow().select(range(expected.num_columns))
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by(sort_keys).to_pylist() == expected.sort_by(sort_keys).to_pylist()
    )
    return result_df
