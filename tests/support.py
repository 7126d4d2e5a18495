"""Helpers for building input directories and comparing results."""

import csv
import datetime
import json
import math
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from claimcast.operators.lookups import MAX_LOOKUP_BYTES_SETTING
from claimcast.operators.ordering import MIN_BLOCK_ROWS_SETTING
from claimcast.sources.schemas import TABLES
from claimcast.sources.workspace import get_shared_folder

# Force the ordering operators to split even small groups into blocks.
TINY_BLOCK_SETTINGS = {MIN_BLOCK_ROWS_SETTING: "3"}

# Force large-input query plans on small tables, in a time zone with daylight saving time.
LARGE_INPUT_SETTINGS = {
    **TINY_BLOCK_SETTINGS,
    MAX_LOOKUP_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


def day(offset, **timedelta_kwargs):
    """Return the datetime `offset` days after 2021-01-01, plus any extra timedelta units."""
    return datetime.datetime(2021, 1, 1) + datetime.timedelta(
        days=offset, **timedelta_kwargs
    )


def add_file(input_dir, table_name, rows):
    """Append dict rows to a table as one Parquet part file. Missing columns are null."""
    table_dir = Path(input_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def write_tables(input_dir, files=1, **tables):
    """Write every input table and return the directory path. Omitted tables are written empty."""
    for table_name in TABLES:
        for part in range(files):
            add_file(input_dir, table_name, tables.get(table_name, [])[part::files])
    return str(input_dir)


def frame(spark, table_name, rows):
    """Create a DataFrame from dict rows using the named table's schema."""
    schema = TABLES[table_name]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def read_csv_rows(directory):
    """Read the rows of all CSV files in a directory, in file name order."""
    rows = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_json_rows(directory):
    """Read the records of all JSON Lines files in a directory."""
    texts = (
        path.read_text(encoding="utf-8")
        for path in sorted(Path(directory).glob("*.json"))
    )
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


def read_json_document(directory):
    """Concatenate a directory's part files and parse them as a single JSON document."""
    return json.loads(
        b"".join(path.read_bytes() for path in sorted(Path(directory).glob("part-*")))
    )


def list_staged_tables(spark):
    """Return the paths of the intermediate tables currently in the shared folder."""
    return set(Path(urlparse(get_shared_folder(spark)).path).glob("stage-*"))


def pairwise_auc(labels, scores):
    """Compute the AUC by brute force, comparing every positive with every negative."""
    labels = np.array(labels, bool)
    scores = np.array(scores)
    signs = np.sign(scores[labels][:, None] - scores[~labels])
    return (signs.mean() + 1) / 2 if signs.size else None


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(query, input_dir):
    """Run a DuckDB query over the tables in an input directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result_df, query, input_dir):
    """Assert that a DataFrame matches the query's columns, types and rows, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(query, input_dir)
    assert actual.schema.names == expected.schema.names
    assert _element_types(actual) == _element_types(expected)
    assert_same_rows(_to_row_tuples(actual), _to_row_tuples(expected))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a 1e-9 tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert _close(got, wanted), f"{got} != {wanted}"


def _element_types(table):
    return [
        getattr(data_type, "value_type", data_type) for data_type in table.schema.types
    ]


def _to_row_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return repr([_sort_key(item) for item in value])
    return f"{round(value, 7) + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _close(got, wanted):
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
