"""Test helpers for building small inputs and comparing results."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casepipe import schemas
from casepipe.definitions import load_sql_definition

day = date.fromisoformat

DEPARTMENT_SQL = r"regexp_replace(trim(departamento, ' '), '^([0-9])$', '0\1')"
MUNICIPALITY_SQL = r"regexp_replace(trim(ciudad_municipio, ' '), '^([0-9]{4})$', '0\1')"
PRINCIPAL_DATE_SQL = "coalesce(fecha_diagnostico, fecha_reporte_web)::DATE"


def parse_utc_timestamp(text: str) -> datetime:
    """Parse an ISO string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(schema: StructType, records: Iterable[dict]) -> pa.Table:
    """Create an Arrow table from dictionaries. Missing columns are null, and timestamps may be ISO strings."""

    def convert_value(name, value):
        return (
            parse_utc_timestamp(value)
            if isinstance(value, str) and schema[name].dataType == schemas.TIMESTAMP
            else value
        )

    converted = [
        {name: convert_value(name, value) for name, value in record.items()}
        for record in records
    ]
    return pa.Table.from_pylist(converted, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: StructType, *records: dict) -> DataFrame:
    """Create a DataFrame from dictionaries, converting values as in `create_arrow_table`."""
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def cases(spark: SparkSession, *records: dict) -> DataFrame:
    """Create a cases DataFrame. Each case ID defaults to the record's 1-based position."""
    return create_df(
        spark,
        schemas.CASES,
        *({"id_de_caso": n, **record} for n, record in enumerate(records, 1)),
    )


def make_revision(
    revision_id: int, case_id: int, published_at: str, **overrides
) -> dict:
    """Build a revision record. By default it is received at publication time and is not a withdrawal."""
    defaults = {
        "published_at": published_at,
        "received_at": published_at,
        "withdrawn": False,
    }
    return {"revision_id": revision_id, "id_de_caso": case_id, **defaults, **overrides}


def revisions(spark: SparkSession, *records: dict) -> DataFrame:
    """Create a DataFrame of case revisions."""
    return create_df(spark, schemas.CASE_REVISIONS, *records)


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, rounding floats in the sort key so tiny differences do not affect the order."""

    def sort_key(value):
        return value is not None, round(value, 6) if isinstance(value, float) else value

    return sorted(records, key=lambda record: tuple(map(sort_key, record)))


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def rows(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with timestamps in UTC."""
    return _to_sorted_tuples(
        (df.select(*column_names) if column_names else df).toArrow()
    )


def assert_rows_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in order, comparing floats with a tolerance."""
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-11) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(query))


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the result of `run_sql` as sorted tuples."""
    return _to_sorted_tuples(run_sql(data_dir, query))


def assert_matches_definition(
    spark: SparkSession, job: Callable, data_dir: str
) -> None:
    """Assert that the job returns the same columns, types and rows as its SQL definition."""
    actual = job(spark, data_dir).toArrow()
    expected = run_sql(data_dir, load_sql_definition(job))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_close(_to_sorted_tuples(actual), _to_sorted_tuples(expected))


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    lines, skipped_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :"))
        if skipped_depth is None or depth <= skipped_depth:
            skipped_depth = depth if "== Initial Plan ==" in line else None
            lines.append(line)
    return "\n".join(lines)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""
    df.collect()
    pending_nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    records_written = 0
    while pending_nodes:
        node = pending_nodes.pop()
        if node.nodeName() == "Exchange":
            records_written += node.metrics().apply("shuffleRecordsWritten").value()
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        pending_nodes += (
            [node.plan()] if node.nodeName().endswith("QueryStage") else children
        )
    return records_written


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run in the block, ordered by stage ID."""
    context = spark.sparkContext
    tag = uuid4().hex
    stages = []
    context.addJobTag(tag)
    try:
        yield stages
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    tracker = context.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag))
    stage_attempts = map(
        jvm_context.statusStore().lastStageAttempt,
        sorted({stage_id for job in jobs for stage_id in job.stageIds}),
    )
    stages.extend(stage for stage in stage_attempts if stage.numCompleteTasks())


@contextmanager
def unreadable(folder: Path, pattern: str) -> Iterator[None]:
    """Temporarily corrupt the Parquet files in matching directories so the block fails if it reads or replaces any."""
    original_contents = {
        path: path.read_bytes() for path in folder.glob(f"{pattern}/**/*.parquet")
    }
    assert original_contents
    # Synthetic corrupt content for the tests.
    corrupt_bytes = b"deliberately not Parquet"
    for path in original_contents:
        path.write_bytes(corrupt_bytes)
    yield
    for path, content in original_contents.items():
        assert path.read_bytes() == corrupt_bytes
        path.write_bytes(content)


def list_data_files(folder: Path) -> set[str]:
    """Return the relative paths of the Parquet files under `folder` that are visible to readers."""
    relative_paths = (path.relative_to(folder) for path in folder.rglob("*.parquet"))
    return {
        str(path) for path in relative_paths if not path.parts[0].startswith(("_", "."))
    }


@contextmanager
def settings(spark: SparkSession, changes: dict) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def inject_failure(df: DataFrame, condition: Column, column: str) -> DataFrame:
    """The same rows, except that computing `column` fails with "stopped by the test" where the condition holds."""
    return df.withColumn(
        column,
        when(condition, raise_error("stopped by the test")).otherwise(col(column)),
    )


def stop_here(*_args, **_options):
    """Raise an injected failure. Use as a stub for any step to make the job fail there."""
    raise RuntimeError("stopped by the test")


def expect_injected_failure():
    """Expect a block to raise the error from `inject_failure` or `stop_here`."""
    return pytest.raises(Exception, match="stopped by the test")
