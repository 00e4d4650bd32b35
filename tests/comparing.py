"""Helpers for comparing results with each other and with reference SQL on the same tables."""

from pathlib import Path
from typing import NamedTuple

import duckdb
import pandas as pd
import pyarrow as pa

from cabcarbon.plans.trip_data import STAGES_SQL


def run_sql(statement, source_dir):
    """Run a SQL statement in DuckDB against the Parquet tables in ``source_dir``.

    Tables are loaded first because, with views, DuckDB relies on Parquet statistics that ignore NaN.
    """
    with duckdb.connect() as conn:
        for path in Path(source_dir).glob("*.parquet"):
            conn.execute(f"CREATE TABLE {path.stem} AS SELECT * FROM '{path}'")
        return conn.sql(statement).to_arrow_table()


def expected_stage_rows(stage_name, source_dir):
    """Return a stage's reference SQL output as a pandas DataFrame."""
    return run_sql(f"{STAGES_SQL} SELECT * FROM {stage_name}", source_dir).to_pandas()


def assert_same_rows(actual, expected):
    """Assert equal columns, types and rows, ignoring row order. Doubles use a 1e-10 tolerance."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    pd.testing.assert_frame_equal(
        _sort_rows(actual), _sort_rows(expected), rtol=1e-10, atol=1e-10
    )


def _sort_rows(table):
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    # pandas represents both null and NaN as NaN, so add indicator columns to distinguish them.
    null_flags = {
        f"{name} is null": table[name].is_null().to_pandas() for name in float_columns
    }
    pdf = table.to_pandas().assign(**null_flags)
    sort_columns = [name for name in pdf if name not in float_columns] + float_columns
    rounded = pdf.round(dict.fromkeys(float_columns, 7))
    return pdf.loc[rounded.sort_values(sort_columns).index].reset_index(drop=True)


def collect_rows(df, *columns):
    """Collect rows as sorted tuples (nulls first), optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def collect_column(df, column):
    return [value for (value,) in collect_rows(df, column)]


def data_files(directory):
    """Return all Parquet file paths under a directory. Each write generates new file names."""
    return set(map(str, Path(directory).rglob("*.parquet")))


class ShuffleMetrics(NamedTuple):
    rows: int
    bytes: int


def measure_shuffles(spark, action):
    """Run ``action`` and return per-stage shuffle write metrics for all jobs it triggers."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids():
        context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    prior_job_ids = get_job_ids()
    action()
    stage_ids = {
        sid
        for job_id in get_job_ids() - prior_job_ids
        for sid in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        context.statusStore().lastStageAttempt(sid)
        for sid in stage_ids
        if tracker.getStageInfo(sid)
    ]
    return [
        ShuffleMetrics(stage.shuffleWriteRecords(), stage.shuffleWriteBytes())
        for stage in stages
    ]


def last_plan(spark):
    """Return the physical plan of the most recent action as a string."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return executions.last().physicalPlanDescription()
