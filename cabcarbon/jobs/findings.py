"""Helpers for logging the small DataFrames of counts and check results that jobs produce."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row

from cabcarbon.session import parallel_map


def log_rows(log: logging.Logger, title: str, findings: DataFrame) -> list[Row]:
    """Collect, log and return the rows of a small DataFrame.

    Intended for results whose size is bounded by the number of fleets, checks and months.
    """
    rows = sorted(findings.collect(), key=lambda row: tuple(map(str, row)))
    for row in rows:
        values = ", ".join(f"{name}={value}" for name, value in row.asDict().items())
        log.info("%s: %s", title, values)
    return rows


def log_all_findings(
    log: logging.Logger, findings: Mapping[str, DataFrame]
) -> list[list[Row]]:
    """Run ``log_rows`` concurrently on several DataFrames, keyed by title."""
    spark = next(iter(findings.values())).sparkSession
    return parallel_map(
        spark, lambda title: log_rows(log, title, findings[title]), findings
    )
