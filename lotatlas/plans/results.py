"""Helpers for writing job outputs and reports."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotatlas.sources.files import HadoopFileSystem
from lotatlas.workspace import new_staging_path

log = logging.getLogger("lotatlas")
_PREVIEW_ROWS = 20


def publish(
    df: DataFrame, output_dir: str | None, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write `df` as Parquet to `output_dir`, which must not exist, or to a new staging path, and read it back.

    The output is published with an atomic rename, so an interrupted job can safely be rerun.
    """
    spark = df.sparkSession
    fs = HadoopFileSystem(spark)
    output_path = str(output_dir or new_staging_path(spark, name)).rstrip("/")
    if fs.exists(output_path):
        raise FileExistsError(f"{output_path} already exists.")
    temp_path = f"{output_path}.draft-{uuid.uuid4().hex}"
    df.write.parquet(temp_path, partitionBy=partition_by)
    fs.rename(temp_path, output_path)
    log.info("Wrote %s to %s", name, output_path)
    return spark.read.schema(df.schema).parquet(output_path).select(*df.columns)


def build_metrics_df(
    spark: SparkSession, metrics: Sequence[dict], schema: str
) -> DataFrame:
    """Build a DataFrame from the metrics that jobs recorded with their commits."""
    return spark.tvf.inline(
        F.from_json(F.lit(json.dumps(metrics)), f"array<struct<{schema}>>")
    )


def write_report(title: str, metrics_df: DataFrame) -> DataFrame:
    """Write a summary table, log its path and first rows, and return the written table."""
    report_df = publish(metrics_df, None, title.lower().replace(" ", "_"))
    for row in report_df.orderBy(*report_df.columns).take(_PREVIEW_ROWS):
        log.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )
    return report_df
