"""File-based stream sources."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kopascore.sources.tables import SCHEMAS


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` arriving in ``folder`` (``<name>.parquet`` and
    ``<name>-*.parquet``, each a file or a folder of part files), with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(os.path.join(folder, f"{{{name},{name}-*}}.parquet"))
