"""Reading the lake's raw input tables from a folder of Parquet files, at once or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "kline_envelopes", "feed_responses", "trades", "bar_feed", "instruments",
    "positions", "sample_paths", "questions", "lake_files", "events", "lineitem",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table. Parquet carries its schema, so nothing is inferred;
    columns a job does not select are pruned from the scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_parquet(spark: SparkSession, source: str, files_per_batch: int | None = None,
                   file_glob: str | None = None) -> DataFrame:
    """A file stream of the Parquet files in the ``source`` folder, optionally only those
    matching ``file_glob``. A source named ``<table>.parquet`` is one file or a folder of part files."""
    batch_reader = spark.read if file_glob is None else spark.read.option("pathGlobFilter", file_glob)
    reader = spark.readStream.schema(batch_reader.parquet(source).schema)
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = source.rstrip("/")
    # A stream takes a single file only by a pattern, here one that matches just this name.
    return reader.parquet(f"{source[:-1]}[t]" if source.endswith(".parquet") else source)
