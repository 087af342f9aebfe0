"""Reading corpus tables and drawing bounded training samples from them."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.session import configure, run_dir
from candlelake.sources.tables import read_table


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, name)


def fold(key: Column, folds: int) -> Column:
    """Fold number of a row: CRC-32 of the key as text, modulo ``folds``.
    Null where the key is null."""
    return F.crc32(key.cast("string").cast("binary")) % F.lit(folds)


def sample_per_class(rows: DataFrame, label: str, key: str, per_class: int, max_classes: int = 256) -> DataFrame:
    """About ``per_class`` rows of each of the ``max_classes`` most frequent labels.

    A row is drawn by the hash of its key, so the sample is the same on every
    run and needs no sort or shuffle of the texts: only label counts are
    aggregated first. Rows with a null label or key are never drawn.
    """
    labelled = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    counts = labelled.groupBy(label).count().orderBy(F.desc("count"), label).limit(max_classes).collect()
    if not counts:
        return labelled.limit(0)
    share = F.create_map(*[F.lit(x) for row in counts for x in (row[0], min(1.0, per_class / row[1]))])
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return labelled.where(draw < F.coalesce(share[F.col(label)], F.lit(0.0)))


def spare_name(rows: DataFrame, name: str) -> str:
    """A column name that the rows do not have: ``name``, with underscores added if needed."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def as_one_column(rows: DataFrame, name: str) -> DataFrame:
    """The rows as a single struct column, so that columns added beside it can't clash with theirs."""
    return rows.select(F.struct(*[rows[f"`{c}`"] for c in rows.columns]).alias(name))


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows, written once as Parquet in the cluster's shared folder.

    For results that are read several times: later steps read only the columns
    they use, and a lost executor costs no work before this point.
    """
    path = run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI in shared storage, and the path inside it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)
