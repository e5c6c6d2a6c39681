"""Reading the ledger extracts with their declared schemas."""

from __future__ import annotations

import os
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.sources.schemas import KEYS, SCHEMAS


class SchemaMismatch(ValueError):
    """An extract's stored columns or types differ from the declared schema."""


def check_schema(name: str, df: DataFrame) -> DataFrame:
    """Fail unless ``df`` has every declared column with its declared type; keep only those."""
    declared = SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"{field.name} missing")
        elif stored[field.name] != field.dataType:
            problems.append(f"{field.name} is {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select([F.col(f.name) for f in declared.fields])


# Extracts whose stored schema was checked, by (path, format), with the modification time and
# length they had then. Inferring a schema reads file footers on the driver; an unchanged
# extract is read with its declared schema instead.
_CHECKED: dict[tuple[str, str], tuple[int, int]] = {}

# The (path, format, modification time, length) each extract frame was read from, so facts
# about an unchanged extract (such as row counts) can be reused across reads.
_ORIGIN: "weakref.WeakKeyDictionary[DataFrame, tuple]" = weakref.WeakKeyDictionary()


def origin_of(df: DataFrame):
    """Where ``df`` was read from as an extract, with that file's signature; else None."""
    return _ORIGIN.get(df)


def _signature(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    if status.isDirectory():  # its own time and length say nothing about the files below it
        return None
    return status.getModificationTime(), status.getLen()


def _read_merged(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """The extract with the types of all its files; files that disagree are a mismatch."""
    try:
        return spark.read.option("mergeSchema", "true").format(fmt).load(path)
    except Exception as exc:
        if "CANNOT_MERGE" in str(exc) or "merging schema" in str(exc):
            raise SchemaMismatch(f"{path}: files differ in their types: {exc}") from exc
        raise


def read_extract(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one extract ``<folder>/<name>.<fmt>`` and check it against its declared schema.

    Parquet and ORC carry their own types. Those of a single file are checked the first time it
    is read and again whenever its modification time or length changes, those of a folder each
    time. Text formats are read with the declared schema directly.
    """
    path = os.path.join(folder, f"{name}.{fmt}")
    if fmt in ("parquet", "orc"):
        signature = _signature(spark, path)
        if signature is not None and _CHECKED.get((path, fmt)) == signature:
            df = spark.read.schema(SCHEMAS[name]).format(fmt).load(path)
        else:
            df = check_schema(name, _read_merged(spark, path, fmt))
            if signature is not None:
                _CHECKED[(path, fmt)] = signature
        if signature is not None:
            _ORIGIN[df] = (path, fmt) + tuple(signature)
        return df
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


class Ledger:
    """The input tables of one ledger, read lazily on first use.

    Tables can come from a folder of extracts (:meth:`from_folder`) or from DataFrames that
    already hold the declared columns (:meth:`from_frames`).
    """

    def __init__(self, spark: SparkSession, loader):
        self.spark = spark
        self._loader = loader
        self.tag = uuid.uuid4().hex  # names the tables built from this ledger
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> "Ledger":
        return cls(spark, lambda name: read_extract(spark, folder, name, fmt))

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Ledger":
        def load(name):
            if name not in frames:
                return spark.createDataFrame([], SCHEMAS[name])
            return check_schema(name, frames[name])
        return cls(spark, load)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._loader(name)
        return self._tables[name]

    def unique(self, name: str, *, subset=None) -> DataFrame:
        """The table with exact repeats dropped, using its key (equal keys are copies)."""
        return self.table(name).dropDuplicates(list(subset or KEYS[name]))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)


def load_ledger(spark: SparkSession, source: str, fmt: str = "parquet") -> Ledger:
    """Open the ledger extracts in ``source``; each table is checked when first read."""
    return Ledger.from_folder(spark, source, fmt)
