"""A folder of named Parquet tables, read with the library's fixed schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.sources import schemas


def read_existing(spark: SparkSession, path: str, schema, **options) -> DataFrame | None:
    """A Parquet table, or None if there is none at ``path``. Any other error is raised: storage
    that fails to answer must not be taken for a missing table."""
    try:
        return spark.read.options(**options).schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class TableSet:
    """Named tables under one folder: ``<root>/<name>.parquet`` (a file or a folder of files).

    Every known table is read with its fixed schema from :mod:`gavel.sources.schemas`, so the
    reader never infers types and Catalyst can prune columns and push filters into the scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = schemas.BY_TABLE.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """A streaming read of a table with its fixed schema. A table stored as a folder is
        watched as is; a table stored as one file is watched through its folder, filtered to
        that file name, so files of the same name that arrive later are picked up too."""
        import os

        reader = self.spark.readStream.schema(schemas.BY_TABLE[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        path = self.path(name)
        if os.path.isfile(path):
            return reader.option("pathGlobFilter", os.path.basename(path)).parquet(
                os.path.dirname(path))
        return reader.parquet(path)


class CatalogTables(TableSet):
    """The same named tables from a catalog database (``<database>.<name>``) instead of a
    folder. Known tables are projected to their fixed schemas, so jobs see the same columns
    and types whatever the storage format."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, database)
        self.database = database

    def path(self, name: str) -> str:
        return f"{self.database}.{name}"

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.table(self.path(name))
        schema = schemas.BY_TABLE.get(name)
        if schema is None:
            return df
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        return self.spark.readStream.table(self.path(name))
