"""Tables that support idempotent loads. Each table assumes a single writer."""

import secrets
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.dedup import absent_from, filter_new_rows
from tillhouse.operators.lookup import is_known_small
from tillhouse.operators.periods import YEAR_PARTITION
from tillhouse.schemas import INT, columns, concat_schemas
from tillhouse.session import materialize
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.swap import DirectorySwap

COMPRESSION = "zstd"

# The folder name under which Spark stores a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``. Raises if a column is missing."""
    return df.selectExpr(*schema.names).to(schema)


class KeyedTable(ABC):
    """A table with a declared schema and key. Reads as empty until the first write."""

    spark: SparkSession
    schema: StructType
    key: Sequence[str]

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has ever been written."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows whose keys are known to be new."""

    @abstractmethod
    def remove(self, df: DataFrame) -> None:
        """Atomically delete the rows whose keys appear in ``df``."""

    def read_for_update(self) -> DataFrame:
        """Read the table before modifying it. For use by the table's writer only."""
        return self.read()

    def insert_absent(self, df: DataFrame) -> None:
        """Insert the rows whose keys are not in the table yet. Existing rows are never updated."""
        existing_keys = self.read_for_update().select(*self.key)
        if not is_known_small(existing_keys):
            df = materialize(conform_to_schema(df, self.schema))
        self.append(filter_new_rows(df, existing_keys, self.key))


@dataclass(frozen=True)
class ParquetTable(KeyedTable):
    """A table stored as a plain Parquet folder."""

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()

    def exists(self) -> bool:
        return HadoopFileSystem(self.spark, self.path).exists(self.path)

    def recover(self) -> None:
        """Complete an interrupted overwrite. Only the table's writer may call this."""
        DirectorySwap(self.spark, self.path).finish()

    def read(self) -> DataFrame:
        return self._scan(self.schema)

    def read_for_update(self) -> DataFrame:
        self.recover()
        return self.read()

    def append(self, df: DataFrame) -> None:
        # A killed job leaves the output of its finished tasks in the committer's work folder. With
        # the default attempt ID, the next append would commit those files too, duplicating rows.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(df).options(**attempt_options).mode("append").parquet(self.path)

    def remove(self, df: DataFrame) -> None:
        self.replace(absent_from(self.read_for_update(), df, self.key))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        with DirectorySwap(self.spark, self.path).whole() as staging_path:
            self._writer(df).parquet(staging_path)

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` if it does not exist yet."""
        self.recover()
        if not self.exists():
            self.replace(df)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return conform_to_schema(df, self.schema).write.option(
            "compression", COMPRESSION
        )

    def _scan(self, schema: StructType) -> DataFrame:
        if DirectorySwap(self.spark, self.path).is_unfinished():
            raise RuntimeError(
                f"{self.path} is half replaced; run the job that writes it again"
            )
        if not self.exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)


class YearPartitionedTable(ParquetTable):
    """A table partitioned by year of ``order_date``, so years can be processed independently."""

    def read(self) -> DataFrame:
        return self.read_with_year().drop(YEAR_PARTITION)

    def read_with_year(self) -> DataFrame:
        """Read the table with its partition column, so filters on it can prune partitions."""
        return self._scan(concat_schemas(self.schema, columns(**{YEAR_PARTITION: INT})))

    def read_years(self, years: Collection[int | None]) -> DataFrame:
        """Read the given year partitions; ``None`` selects rows with a null date."""
        return self.read_with_year().filter(_year_is_in(years)).drop(YEAR_PARTITION)

    def read_other_years(self, years: Collection[int | None]) -> DataFrame:
        return self.read_with_year().filter(~_year_is_in(years)).drop(YEAR_PARTITION)

    def replace_years(self, years: Collection[int | None], df: DataFrame) -> None:
        """Overwrite only the given year partitions. All rows of ``df`` must fall in ``years``."""
        if not years:
            return
        partitions = [
            f"{YEAR_PARTITION}={NULL_PARTITION if year is None else year}"
            for year in years
        ]
        with DirectorySwap(self.spark, self.path).subfolders(
            partitions
        ) as staging_path:
            self._writer(df).parquet(staging_path)

    def compact(self, year: int) -> None:
        """Compact a year's small files into fewer files, range-partitioned by the table key."""
        self.recover()
        self.replace_years(
            [year], self.read_years([year]).repartitionByRange(*self.key)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        with_year_df = conform_to_schema(df, self.schema).withColumn(
            YEAR_PARTITION, F.year("order_date")
        )
        # Sorting lets range filters on order ID or date skip most Parquet pages.
        writer = with_year_df.sortWithinPartitions(YEAR_PARTITION, "order_id").write
        return writer.option("compression", COMPRESSION).partitionBy(YEAR_PARTITION)


def _year_is_in(years: Collection[int | None]) -> Column:
    matches_year = F.col(YEAR_PARTITION).isin(
        [year for year in years if year is not None]
    )
    return F.when(F.col(YEAR_PARTITION).isNull(), None in years).otherwise(matches_year)
