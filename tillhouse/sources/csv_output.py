"""CSV exports that round-trip losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.swap import DirectorySwap

# RFC 4180 quoting with whitespace preserved. Null is an empty field; an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV, replacing any previous export, and return the data read back.

    Each file has a header. File names sort in partition order.
    """
    with DirectorySwap(df.sparkSession, path).whole() as staging_path:
        df.write.options(**_CSV_OPTIONS).csv(staging_path)
        rename_overflow_part_files(
            HadoopFileSystem(df.sparkSession, staging_path), staging_path
        )
    return read_csv(df.sparkSession, path, df.schema)


def rename_overflow_part_files(fs: HadoopFileSystem, folder: str) -> None:
    """Rename files whose part number exceeds Spark's five-digit padding so that they sort last."""
    for name in fs.matching(folder, "part-" + "[0-9]" * 6 + "*"):
        _, part_number, suffix = name.split("-", 2)
        fs.move(f"{folder}/{name}", f"{folder}/part-x{int(part_number):010d}-{suffix}")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by :func:`write_csv`."""
    # Without a distinct null sentinel, the reader also converts empty strings to null.
    options = {**_CSV_OPTIONS, "multiLine": True, "nullValue": uuid.uuid4().hex}
    return spark.read.schema(schema).options(**options).csv(path)
