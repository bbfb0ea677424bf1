"""Export a DataFrame of any size as CSV files that other tools can read without data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources import paths, versions
from tillhouse.sources.parquet import SUCCESS_MARKER_OPTIONS

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_csv(df: DataFrame, export_dir: str) -> str:
    """Write one CSV file per partition, each with a header, and return the output directory.

    The output is a new ``version=N`` under ``export_dir``, which ``read_export`` uses once it is
    committed. Nothing is deleted, so a failed export leaves the previous version readable.
    Empty strings and nulls are both written as empty fields.
    """
    version_path = versions.get_next_version_path(df.sparkSession, export_dir)
    df.write.options(**_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS).csv(
        version_path, emptyValue=""
    )
    return version_path


def read_export(spark: SparkSession, export_dir: str, schema: StructType) -> DataFrame:
    """Read the latest committed export in ``export_dir``, given the schema it was written with."""
    version_path = versions.get_latest_version_path(spark, export_dir)
    if version_path is None:
        raise FileNotFoundError(f"There is no complete export in {export_dir}.")
    return spark.read.options(**_CSV_OPTIONS).csv(
        paths.escape_glob(version_path), schema, multiLine=True
    )
