"""Read-only access to a directory of Parquet inputs, such as a bronze extract for analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from tillhouse.sources import paths
from tillhouse.sources.warehouse import MissingTableError


class Dataset:
    """Tables stored as ``NAME.parquet``, except ``bronze_FEED`` maps to ``raw_FEED.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def exists(self, name: str) -> bool:
        return bool(
            paths.glob_paths(
                self.spark, self.folder, paths.escape_glob(self._file_name(name))
            )
        )

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise MissingTableError(
                f"There is no {self._file_name(name)} in {self.folder}."
            )
        return self.spark.read.parquet(
            paths.escape_glob(f"{self.folder}/{self._file_name(name)}")
        )

    def fingerprint(self, name: str) -> str:
        """Return a hex hash of the table's file paths, sizes and mtimes for change detection."""
        metadata_cols = (
            f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
        )
        file_hashes_df = (
            self.read(name).select(xxhash64(*metadata_cols).alias("file")).distinct()
        )
        return file_hashes_df.agg(F.hex(bit_xor("file"))).first()[0] or "0"

    @staticmethod
    def _file_name(name: str) -> str:
        layer, _, feed = name.partition("_")
        return f"raw_{feed}.parquet" if layer == "bronze" else f"{name}.parquet"
