"""The shared writer for all Parquet output, and the success marker for committed writes."""

from pyspark.sql import DataFrame

from tillhouse.sources import paths

SUCCESS_MARKER = "_SUCCESS"

# Always write the success marker, regardless of the cluster's defaults.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_WRITE_OPTIONS = {
    **SUCCESS_MARKER_OPTIONS,
    # Zstd level 1 is about as fast as Snappy, which cannot compress the fact tables' hex keys.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def write(
    rows: DataFrame, folder: str, mode: str = "error", partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet with a success marker and return a DataFrame over ``folder``."""
    rows.write.options(**_WRITE_OPTIONS).parquet(folder, mode, partition_by)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(
        paths.escape_glob(folder)
    )
    if partition_by and not paths.glob_paths(
        rows.sparkSession, folder, f"{partition_by}=*"
    ):
        # An empty partitioned write creates no data files, so add one for schema inference.
        return write(stored_df.limit(0), folder, "append")
    return stored_df
