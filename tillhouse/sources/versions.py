"""Non-destructive overwrites: each write adds a new ``version=N`` subdirectory."""

from pyspark.sql import SparkSession

from tillhouse.sources import paths
from tillhouse.sources.parquet import SUCCESS_MARKER


def get_latest_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version, or None if there is none."""
    committed_versions = _list_version_numbers(spark, folder, f"/{SUCCESS_MARKER}")
    return f"{folder}/version={max(committed_versions)}" if committed_versions else None


def get_next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path for the next version, skipping version numbers used by failed writes."""
    return (
        f"{folder}/version={max(_list_version_numbers(spark, folder), default=0) + 1}"
    )


def _list_version_numbers(
    spark: SparkSession, folder: str, suffix: str = ""
) -> list[int]:
    matched_paths = paths.glob_paths(spark, folder, f"version=*{suffix}")
    return [int(path.removesuffix(suffix).rpartition("=")[2]) for path in matched_paths]
