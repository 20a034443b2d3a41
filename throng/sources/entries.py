"""Derive entry names for an input folder. An entry is a file or a folder of part files."""

from pyspark.sql import SparkSession

from throng.toolkit.folders import path_depth


def entry_name_sql(spark: SparkSession, folder: str, file_uri: str) -> str:
    """Return SQL for the name of a file's top-level entry in `folder`, or the file name if `folder` is the file."""
    scheme_and_host = "[^/]*(?://[^/]*)?+"
    pattern = f"^{scheme_and_host}(?:/[^/]+){{0,{path_depth(spark, folder)}}}/([^/]+)"
    return percent_decode_sql(f"regexp_extract({file_uri}, '{pattern}', 1)")


def percent_decode_sql(path_sql: str) -> str:
    """Return SQL that decodes the %XX escapes in a path and preserves plus signs."""
    return f"url_decode(replace({path_sql}, '+', '%2B'))"
