"""The cleaning and counting jobs over text folders, path in and path out.

These are the classic jobs as a user runs them from files:

* :func:`clean_finals` reads raw finals text and writes cleaned text;
* :func:`clean_text_folder` does so too, but sets malformed lines aside;
* :func:`titles_by_area` counts cleaned text into numbered route outputs;
* :func:`titles_to_named_files` counts cleaned text into the named area files;
* :func:`titles_since` counts only seasons from a cut-off year on.

Inputs are files, folders or globs; every part file of a folder is read.
Outputs must not exist yet.  The dictionaries are DataFrames, so they can come
from any source Spark reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.operators.lookup import DEFAULT_SINCE
from pennant.plans import cleaning, counting
from pennant.sources.cleaned import read_cleaned_text


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines with the file each came from: ``line, src_file``."""
    return spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("src_file")
    )


def clean_finals(spark: SparkSession, src: str, dst: str, aliases: DataFrame, areas: DataFrame,
                 since: int = DEFAULT_SINCE) -> DataFrame:
    """Clean raw finals text at ``src`` into cleaned text at ``dst``; fails on malformed lines."""
    return cleaning.clean_finals(read_lines(spark, src), aliases, areas, dst, since)


def clean_text_folder(spark: SparkSession, src: str, dst: str, quarantine: str, aliases: DataFrame,
                      areas: DataFrame, since: int = DEFAULT_SINCE) -> DataFrame:
    """Clean raw finals text at ``src`` into text at ``dst``; malformed lines go to ``quarantine``.

    Header lines, short lines and lines without a year are kept there as Parquet
    rows ``src_file, line, reason``.  Returns ``src_file, status, line, reason`` for
    every line that is not blank, where ``src_file`` is the text file it came from.
    Lines end at a line feed, a carriage return or both.
    """
    return cleaning.clean_finals_quarantined(read_lines(spark, src), aliases, areas, dst, quarantine, since,
                                             id_col="src_file")


def titles_by_area(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Count cleaned text at ``src`` per team and area into numbered route outputs at ``dst``."""
    return counting.titles_by_area(read_cleaned_text(spark, src), dst)


def titles_to_named_files(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Count cleaned text at ``src`` into ``areaEast.txt``, ``areaWest.txt``, ``noArea.txt``."""
    return counting.titles_to_named_files(read_cleaned_text(spark, src), dst)


def titles_since(spark: SparkSession, src: str, dst: str, year: int = DEFAULT_SINCE,
                 named: bool = False) -> DataFrame:
    """Count cleaned text from ``year`` on, as numbered outputs (or the named files)."""
    cleaned = read_cleaned_text(spark, src)
    if named:
        return counting.titles_to_named_files(cleaned, dst, since=year)
    return counting.titles_by_area(cleaned, dst, since=year)
