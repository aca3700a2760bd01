"""The contact ledger: an append-only list of addresses recorded by earlier runs.

On storage the ledger is a folder of text files, one address per line and no
header, so that appends never rewrite existing lines. A compacted ledger keeps
its lines in versions below that folder. Lines may carry stray
white space (including carriage returns), repeats and blanks; an *entry* is a
line with surrounding white space removed, blanks dropped. Entries compare
exactly and case-sensitively.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.sources.checkpoint import cut_lineage
from gleaner.sources.versions import Versions, is_missing


def trim_white(c) -> Column:
    """Remove leading and trailing white space (space, tab, CR, LF, FF, VT)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^[\s]+|[\s]+$", "")


def entries_of(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per non-blank line, trimmed, as column ``entry`` (repeats kept)."""
    entry = trim_white(line_col)
    return lines.select(entry.alias("entry")).where(F.col("entry") != "")


def distinct_entries(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per distinct entry with the number of lines giving it."""
    return entries_of(lines, line_col).groupBy("entry").agg(F.count(F.lit(1)).alias("lines"))


def lines_folder(spark: SparkSession, path: str) -> str:
    """Where the lines of the ledger at ``path`` are: the folder itself until it is first compacted."""
    versions = Versions(spark, path)
    return versions.folder(versions.current[0]) if versions.current else path


def read_ledger_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Ledger lines under ``path`` as column ``line``; an absent ledger is empty.

    ``fmt`` is ``text`` (one address per line) or ``parquet`` (one ``line``
    column).
    """
    return read_lines(spark, lines_folder(spark, path), fmt)


def read_lines(spark: SparkSession, folder: str, fmt: str) -> DataFrame:
    try:
        if fmt == "parquet":
            return spark.read.schema("line string").parquet(folder)
        return spark.read.schema("line string").text(folder)
    except AnalysisException as err:
        if not is_missing(err):
            raise
        return spark.createDataFrame([], "line string")


def drop_known(found: DataFrame, entries: DataFrame, col: str = "email") -> DataFrame:
    """Rows of ``found`` whose ``col`` equals no ledger entry.

    A left anti join: repeated ledger lines cannot multiply rows, and Spark
    picks a broadcast or a shuffle join from the ledger's runtime size.
    """
    known = entries.select(F.col("entry").alias("_entry"))
    return found.join(known, found[col] == known["_entry"], "left_anti")


def append_to_ledger(new: DataFrame, path: str, col: str = "email", fmt: str = "text") -> DataFrame:
    """Append one address per line to the ledger at ``path``; returns ``new``, all columns.

    The new rows are materialized before anything is written, because they
    were computed against the same ledger that the write extends. Existing
    files are never rewritten; a missing ledger is created.
    """
    fixed = cut_lineage(new)
    lines = fixed.select(F.col(col).cast("string").alias("line"))
    lines.write.mode("append").format(fmt).save(lines_folder(new.sparkSession, path))
    return fixed


def compact_ledger(spark: SparkSession, source: str, target: str | None = None, fmt: str = "text") -> DataFrame:
    """Write the distinct entries of the ledger at ``source``, one a line, as column ``email``.

    They replace the ledger's lines, or become a new ledger at ``target`` if
    given. Readers see the old lines until all new ones are written; if the run
    fails, or lines were appended meanwhile, the old ones stay.
    """
    versions, old = Versions(spark, source), lines_folder(spark, source)
    lines = read_lines(spark, old, fmt)
    read = set(lines.inputFiles())
    entries = entries_of(lines).distinct().withColumnRenamed("entry", "line")
    version = versions.new()
    written = target or versions.folder(version)
    entries.write.mode("errorifexists").format(fmt).save(written)
    if target is None:
        if set(read_lines(spark, old, fmt).inputFiles()) != read:
            raise RuntimeError(f"lines were appended to {source} while it was compacted; it stays as it was")
        versions.switch(version, [0], 1)
    return read_lines(spark, written, fmt).withColumnRenamed("line", "email")
