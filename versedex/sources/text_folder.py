"""A folder of text files as a table: one row per file directly in the folder.

The files are read by Spark's ``binaryFile`` source in parallel, decoded as
UTF-8 on the executors, and never pass through the driver.  Only the file
listing, which Spark's file index keeps on the driver anyway, is used to
validate the folder and to give zero-byte files (which ``binaryFile`` skips)
their empty row.

Names starting with ``.`` or ``_`` are skipped, as Spark's file listing does,
and subfolders are ignored.  Recursive lookup is switched on only so that a
subfolder named like ``k=v`` cannot turn on partition discovery and hide the
top-level files; the rows are then cut back to direct children.
"""

from __future__ import annotations

import posixpath
from urllib.parse import unquote, urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_FOLDER_SCHEMA = T.StructType(
    [
        T.StructField("doc_name", T.StringType(), False),
        T.StructField("doc_path", T.StringType(), False),
        T.StructField("raw_text", T.StringType(), True),
    ]
)

# Leading "scheme:" or "scheme://authority" of a URI-style path.
_SCHEME_PREFIX = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?"


def _plain_path(uri: str) -> str:
    """Absolute path of a listed file, without scheme and percent-decoded."""
    return unquote(urlparse(uri).path)


def _listing(spark: SparkSession, folder: str) -> list[str]:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    try:
        files = reader.load(folder).inputFiles()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            raise FileNotFoundError(f"no such folder: {folder}") from err
        raise
    return list(files)


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files directly in ``folder`` as ``doc_name, doc_path, raw_text``.

    Raises FileNotFoundError for a missing path, NotADirectoryError for a
    plain file and ValueError for a folder without files.
    """
    files = _listing(spark, folder)
    root = posixpath.normpath(_plain_path(folder) if "://" in folder else folder)
    paths = [_plain_path(f) for f in files]
    if len(paths) == 1 and posixpath.normpath(paths[0]) == root:
        raise NotADirectoryError(f"not a folder: {folder}")
    direct = sorted(
        p for p in paths
        if posixpath.dirname(p) == root and not posixpath.basename(p).startswith((".", "_"))
    )
    if not direct:
        raise ValueError(f"folder holds no files: {folder}")

    plain = F.regexp_replace(F.col("path"), _SCHEME_PREFIX, "")
    content = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(plain.alias("doc_path"), F.decode("content", "UTF-8").alias("raw_text"))
        .where(F.regexp_extract("doc_path", r"^(.*)/[^/]*$", 1) == F.lit(root))
    )
    listed = spark.createDataFrame([(p,) for p in direct], "doc_path string")
    # binaryFile gives no row for a zero-byte file; the listing does.
    empty = listed.join(content.select("doc_path"), "doc_path", "left_anti").select(
        "doc_path", F.lit("").alias("raw_text")
    )
    rows = content.unionByName(empty)
    return rows.select(
        F.regexp_extract("doc_path", r"([^/]*)$", 1).alias("doc_name"),
        "doc_path",
        "raw_text",
    )
