"""File manifests: which output files exist, where, how big and how old.

A listing has one row per file or directory entry: ``root``, ``rel_path``
(``/``-separated, relative to the root), ``entry_type`` (file or dir),
``size_bytes`` and ``modified_at``. It can be a stored table or be produced
by :func:`list_tree`, which lists real folders in parallel on the executors
(so zero-byte files and names starting with ``_`` are seen, unlike a
binary-file scan).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from uuid import uuid4

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ..functions.filenames import last_part, parse_file_name
from ..session import checkpoint_dir

LISTING_SCHEMA = StructType(
    [
        StructField("root", StringType()),
        StructField("rel_path", StringType()),
        StructField("entry_type", StringType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampType()),
    ]
)


def file_entries(listing: DataFrame) -> DataFrame:
    """File entries of a listing; a repeated (root, rel_path) counts once."""
    return listing.filter(F.col("entry_type") == "file").dropDuplicates(["root", "rel_path"])


def parse_file_names(listing: DataFrame) -> DataFrame:
    """Every listed ``.csv`` file with the fields parsed from its name."""
    files = file_entries(listing).withColumn("file_name", last_part("rel_path"))
    files = files.filter(F.col("file_name").endswith(".csv"))
    p = parse_file_name("file_name")
    return files.select(
        "root",
        "rel_path",
        "file_name",
        p["kind"].alias("kind"),
        p["district"].alias("district"),
        p["resolution"].alias("resolution"),
        p["variant"].alias("variant"),
        p["year"].alias("year"),
        p["copy"].alias("copy"),
        p["parsed"].alias("parsed"),
    )


def scan_manifest(listing: DataFrame, roots: Sequence[str]) -> DataFrame:
    """``.csv`` files exactly three levels below each root, with parsed fields."""
    files = file_entries(listing.filter(F.col("root").isin(list(roots))))
    files = files.filter((F.size(F.split("rel_path", "/")) == 3) & F.col("rel_path").endswith(".csv"))
    name = last_part("rel_path")
    p = parse_file_name(name)
    return files.select(
        "root",
        F.concat_ws("/", "root", "rel_path").alias("path"),
        F.regexp_replace(name, r"\.csv$", "").alias("file_name"),
        p["kind"].alias("kind"),
        p["district"].alias("district"),
        p["year"].alias("year"),
        F.col("size_bytes").cast("long"),
        "modified_at",
    )


def open_path(path: str):
    """The file system of ``path`` and the path there; a path without a scheme is local."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path.removeprefix("file:"))


def _list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyarrow import fs

    for batch in batches:
        rows = []
        for root, folder in zip(batch["root"], batch["folder"], strict=True):
            system, base = open_path(f"{root.rstrip('/')}/{folder}".rstrip("/"))
            for entry in system.get_file_info(fs.FileSelector(base, allow_not_found=True)):
                kind = {fs.FileType.File: "file", fs.FileType.Directory: "dir"}.get(entry.type)
                if kind:
                    size = entry.size if kind == "file" else None
                    modified = pd.Timestamp(entry.mtime_ns // 1000, unit="us", tz="UTC") if entry.mtime_ns else None
                    rows.append((root, f"{folder}/{entry.base_name}".lstrip("/"), kind, size, modified))
        found = pd.DataFrame(rows, columns=[f.name for f in LISTING_SCHEMA.fields])
        yield found.astype({"size_bytes": "Int64"})


def list_tree(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """A listing of real folders, on any file system that pyarrow reaches.

    Folders are expanded level by level: each level's folders form a table whose rows
    are dealt to the tasks, and the folders found there are the next level. So a deep
    tree below a single entry is listed by many tasks too. Missing roots have no rows.
    """
    store = f"{checkpoint_dir(spark)}/listings/{uuid4().hex}"
    level = spark.createDataFrame([(r, "") for r in dict.fromkeys(roots)], "root string, folder string")
    depth = 0
    while True:
        found = f"{store}/depth={depth}"
        level.repartition(F.col("root"), F.col("folder")).mapInPandas(_list_folders, LISTING_SCHEMA).write.parquet(found)
        level = (
            spark.read.schema(LISTING_SCHEMA).parquet(found).where("entry_type = 'dir'").select("root", F.col("rel_path").alias("folder"))
        )
        if level.isEmpty():
            return spark.read.schema(LISTING_SCHEMA).parquet(store)
        depth += 1
