"""Stored tables that are merged into, part by part.

A table's rows lie in parts, such as one for each month.  A version names the folder that holds each part's
current rows.  A merge writes new folders for the parts that it changes and then the next version, which keeps
pointing to the old folders for all others.  Readers use the latest complete version, so a merge that fails
half-way changes nothing, and a part is never overwritten while it is read.

Folders that no version in use needs are removed if this process wrote them.  ``superseded`` lists the others,
for whoever owns the storage.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.session import cut_lineage

#: Versions whose folders stay, so that readers of the one before aren't disturbed.
KEPT_VERSIONS = 2
_written_here: set[str] = set()


@dataclass(frozen=True)
class Version:
    number: int
    schema: StructType
    #: The folder under the table's root that holds each part.
    parts: dict[str, str] = field(default_factory=dict)
    #: Other values that change together with the rows.
    notes: dict[str, str] = field(default_factory=dict)


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions under ``root``, in ascending order."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("version=") and name[8:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[8:]))
    return sorted(found)


def read_version(spark: SparkSession, root: str, number: int) -> Version:
    text = spark.read.text(f"{root}/version={number}", wholetext=True).first()["value"]
    held = json.loads(text)
    return Version(number, StructType.fromJson(held["schema"]), held["parts"], held["notes"])


def latest_version(spark: SparkSession, root: str) -> Version | None:
    root = root.rstrip("/")
    found = versions(spark, root)
    return read_version(spark, root, found[-1]) if found else None


def rows_of(spark: SparkSession, root: str, version: Version, parts=None) -> DataFrame:
    """The rows of a version, or of some of its parts."""
    paths = [f"{root.rstrip('/')}/{version.parts[part]}/_part={part}" for part in (version.parts if parts is None else parts) if part in version.parts]
    if not paths:
        return spark.createDataFrame([], version.schema)
    return spark.read.schema(version.schema).parquet(*paths)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    version = latest_version(spark, root)
    return None if version is None else rows_of(spark, root, version)


def replace_parts(spark: SparkSession, root: str, rows: DataFrame, notes: dict[str, str] | None = None, emptied=()) -> Version:
    """Publish a version in which ``rows``, with their part in ``_part``, replace the parts that they name.

    Parts listed in ``emptied`` lose their rows if ``rows`` has none for them.
    """
    root, before = root.rstrip("/"), latest_version(spark, root)
    folder = f"rows-{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy("_part").parquet(f"{root}/{folder}")
    _written_here.add(f"{root}/{folder}")
    fs, path, _ = _fs(spark, f"{root}/{folder}")
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    new = {name.removeprefix("_part="): folder for name in names if name.startswith("_part=")}
    kept = {part: place for part, place in before.parts.items() if part not in emptied} if before else {}
    schema = rows.drop("_part").schema
    version = Version(before.number + 1 if before else 1, schema, kept | new, (before.notes if before else {}) | (notes or {}))
    held = json.dumps({"schema": schema.jsonValue(), "parts": version.parts, "notes": version.notes})
    spark.createDataFrame([(held,)], "value string").coalesce(1).write.text(f"{root}/version={version.number}")
    for place in set(superseded(spark, root)) & _written_here:
        fs.delete(_fs(spark, place)[1], True)
        _written_here.discard(place)
    return version


def superseded(spark: SparkSession, root: str) -> list[str]:
    """Row folders that none of the last versions needs, those of failed merges included."""
    root = root.rstrip("/")
    used = {place for number in versions(spark, root)[-KEPT_VERSIONS:] for place in read_version(spark, root, number).parts.values()}
    fs, path, _ = _fs(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return [f"{root}/{name}" for name in names if name.startswith("rows-") and name not in used]


def latest_per_key(df: DataFrame, keys, order) -> DataFrame:
    """One row per key: the greatest by the ``order`` columns."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def upsert(spark: SparkSession, root: str, incoming: DataFrame, keys, order, part: Column | None = None) -> DataFrame:
    """Merge ``incoming`` into the table at ``root``, the greatest row by ``order`` winning per key.

    ``part`` gives each row's part, as a short text made from its keys; by default all rows share one.  Only
    parts in which a row is new or wins are written again.  Rows that tie are decided by a hash of their
    values, so batches in any order or grouping, also repeated ones, give the same table.
    """
    root, keys, columns = root.rstrip("/"), list(keys), incoming.columns
    rank, part = [*order, "_tie"], F.lit("all") if part is None else part
    tied = incoming.withColumn("_tie", F.xxhash64(*columns)).withColumn("_part", part)
    winners = latest_per_key(tied, keys, rank)
    before = latest_version(spark, root)
    if before is None:
        return rows_of(spark, root, replace_parts(spark, root, winners.drop("_tie")))
    winners = cut_lineage(winners)
    touched = [row["_part"] for row in winners.select("_part").distinct().collect()]
    stored = rows_of(spark, root, before, touched).select(*columns)
    known = stored.withColumn("_tie", F.xxhash64(*columns)).select(*keys, F.struct(*rank).alias("_stored"))
    better = cut_lineage(winners.join(known, keys, "left").where(F.col("_stored").isNull() | (F.struct(*rank) > F.col("_stored"))).drop("_stored", "_tie"))
    changed = [row["_part"] for row in better.select("_part").distinct().collect()]
    if not changed:
        return rows_of(spark, root, before)
    kept = rows_of(spark, root, before, changed).select(*columns).withColumn("_part", part)
    merged = kept.join(better.select(*keys), keys, "left_anti").select(*columns, "_part").unionByName(better.select(*columns, "_part"))
    return rows_of(spark, root, replace_parts(spark, root, merged))
