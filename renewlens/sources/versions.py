"""Stored tables that are replaced version by version, in parts.

A table folder holds ``data/`` with Parquet folders, each written once, and ``commits/`` with
one small file per version. That file is written last, by a rename, and names the folders that
make up the version. Readers trust nothing else, so a write that stopped half-way is never
seen. A new version may keep the folders of earlier ones: only changed parts are written.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 64
"""Parts of a table that is stored by key. A stored table keeps the number it was made with."""

_BUCKET = "_bucket"


@dataclass(frozen=True)
class Version:
    """One committed state: its number, the folder of each part, and the job's own notes."""

    number: int
    folders: dict[str, str]
    schema: dict
    notes: dict = field(default_factory=dict)


def _folder(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _folder(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def newest(spark: SparkSession, table_dir: str, below: int | None = None) -> Version | None:
    """The newest committed version (of those ``below`` a number), or ``None`` if there is none."""
    numbers = [int(n.removesuffix(".json")) for n in _names(spark, f"{table_dir}/commits") if n[0].isdigit()]
    numbers = [n for n in numbers if below is None or n < below]
    if not numbers:
        return None
    text = spark.read.text(f"{table_dir}/commits/{max(numbers)}.json", wholetext=True).first()[0]
    return Version(**json.loads(text))


def read(spark: SparkSession, table_dir: str, version: Version, parts: Iterable[str] | None = None) -> DataFrame:
    """Rows of a version, or of some of its parts; a typed empty table where there are none."""
    names = version.folders if parts is None else [p for p in parts if p in version.folders]
    schema = StructType.fromJson(version.schema)
    paths = [f"{table_dir}/{version.folders[p]}" for p in names]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def bucket_of(key: str) -> Column:
    """The part that holds a key's rows, as text."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("string")


def buckets_of(df: DataFrame, key: str) -> list[str]:
    """The parts that the keys of ``df`` belong to: at most ``BUCKETS`` names."""
    return [r[0] for r in df.select(bucket_of(key)).distinct().collect()]


def commit(
    df: DataFrame,
    table_dir: str,
    number: int,
    keep: Mapping[str, str] | None = None,
    key: str | None = None,
    notes: dict | None = None,
    repeated: bool = False,
) -> Version:
    """Write ``df`` and commit it, with the folders in ``keep``, as version ``number``.

    With ``key``, rows are stored by its bucket; large buckets are split over several tasks.
    Otherwise they are one part, named after the version. A version that is committed already is
    an error, as another job must have written it, unless the write may be ``repeated``, as a
    streaming batch after a restart; then the version is left as it is.
    """
    spark = df.sparkSession
    known = newest(spark, table_dir)
    if known is not None and known.number >= number:
        if repeated:
            return known
        raise RuntimeError(f"version {number} of {table_dir} was committed by another job")
    data = f"data/{uuid.uuid4().hex}"
    if key is None:
        df.write.parquet(f"{table_dir}/{data}")
        written = {str(number): data}
    else:
        parts = df.withColumn(_BUCKET, bucket_of(key)).hint("rebalance", _BUCKET)
        parts.write.partitionBy(_BUCKET).parquet(f"{table_dir}/{data}")
        made = [n for n in _names(spark, f"{table_dir}/{data}") if n.startswith(f"{_BUCKET}=")]
        written = {n.partition("=")[2]: f"{data}/{n}" for n in made}
    version = Version(number, {**(keep or {}), **written}, df.schema.jsonValue(), notes or {})
    draft, fs = _folder(spark, f"{table_dir}/commits/_{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(json.dumps(asdict(version)).encode()))
    out.close()
    if not fs.rename(draft, _folder(spark, f"{table_dir}/commits/{number}.json")[0]):
        raise RuntimeError(f"version {number} of {table_dir} was committed by another job")
    return version
