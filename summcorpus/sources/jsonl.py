"""JSON Lines in and out, with explicit schemas and one output per split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from summcorpus.schemas import ARTICLE_SCHEMA

#: Release file of each split, and the split each release file feeds.
ORIGIN_SPLITS = {"orig_train.txt": "train", "orig_val.txt": "validation", "orig_test.txt": "test"}


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType | None = ARTICLE_SCHEMA) -> DataFrame:
    """Read JSON Lines with a declared schema; pass schema=None to infer one."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_all_fields(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines with the declared types of schema's fields and inferred types for all others."""
    found = spark.read.option("columnNameOfCorruptRecord", "_unreadable").json(path).schema
    others = [f for f in found.fields if f.name not in {*schema.fieldNames(), "_unreadable"}]
    return read_jsonl(spark, path, T.StructType(schema.fields + others))


def write_jsonl(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Overwrite path with JSON Lines; num_files=1 gives a single part file."""
    if num_files is not None:
        df = df.repartition(num_files) if num_files > df.rdd.getNumPartitions() else df.coalesce(num_files)
    df.write.mode("overwrite").json(path)


def write_splits(df: DataFrame, root: str, split_col: str = "split", rename: dict[str, str] | None = None) -> None:
    """Write every split as its own JSON Lines output under root, in one pass.

    Rows land in ``root/<split_col>=<name>``; rename maps split values to
    published names, e.g. {'val': 'validation'}.
    """
    if rename:
        mapping = F.create_map(*[F.lit(x) for pair in rename.items() for x in pair])
        df = df.withColumn(split_col, F.coalesce(F.try_element_at(mapping, F.col(split_col)), F.col(split_col)))
    df.write.mode("overwrite").partitionBy(split_col).json(root)


def read_splits(spark: SparkSession, root: str, schema: T.StructType, split_col: str = "split") -> DataFrame:
    """Read what write_splits wrote; the split comes back from the output's name."""
    if split_col not in schema.fieldNames():
        schema = T.StructType(schema.fields + [T.StructField(split_col, T.StringType())])
    return spark.read.schema(schema).json(root)


def read_named_splits(spark: SparkSession, paths: dict[str, str], schema: T.StructType = ARTICLE_SCHEMA) -> DataFrame:
    """Read several JSON Lines outputs, one per split name, as one table with a split column."""
    frames = [read_jsonl(spark, path, schema).withColumn("split", F.lit(name)) for name, path in paths.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def origin_to_split(origin) -> F.Column:
    """Split fed by a release file; null for any other origin."""
    mapping = F.create_map(*[F.lit(x) for pair in ORIGIN_SPLITS.items() for x in pair])
    return F.try_element_at(mapping, origin if not isinstance(origin, str) else F.col(origin))
