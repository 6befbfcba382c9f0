"""Parse raw delivered JSON Lines against the article schema, inside the JVM.

Each line is parsed once into a VARIANT. A line is *well typed* when it is
exactly one JSON object whose known fields have the article schema's JSON
types (strings, arrays of strings and nulls, arrays of those); absent fields
and JSON nulls are allowed and other fields are ignored, repeated or not; of a
repeated field the last value counts. A well-typed line is
*valid* for ingestion when article_id is also a string that is non-empty after
trimming whitespace. Bad lines get the first rule they break, in the order
not_object, bad_id, bad_type.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from summcorpus.functions.text import WS_CLASS, strip_ws
from summcorpus.schemas import ARTICLE_COLUMNS, ARTICLE_SCHEMA

_STRING_OK = ["STRING", "VOID"]
_LIST_OK = ["ARRAY<STRING>", "ARRAY<VOID>", "VOID"]
_NESTED_OK = ["ARRAY<ARRAY<STRING>>", "ARRAY<ARRAY<VOID>>", "ARRAY<VOID>", "VOID"]
_FIELD_TYPES = {
    "article_id": _STRING_OK,
    "labels": _STRING_OK,
    "article_text": _LIST_OK,
    "abstract_text": _LIST_OK,
    "section_names": _LIST_OK,
    "sections": _NESTED_OK,
}


def _field(value: Column, name: str) -> Column:
    return F.variant_get(value, f"$.{name}", "variant")


def _field_kind(value: Column, name: str) -> Column:
    """JSON type of a field; null when the field is absent."""
    return F.schema_of_variant(_field(value, name))


def _kind_ok(value: Column, name: str) -> Column:
    kind = _field_kind(value, name)
    return kind.isNull() | kind.isin(_FIELD_TYPES[name])


@contextmanager
def _repeated_fields(spark: SparkSession) -> Iterator[None]:
    """Expressions made inside parse objects that repeat a field; the session setting is restored after."""
    key = "spark.sql.variant.allowDuplicateKeys"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if previous is None else spark.conf.set(key, previous)


def parse_lines(df: DataFrame, line_col: str = "line", whole: str | None = None) -> DataFrame:
    """Add blank, well_typed, reason and the typed article fields to a frame of raw lines.

    blank is true for a line without a non-whitespace character. reason is
    null for a valid line and for a blank one. Typed fields are filled only on
    well-typed lines; article_id is returned as written (not trimmed). whole
    names a column for the parsed line itself, a VARIANT with all its fields.
    """
    line = F.col(line_col)
    # The parser stops after the first value. In a list that ends with a mark no line can hold, its own
    # checksum, only exactly one value leaves exactly two elements.
    mark = F.md5(line.cast("binary"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"'), mark, F.lit('"]')))
    one = F.when((F.array_size(F.try_variant_get(wrapped, "$", "array<variant>")) == 2)
                 & (F.try_variant_get(wrapped, "$[1]", "string") == mark), F.variant_get(wrapped, "$[0]", "variant"))
    with _repeated_fields(df.sparkSession):
        df = df.withColumn("_v", one)
    v = F.col("_v")
    # Casting to a map succeeds only for an object, without walking the arrays inside it.
    is_object = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    other_ok = F.lit(True)
    for name in ARTICLE_COLUMNS[1:]:
        other_ok = other_ok & _kind_ok(v, name)
    types_ok = _kind_ok(v, "article_id") & other_ok
    id_kind = _field_kind(v, "article_id")
    raw_id = F.variant_get(v, "$.article_id", "string")
    id_ok = F.coalesce((id_kind == "STRING") & (F.length(strip_ws(raw_id)) > 0), F.lit(False))
    blank = F.coalesce(F.regexp_like(line, F.lit(f"^{WS_CLASS}*$")), F.lit(True))
    df = (
        df.withColumn("blank", blank)
        .withColumn("well_typed", ~F.col("blank") & is_object & types_ok)
        .withColumn(
            "reason",
            F.when(F.col("blank"), F.lit(None).cast("string"))
            .when(~is_object, "not_object")
            .when(~id_ok, "bad_id")
            .when(~other_ok, "bad_type"),
        )
    )
    typed = {
        f.name: F.when(F.col("well_typed"), F.variant_get(v, f"$.{f.name}", f.dataType.simpleString()))
        for f in ARTICLE_SCHEMA.fields
    }
    df = df.withColumns(typed)
    return df.drop("_v") if whole is None else df.withColumnRenamed("_v", whole)


def valid_records(parsed: DataFrame) -> DataFrame:
    """Valid lines of a parsed frame, with article_id trimmed."""
    return parsed.where(F.col("reason").isNull() & ~F.col("blank")).withColumn(
        "article_id", strip_ws(F.col("article_id"))
    )


def field_names(rows: DataFrame, whole: str) -> list[str]:
    """All field names of a column of parsed lines, sorted; as many as the feed has, whatever its rows."""
    names = F.explode(F.map_keys(F.try_variant_get(whole, "$", "map<string,variant>")))
    return sorted(r[0] for r in rows.select(names).distinct().collect())


def with_other_fields(rows: DataFrame, whole: str, declared: dict[str, str]) -> DataFrame:
    """Replace the parsed line by one column for every field that rows lack.

    declared gives the type of fields that must exist: 'string' and 'bigint'
    take only JSON strings and JSON integers, anything else is null there. All
    other fields stay VARIANT columns, which are written as the JSON they came as.
    Field names are told apart by more than case, unlike Spark's columns: of
    names that differ in case only, the first is kept.
    """
    kinds = {"string": "STRING", "bigint": "BIGINT"}

    def value(name: str) -> Column:
        path = "$['" + name + "']"
        if name not in declared:
            return F.try_variant_get(whole, path, "variant")
        kind = F.schema_of_variant(F.try_variant_get(whole, path, "variant"))
        return F.when(kind == kinds[declared[name]], F.try_variant_get(whole, path, declared[name]))

    taken, names = {c.lower() for c in rows.columns}, []
    for name in [*declared, *field_names(rows, whole)]:
        # A path has no escape for a quote within quotes.
        if name.lower() not in taken and "'" not in name:
            taken.add(name.lower())
            names.append(name)
    return rows.select(*(c for c in rows.columns if c != whole), *(value(n).alias(n) for n in names))
