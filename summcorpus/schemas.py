"""Explicit schemas of the corpus tables; reads never infer them."""

from pyspark.sql import types as T

STRINGS = T.ArrayType(T.StringType())

#: Fields of one article record as the corpus files deliver them.
ARTICLE_FIELDS = [
    T.StructField("article_id", T.StringType()),
    T.StructField("article_text", STRINGS),
    T.StructField("abstract_text", STRINGS),
    T.StructField("labels", T.StringType()),
    T.StructField("section_names", STRINGS),
    T.StructField("sections", T.ArrayType(STRINGS)),
]
ARTICLE_COLUMNS = [f.name for f in ARTICLE_FIELDS]
ARTICLE_SCHEMA = T.StructType(ARTICLE_FIELDS)

#: Article record plus the release file it came from.
CORPUS_SCHEMA = T.StructType(
    [ARTICLE_FIELDS[0], T.StructField("origin", T.StringType())] + ARTICLE_FIELDS[1:]
)

#: Article record plus the body token counts written by the annotate stage.
ANNOTATED_SCHEMA = T.StructType(
    ARTICLE_FIELDS
    + [T.StructField("led_tokens", T.IntegerType()), T.StructField("px_tokens", T.IntegerType())]
)

#: Article record plus the split it belongs to.
SPLIT_SCHEMA = T.StructType(ARTICLE_FIELDS + [T.StructField("split", T.StringType())])

#: Flat record of stage 4.
FLAT_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.StringType()),
        T.StructField("article_text", T.StringType()),
        T.StructField("abstract_text", T.StringType()),
        T.StructField("split", T.StringType()),
    ]
)

#: One raw line of the article feed with its delivery metadata.
DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

#: Annotation log written by annotate runs.
ANNOTATION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.StringType()),
        T.StructField("led_tokens", T.LongType()),
        T.StructField("px_tokens", T.LongType()),
        T.StructField("annotated_at", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
    ]
)
