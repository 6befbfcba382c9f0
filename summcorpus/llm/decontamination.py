"""Benchmark passages found in training texts through a positional inverted index.

The index stores where every word of the benchmark stands in the corpus. A
passage is looked up from its rarest words: their lists of places, shifted by
the words' offsets in the passage, must meet in the same start. Few starts
do; there the text itself is compared word by word. All steps are DataFrame
operations, and copies of a text are looked up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from summcorpus.llm.wordlists import count_words, word_keys, word_list
from summcorpus.workspace import run_dir

#: Words in a window; an item with fewer is one window.
WINDOW = 10
#: Starts in one stretch of a text that are compared in one row; each brings only the words its item needs.
STRETCH = 1024
#: Words of a window that must be in place for a proximity match, its two rarest among them.
NEAR = 8


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def _term(word_key: Column) -> Column:
    """What the index knows a word by; words that share a term by chance are told apart when texts are compared."""
    return F.xxhash64(word_key)


def _bit(offset: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(offset, F.lit(64)).cast("int"))


def build_index(docs: DataFrame, vocabulary: DataFrame, path: str) -> DataFrame:
    """Write and return postings (text_key, term, place) of docs' texts for the terms in vocabulary (term)."""
    # Keys first: beside posexplode they would be computed again for every word.
    keyed = docs.select(_text_key(F.col("text")).alias("text_key"), word_keys(F.col("text")).alias("words"))
    places = keyed.select("text_key", F.posexplode("words").alias("place", "word"))
    places.select("text_key", _term(F.col("word")).alias("term"), "place").join(vocabulary, "term", "left_semi").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, near: int = NEAR) -> DataFrame:
    """Places in docs (text) where windows of items (item_id, text) stand, exactly or nearly.

    One row per text, item and alignment: text_key (MD5 of the text), item_id,
    hits (places of words inside exact windows) and near_windows (windows with
    at least ``near`` words in place but not all). An item is every run of
    ``window`` consecutive words; null and wordless texts have none.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "passages")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = items.groupBy(word_list(F.col("text")).alias("words")).agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
    texts = kept(texts.where(F.size("words") > 0).withColumn("item", F.monotonically_increasing_id()), "items")
    terms = texts.select("item", F.posexplode("words").alias("offset", "word")).select("item", "offset", _term(F.upper("word")).alias("term"))
    vocabulary = kept(terms.select("term").distinct(), "vocabulary")
    postings = build_index(docs, vocabulary, f"{path}/postings")

    counts = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    rarity = terms.join(counts, "term", "left").select(
        "item", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term").alias("at")
    )
    by_offset = rarity.groupBy("item").agg(F.sort_array(F.collect_list(F.struct("at.offset", "at"))).alias("places"))
    rarest = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("places") - window, F.lit(0))),
        lambda s: F.slice(F.array_sort(F.transform(F.slice("places", s + 1, window), lambda p: p["at"])), 1, 2),
    )
    # Which words of an item were met is kept in 64 bits; offsets that share one only add starts to compare.
    masks = F.transform("anchors", lambda pair: F.aggregate(pair, F.lit(0).cast("long"), lambda m, a: m.bitwiseOR(_bit(a["offset"]))))
    windows = by_offset.select("item", F.size("places").alias("length"), F.array_distinct(rarest).alias("anchors"))
    windows = kept(windows.withColumn("masks", F.array_distinct(masks)), "windows")
    anchors = kept(windows.select("item", F.explode(F.array_distinct(F.flatten("anchors"))).alias("at")).select("item", "at.offset", "at.term"), "anchors")

    met = (
        postings.join(anchors, "term")
        .groupBy("text_key", "item", (F.col("place") - F.col("offset")).alias("start"))
        .agg(F.bit_or(_bit(F.col("offset"))).alias("met"))
        .join(windows.select("item", "masks", "length"), "item")
        .where(F.exists("masks", lambda m: F.col("met").bitwiseAND(m) == m))
    )
    stretch = F.floor(F.col("start") / STRETCH).alias("stretch")
    starts = kept(met.groupBy("text_key", stretch).agg(F.collect_list(F.struct("item", "start", "length")).alias("starts")), "starts")

    # Copies of a text are compared once.
    compared = (
        docs.select(_text_key(F.col("text")).alias("text_key"), "text").join(starts, "text_key")
        .dropDuplicates(["text_key", "stretch"])
        .select("text_key", word_list(F.col("text")).alias("words"), "starts")
        .select("text_key", F.explode(F.transform("starts", lambda s: F.struct(
            s["item"].alias("item"), s["start"].alias("start"),
            F.slice("words", F.greatest(s["start"], F.lit(0)) + 1, s["length"]).alias("words")))).alias("s"))
        .select("text_key", "s.*")
        .join(texts.withColumnRenamed("words", "sought"), "item")
    )
    size = F.least(F.size("sought"), F.lit(window))
    # An item may have begun before the text; its words then start further on in the item.
    same = F.transform("sought", lambda w, i: F.get("words", i + F.least("start", F.lit(0))) == w)
    matched = compared.select("text_key", "item_ids", "start", size.alias("size"), F.transform(same, lambda x: F.coalesce(x, F.lit(False)).cast("int")).alias("same"))
    in_place = F.transform(
        F.sequence(F.lit(0), F.size("same") - F.col("size")),
        lambda s: F.aggregate(F.slice("same", s + 1, F.col("size")), F.lit(0), lambda n, x: n + x),
    )
    scored = matched.withColumn("in_place", in_place)
    exact = F.filter(F.transform("in_place", lambda n, s: F.when(n == F.col("size"), s)), lambda s: s.isNotNull())
    hits = F.array_distinct(F.flatten(F.transform(exact, lambda s: F.sequence(F.col("start") + s, F.col("start") + s + F.col("size") - 1))))
    near_windows = F.size(F.filter("in_place", lambda n: (n >= near) & (n < F.col("size"))))
    found = scored.select("text_key", F.explode("item_ids").alias("item_id"), hits.alias("hits"), near_windows.alias("near_windows"))
    return found.where((F.size("hits") > 0) | (F.col("near_windows") > 0))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """docs with what they share with items: one row per row of docs.

    Adds n_words, n_hit (words inside any occurring window), n_items and
    items_sha256 (items with occurring windows: their ids sorted as strings and
    comma-joined), near_items (items met nearly but not exactly) and contaminated
    (n_hit > 0). Columns of docs with these names are replaced, others carried along.
    """
    passages = find_passages(docs, items, window)
    hit = passages.where(F.size("hits") > 0).select("text_key", F.explode("hits").alias("hit")).groupBy("text_key").agg(F.countDistinct("hit").alias("_hits"))
    ids = passages.groupBy("text_key").agg(
        F.array_sort(F.collect_set(F.when(F.size("hits") > 0, F.col("item_id")))).alias("_items"), F.collect_set("item_id").alias("_all"))
    # Written first: few texts are concerned as a rule, and Spark then sees that they fit a broadcast.
    path = run_dir(docs.sparkSession, "contaminated")
    ids.join(hit, "text_key", "left").withColumnRenamed("text_key", "_found_key").write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    added = {
        "n_words": count_words(F.col("text")),
        "n_hit": F.coalesce("_hits", F.lit(0)).cast("long"),
        "n_items": F.coalesce(F.size("_items"), F.lit(0)).cast("long"),
        "items_sha256": F.sha2(F.coalesce(F.array_join("_items", ","), F.lit("")), 256),
        "near_items": F.coalesce(F.size("_all") - F.size("_items"), F.lit(0)).cast("long"),
        "contaminated": F.coalesce(F.col("_hits") > 0, F.lit(False)),
    }
    joined = docs.join(found, _text_key(docs["text"]) == found["_found_key"], "left")
    return joined.select(*(docs[c] for c in docs.columns if c not in added), *(v.alias(k) for k, v in added.items()))
