"""Selecting articles: token budget, heading keywords, the longest k, funnel counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from summcorpus.functions.sections import has_known_section, matching_dictionaries
from summcorpus.workspace import run_dir

#: Inclusive token budget of both body counts.
TOKEN_BUDGET = 16384
#: Number of longest articles kept.
TOP_K = 5000
#: Candidate budgets of the budget sweep.
SWEEP_BUDGETS = [512, 1024, 2048, 4096, 8192, 16384, 32768]


def funnel_labels(budget: int = TOKEN_BUDGET) -> list[str]:
    """What the selection log says before each count."""
    return [
        "Total number of articles in countedTokens: ",
        f"Number of articles <= {budget} tokens: ",
        "Number of articles with DANCER section match: ",
    ]


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns by name; names that are absent are ignored."""
    return df.drop(*[n for n in names if n in df.columns])


def budget_predicate(limits: dict[str, int]) -> Column:
    """Every named count within its inclusive limit; a null count fails."""
    pred = F.lit(True)
    for name, limit in limits.items():
        pred = pred & F.coalesce(F.col(name) <= F.lit(limit), F.lit(False))
    return pred


def within_budget(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Keep rows whose every named count is <= its limit."""
    return df.where(budget_predicate(limits))


def with_known_section(df: DataFrame, col: str = "section_names", keywords: dict[str, str] | None = None) -> DataFrame:
    """Keep rows with at least one heading recognised by the keyword dictionary."""
    return df.where(has_known_section(col, keywords))


def descending_threshold(df: DataFrame, col: str, k: int):
    """Largest value t with at least k rows whose col >= t; None if fewer than k non-null values.

    Only rows with col >= t can be among the k first in descending order of
    col. Works on the histogram of col (one row per distinct value), so the
    single ordered pass is over distinct values, not rows.
    """
    hist = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    reached = F.sum("_n").over(Window.orderBy(F.col(col).desc()).rowsBetween(Window.unboundedPreceding, 0))
    return hist.withColumn("_reached", reached).where(F.col("_reached") >= k).agg(F.max(col)).first()[0]


def first_candidates(keys: DataFrame, col: str, k: int) -> DataFrame:
    """Only the rows of a narrow table that can be among the k first in descending order of col.

    A top-k merges k rows of every partition in one task. Without the rows
    below the k-th value that merge stays near k rows, however many partitions
    there are. The table is written first, so what it took to make it is done once.
    """
    path = run_dir(keys.sparkSession, "top-k")
    keys.write.parquet(path)
    keys = keys.sparkSession.read.parquet(path)
    t = descending_threshold(keys, col, k)
    return keys if t is None else keys.where(F.col(col) >= F.lit(t))


def some_copies(rows: DataFrame, n: int) -> DataFrame:
    """n of the rows. Equal rows are counted and written out again, never gathered, so their number does not matter."""
    marked = rows.withColumn("_row", F.sha2(F.to_json(F.struct(*rows.columns)), 256))
    first = marked.groupBy("_row").agg(F.count(F.lit(1)).alias("_n")).orderBy("_row").limit(n)
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    times = first.select("_row", F.least(F.col("_n"), F.lit(n) - before).alias("_times")).where("_times > 0")
    different = marked.join(times, "_row").dropDuplicates(["_row"])
    return different.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(rows.columns)


def top_k_rows(df: DataFrame, order: Sequence[Column], key_cols: Sequence[str], k: int,
               leading_desc: str | None = None) -> DataFrame:
    """The first k rows of df in the given order, without gathering wide rows in one task.

    key_cols must determine the order; rows equal in all of them are
    interchangeable. Only the keys with their multiplicities are ranked
    (per-partition top-k, then one merge of at most k keys per partition).
    Full rows are fetched with one join on the chosen keys and stay where they
    are; only the key at the boundary can have more rows than there is room
    for. leading_desc names the numeric column the order starts with,
    descending, when there is one: rows that cannot reach the top k are then
    filtered out first.
    """
    keyed = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n"))
    if leading_desc is not None:
        keyed = first_candidates(keyed, leading_desc, k)
    chosen = keyed.orderBy(*order).limit(k)
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    chosen = chosen.withColumn("_room", F.lit(k) - F.coalesce(F.sum("_n").over(w), F.lit(0))).where("_room > 0")
    renamed = [f"_key{i}" for i in range(len(key_cols))]
    path = run_dir(df.sparkSession, "chosen-keys")
    chosen.select(*[F.col(c).alias(r) for c, r in zip(key_cols, renamed)], "_n", "_room").write.parquet(path)
    chosen = df.sparkSession.read.parquet(path)
    cond = [F.col(c).eqNullSafe(F.col(r)) for c, r in zip(key_cols, renamed)]
    whole = df.join(chosen.where("_n <= _room"), cond, "left_semi")
    cut = chosen.where("_n > _room")
    boundary = cut.first()
    if boundary is None:
        return whole
    return whole.unionByName(some_copies(df.join(cut, cond, "left_semi"), boundary["_room"]))


def longest_first(led: str = "led_tokens", px: str = "px_tokens", key: str = "article_id") -> list[Column]:
    """Order of the longest articles: first count, then second, both descending; id breaks ties."""
    return [F.col(led).desc_nulls_last(), F.col(px).desc_nulls_last(), F.col(key).asc_nulls_last()]


def ranked_top_k(df: DataFrame, k: int = TOP_K, led: str = "led_tokens", px: str = "px_tokens", key: str = "article_id") -> DataFrame:
    """The k longest rows by count keys, with rank 1..k; only the key columns travel."""
    order = longest_first(led, px, key)
    top = first_candidates(df.select(key, led, px), led, k).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", key, led, px
    )


def funnel(df: DataFrame, steps: Sequence[tuple[str, Column]]) -> DataFrame:
    """One-pass cumulative counts: rows, then rows passing each predicate and all before it."""
    aggs = [F.count(F.lit(1)).alias(steps[0][0])]
    pred = F.lit(True)
    for name, step in steps[1:]:
        pred = pred & F.coalesce(step, F.lit(False))
        aggs.append(F.count_if(pred).alias(name))
    return df.agg(*aggs)


def selection_funnel(annotated: DataFrame, budget: int = TOKEN_BUDGET, keywords: dict[str, str] | None = None) -> DataFrame:
    """n_rows, n_within_budget and n_with_heading of annotated rows, in one pass."""
    return funnel(
        annotated,
        [
            ("n_rows", F.lit(True)),
            ("n_within_budget", budget_predicate({"led_tokens": budget, "px_tokens": budget})),
            ("n_with_heading", has_known_section("section_names", keywords)),
        ],
    )


def funnel_log(counts: DataFrame, labels: Sequence[str]) -> DataFrame:
    """The funnel as numbered label/value lines."""
    cols = counts.columns
    entries = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(label).alias("label"), F.col(c).cast("bigint").alias("value"))
            for i, (label, c) in enumerate(zip(labels, cols))
        ]
    )
    out = counts.select(F.inline(entries))
    return out.withColumn("line", F.concat(F.col("label"), F.col("value").cast("string")))


def budget_sweep(annotated: DataFrame, budgets: Sequence[int] = SWEEP_BUDGETS) -> DataFrame:
    """Rows within each candidate budget, with and without a recognised heading, in one pass."""
    heading = has_known_section("section_names")
    aggs = []
    for b in budgets:
        within = budget_predicate({"led_tokens": b, "px_tokens": b})
        aggs += [F.count_if(within).alias(f"w{b}"), F.count_if(within & heading).alias(f"h{b}")]
    counts = annotated.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(b).alias("budget"), F.col(f"w{b}").alias("within_budget"), F.col(f"h{b}").alias("with_heading"))
            for b in budgets
        ]
    )
    return counts.select(F.inline(entries))


def budget_for_target(annotated: DataFrame, target: int = TOP_K) -> DataFrame:
    """Least budget B with at least `target` heading-matching rows whose larger count is <= B.

    Works on the histogram of the larger count (one row per distinct count,
    bounded by the longest article), so no row-level sort is needed.
    """
    matching = annotated.where(has_known_section("section_names")).select(
        F.greatest("led_tokens", "px_tokens").cast("bigint").alias("m")
    )
    hist = matching.groupBy("m").agg(F.count(F.lit(1)).alias("n"))
    running = F.sum(F.when(F.col("m").isNotNull(), F.col("n")).otherwise(0)).over(
        Window.orderBy(F.col("m").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    )
    hist = hist.withColumn("reached", running)
    return hist.agg(
        F.min(F.when(F.col("m").isNotNull() & (F.col("reached") >= target), F.col("m"))).cast("bigint").alias("budget"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("eligible"),
    )


def select_by_dictionary(annotated: DataFrame, dictionaries: dict[str, dict[str, str]], budget: int = TOKEN_BUDGET,
                         k: int = TOP_K) -> tuple[DataFrame, DataFrame]:
    """The selection under several keyword dictionaries at once, from one pass over the articles.

    Each article within budget becomes its keys and one bit for every
    dictionary that recognises a heading. A histogram of the first count gives
    all dictionaries' thresholds together, so only rows that can be among
    some dictionary's k longest are ranked. Returns (counts, kept): counts has
    dictionary, n_rows, n_within_budget and matching; kept has dictionary,
    article_id and the counts of every kept row.
    """
    spark, names, path = annotated.sparkSession, list(dictionaries), run_dir(annotated.sparkSession, "by-dictionary")
    within = budget_predicate({"led_tokens": budget, "px_tokens": budget})
    annotated.select("article_id", "led_tokens", "px_tokens", within.alias("within"),
                     matching_dictionaries("section_names", list(dictionaries.values())).alias("known")).write.parquet(path)
    rows = spark.read.parquet(path)
    totals = rows.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("within").alias("n_within_budget"),
                      *(F.count_if(F.col("within") & F.col("known").getItem(i)).alias(f"m{i}") for i in range(len(names))))
    counts = totals.select("n_rows", "n_within_budget", F.inline(F.array(*(
        F.struct(F.lit(n).alias("dictionary"), F.col(f"m{i}").alias("matching")) for i, n in enumerate(names)))))
    hits = F.filter(F.transform(F.col("known"), lambda hit, i: F.when(hit, i)), lambda i: i.isNotNull())
    matching = rows.where("within").select("article_id", "led_tokens", "px_tokens", F.explode(hits).alias("d"))
    # One row per dictionary and distinct count: bounded by the budget.
    longer = Window.partitionBy("d").orderBy(F.desc("led_tokens"))
    reached = matching.groupBy("d", "led_tokens").agg(F.count(F.lit(1)).alias("n")).withColumn("reached", F.sum("n").over(longer))
    least = reached.where(F.col("reached") - F.col("n") < k).groupBy("d").agg(F.min("led_tokens").alias("least"))
    candidates = matching.join(F.broadcast(least), "d").where(F.col("led_tokens") >= F.col("least"))
    first = Window.partitionBy("d").orderBy(*longest_first())
    kept = candidates.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    return counts, kept.select(F.element_at(F.array(*map(F.lit, names)), (F.col("d") + 1).cast("int")).alias("dictionary"), "article_id", "led_tokens", "px_tokens")


def compare_selections(counts: DataFrame, kept: DataFrame, default: str) -> DataFrame:
    """Per dictionary: matching and selected rows, their articles, and how many of these the default also selects."""
    ids = kept.groupBy("dictionary", "article_id").agg(F.count(F.lit(1)).alias("n"))
    in_default = F.max(F.col("dictionary") == default).over(Window.partitionBy("article_id"))
    per = ids.withColumn("also", in_default).groupBy("dictionary").agg(
        F.sum("n").alias("selected"), F.count(F.lit(1)).alias("articles"), F.count_if("also").alias("also_default"))
    return counts.select("dictionary", "matching").join(per, "dictionary", "left").fillna(0)
