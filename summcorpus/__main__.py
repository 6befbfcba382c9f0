"""Command line for the stage jobs, for use with spark-submit.

    python -m summcorpus prepare --input corpus/orig_train.txt --output work/prepared
    spark-submit --py-files summcorpus.zip summcorpus/__main__.py annotate --input in --output out

Inputs and outputs are JSON Lines files or folders. Token counters are
'led-rule', 'px-rule', 'p-rule' or a vocabulary as 'backend:path:special',
e.g. 'tiktoken:/vocab/bpe.tiktoken:2'.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from summcorpus.functions.tokens import Counter, TokenizerSpec, led_rule, p_rule, px_rule
from summcorpus.operators import selection, splitting
from summcorpus.plans import stages
from summcorpus.schemas import ANNOTATED_SCHEMA, ARTICLE_SCHEMA, FLAT_SCHEMA, SPLIT_SCHEMA
from summcorpus.sources.jsonl import read_all_fields

RULES = {"led-rule": led_rule, "px-rule": px_rule, "p-rule": p_rule}


def counter(text: str) -> Counter:
    """A counter from its command-line form."""
    if text in RULES:
        return RULES[text]
    backend, path, special = text.split(":", 2) if text.count(":") >= 2 else (*text.split(":", 1), "0")
    return TokenizerSpec(backend, path, int(special)).counter()


def section_keywords(path: str | None) -> dict[str, str] | None:
    """The keyword dictionary of a JSON file; None, for the built-in one, without a file."""
    if path is None:
        return None
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="summcorpus", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="stage", required=True)

    def add(name, help_text):
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--input", required=True)
        s.add_argument("--output", required=True)
        return s

    a = add("annotate", "clean headings and count body tokens")
    b = add("select", "token budget, recognised heading, the k longest, cleaned abstracts")
    c = add("split", "exact train/val/test split by article id")
    add("flatten", "drop structure and join sentences, one output per split")
    e = add("profile", "token-length statistics and text reports per split")
    f = add("prepare", "annotate, select, split and flatten in one job")
    for s in (a, f):
        s.add_argument("--led", default="led-rule")
        s.add_argument("--px", default="px-rule")
        s.add_argument("--partitions", type=int, default=None, help="spread rows over this many tasks before counting")
    for s in (b, f):
        s.add_argument("--budget", type=int, default=selection.TOKEN_BUDGET)
        s.add_argument("--k", type=int, default=selection.TOP_K)
        s.add_argument("--keywords", help="JSON file {keyword: section type} in place of the built-in dictionary")
    b.add_argument("--log", required=True, help="folder for the three-line filter log")
    for s in (c, f):
        s.add_argument("--seed", type=int, default=splitting.SEED)
    e.add_argument("--summary-col", default="abstract_text")
    e.add_argument("--text-col", default="article_text")
    e.add_argument("--sections", action="store_true", help="section rows: apply the section-type filter")
    e.add_argument("--counters", default="led-rule,px-rule,p-rule", help="LED, Pegasus-X and Pegasus counters")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"summcorpus-{args.stage}").getOrCreate()
    if args.stage == "annotate":
        records = read_all_fields(spark, args.input, ARTICLE_SCHEMA)
        annotated = stages.annotate_for_counting(records, args.partitions, counter(args.led), counter(args.px))
        annotated.write.mode("overwrite").json(args.output)
    elif args.stage == "select":
        stages.run_select(spark, read_all_fields(spark, args.input, ANNOTATED_SCHEMA), args.output, args.log, args.budget, args.k, section_keywords(args.keywords))
    elif args.stage == "split":
        stages.run_split(spark, read_all_fields(spark, args.input, ARTICLE_SCHEMA), args.output, args.seed)
    elif args.stage == "flatten":
        stages.run_flatten(spark, read_all_fields(spark, args.input, SPLIT_SCHEMA), args.output)
    elif args.stage == "profile":
        rows = spark.read.json(args.input)
        names = list(stages.PROFILE_COUNTERS)
        counters = dict(zip(names, (counter(c) for c in args.counters.split(","))))
        stages.run_profile(spark, rows, args.summary_col, args.text_col, args.output, args.sections, counters)
    elif args.stage == "prepare":
        records = read_all_fields(spark, args.input, ARTICLE_SCHEMA).withColumn("origin", F.lit(stages.TRAIN_ORIGIN))
        stages.run_prepare(spark, records, args.output, args.budget, args.k, args.seed,
                           led=counter(args.led), px=counter(args.px), partitions=args.partitions,
                           keywords=section_keywords(args.keywords))
    return 0


if __name__ == "__main__":
    sys.exit(main())
