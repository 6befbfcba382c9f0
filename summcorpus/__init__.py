"""Spark jobs that prepare long scientific articles for summarization training.

The package turns raw article records (JSON Lines with sentence lists, section
headings and section bodies) into exact, reproducible train, validation and
test sets, and profiles them:

* ``functions``  -- Column expressions: heading and abstract cleaning, section
  types, sentence joining, token counting rules.
* ``sources``    -- reading and writing JSON Lines and Parquet corpora, and
  parsing raw delivered lines against the article schema.
* ``operators``  -- DataFrame -> DataFrame building blocks: budget and keyword
  filters, top-k, exact splits, statistics, audits, models.
* ``plans``      -- the stage jobs (annotate, select, split, flatten, profile)
  and the named queries over a folder of tables.
* ``streaming``  -- Structured Streaming versions of ingest, upsert and counts
  over a feed of delivered lines.
"""

__version__ = "0.1.0"
