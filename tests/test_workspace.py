"""Shared folders for intermediate data come from the session."""

from summcorpus.workspace import run_dir, shared_dir


def test_shared_dir_follows_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(configured.rstrip("/") + "/job-")
    assert spark.sparkContext.getCheckpointDir()


def test_spread_only_widens_narrow_inputs(spark):
    from pyspark.sql import functions as F

    from summcorpus.sources.tables import distribute, spread

    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(100).repartition(cores + 3)
    assert spread(wide).rdd.getNumPartitions() == cores + 3
    keyed = distribute(spark.range(200).withColumn("article_id", (F.col("id") % 7).cast("string")), "article_id", 5)
    per_key = keyed.withColumn("p", F.spark_partition_id()).groupBy("article_id").agg(F.count_distinct("p").alias("n"))
    assert keyed.rdd.getNumPartitions() == 5 and per_key.where("n > 1").count() == 0
