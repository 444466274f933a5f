"""Written tables leave no shuffle files behind and need little memory in Python workers."""

import time

import pandas as pd
from pyspark.sql import functions as F

from opsight.sources.sinks import FREE_SHUFFLES, write_table


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {f for f in files.split("\n") if "/shuffle_" in f}


def test_shuffles_are_freed_with_the_table_written(spark, tmp_path):
    before, setting = shuffle_files(spark), spark.conf.get(FREE_SHUFFLES)
    table = write_table(spark.range(1000).repartition(5, "id"), str(tmp_path / "t"))
    for _ in range(50):
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert table.count() == 1000 and spark.conf.get(FREE_SHUFFLES) == setting


def test_python_steps_behind_a_table_get_a_few_mb_at_a_time(spark, scratch):
    def weigh(frames):
        for frame in frames:
            yield pd.DataFrame({"chars": [frame["text"].str.len().sum()]})

    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("x"), 5000).alias("text"))
    sizes = [r.chars for r in write_table(texts.mapInPandas(weigh, "chars long"), f"{scratch}/batches").collect()]
    assert sum(sizes) == 20_000_000 and max(sizes) < 5_000_000
