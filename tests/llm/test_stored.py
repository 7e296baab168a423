"""Intermediate results of the text operators."""

import time
from pathlib import Path

from rowguard.llm.tables import stored


def shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {p for d in folders for p in Path(d).rglob("shuffle_*")}


def test_shuffle_files_go_with_the_job_that_made_them(spark):
    before = shuffle_files(spark)
    rows = stored(spark.range(1000).repartition(4, "id"), "ids")
    until = time.time() + 20
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert rows.count() == 1000
    spark.range(1000).repartition(4, "id").write.format("noop").mode("overwrite").save()
    assert shuffle_files(spark) - before  # other queries keep the session's setting
