"""Files written by key are read back by Spark as one partitioned table."""

import datetime
import os

from placepulse.sources.sinks import read_partitioned, write_parquet_per_key


def test_one_file_per_key(spark, tmp_path):
    day = datetime.datetime(2020, 1, 2, 3)
    rows = [(f"m{i}", ["a", "b=1/2", "é"][i % 3], ["01", "56"][i % 2], day, None if i % 5 else float(i)) for i in range(60)]
    df = spark.createDataFrame(rows, "id string, source_file string, state string, date timestamp, score double")
    path = str(tmp_path / "out")
    assert write_parquet_per_key(df, path, ["source_file", "state"]) == 6
    assert sorted(f for _, _, files in os.walk(path) for f in files) == ["part.parquet"] * 6
    read = spark.read.schema(df.schema).parquet(path).select(*df.columns)
    assert sorted(map(tuple, read.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_nested_folders_are_listed_by_one_job(spark, tmp_path):
    df = spark.range(36).selectExpr("id", "int(2019 + id % 2) year", "int(1 + id % 3) month", "lpad(string(id div 6), 2, '0') state")
    keys, path = ["year", "month", "state"], str(tmp_path / "out")
    df.repartition(1).write.partitionBy(*keys).parquet(path)
    threshold = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    spark.conf.set(threshold, 4)  # so that the six states of a month count as many folders
    spark.sparkContext.setJobGroup("listing", "list the folders")
    try:
        read = read_partitioned(spark, path, df.schema, keys)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("listing")
    finally:
        spark.conf.unset(threshold)
        spark.sparkContext.setJobGroup("", "")
    assert len(jobs) <= 1
    assert read.dtypes == df.dtypes and sorted(read.collect()) == sorted(df.collect())


def test_nested_folders_without_rows(spark, tmp_path):
    df = spark.range(0).selectExpr("id", "1 a", "2 b", "'03' c")
    df.write.partitionBy("a", "b", "c").parquet(str(tmp_path / "out"))
    assert read_partitioned(spark, str(tmp_path / "out"), df.schema, ["a", "b", "c"]).collect() == []
