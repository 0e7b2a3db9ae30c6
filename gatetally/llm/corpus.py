"""Read corpus tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from gatetally.session import get_max_partition_bytes, tune_session
from gatetally.storage.files import Folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tune_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table whose rows cost far more to process than to shuffle.

    Repartitions it if there are too few files and input splits to keep every core busy.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= parallelism:
        return df
    num_splits = Folder(spark, data_dir).size(
        f"{name}.parquet"
    ) / get_max_partition_bytes(spark)
    return df.repartition(parallelism) if num_splits < parallelism / 2 else df


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of `num_folds`, never used to train.

    The split depends only on `doc_id`. Documents with a null ID are held out.
    """
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))
