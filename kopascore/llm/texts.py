"""What the corpus operators share: reading tables, row keys, and written intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kopascore.session import fresh_dir
from kopascore.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """A missing text counts as an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A 64-bit key of a document: equal for repeated rows, different where id or text differ."""
    return F.xxhash64(F.col(id_column), F.col(text_column))


class Scratch:
    """Tables that one run writes to shared storage and can remove again.

    Written tables cut the lineage: a lost executor costs a re-read, not a
    recomputation.  ``remove`` deletes only folders this object has made.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.label, self._paths = spark, label, {}

    def write(self, df: DataFrame) -> DataFrame:
        path = fresh_dir(self.spark, self.label)
        df.write.mode("errorifexists").parquet(path)
        back = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(back)] = (back, path)
        return back

    def remove(self, df: DataFrame) -> None:
        """Delete a table written by this object that nothing will read again."""
        _, path = self._paths.pop(id(df))
        jvm = self.spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
