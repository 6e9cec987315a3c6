"""What became of every delivered order file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.sources.csv_feed import parse_lines


def file_load_audit(lines: DataFrame) -> DataFrame:
    """Per file: arrival, data lines loaded and rejected, and the first delivery of the same content.

    Content is compared by its number of lines and the sums of two 64-bit
    hashes of each line with its number, so the order in which lines are read
    doesn't matter and no file is gathered in one place.
    """
    hashed = lambda salt: F.sum(F.xxhash64(F.lit(salt), "line_no", "line").cast("decimal(20,0)"))
    files = lines.groupBy("file_path").agg(F.min("landed_at").alias("landed_at"), F.struct(
        F.count(F.lit(1)).alias("n"), hashed(1).alias("a"), hashed(2).alias("b")).alias("content"))
    loaded = parse_lines(lines).groupBy("file_path").agg(
        F.count_if(F.col("reason").isNull()).alias("loaded_lines"), F.count_if(F.col("reason").isNotNull()).alias("rejected_lines"))
    audit = files.join(loaded, "file_path", "left").fillna(0, ["loaded_lines", "rejected_lines"]).withColumn(
        "data_lines", F.col("loaded_lines") + F.col("rejected_lines"))
    first = audit.where("data_lines > 0").groupBy("content").agg(F.min(F.struct("landed_at", "file_path")).alias("first"))
    repeated = F.when((F.col("data_lines") > 0) & (F.col("first.file_path") != F.col("file_path")), F.col("first.file_path"))
    return audit.join(first, "content", "left").select(
        "file_path", "landed_at", "data_lines", "loaded_lines", "rejected_lines", repeated.alias("repeats_path"))
