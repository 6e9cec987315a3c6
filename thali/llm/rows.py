"""Small column helpers shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def whole_text(column: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def text_key(column: str = "text") -> Column:
    """Sixteen bytes that equal texts share; NULL counts as empty."""
    return F.unhex(F.md5(whole_text(column)))


def row_key(text_col: str = "text", id_col: str = "doc_id") -> Column:
    """Sixteen bytes that identify a row by its id and text."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit("\n"),
                                  whole_text(text_col))))


def word_count(column: str = "text") -> Column:
    """Number of words separated by ASCII white space; NULL has none."""
    return F.regexp_count(whole_text(column), F.lit(WORD)).cast("long")


def text_bytes(column: str = "text") -> Column:
    """UTF-8 bytes of the text plus one for its end."""
    return (F.octet_length(whole_text(column)) + 1).cast("long")


def kept(rows: DataFrame) -> DataFrame:
    """``rows`` checkpointed, after letting go of the shuffle files of earlier steps.

    Spark deletes a shuffle's files once the driver's JVM has collected the plan
    that made them, which otherwise may take longer than a job of many short steps.
    """
    rows.sparkSession.sparkContext._jvm.System.gc()
    return rows.checkpoint()
