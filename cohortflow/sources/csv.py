"""CSV path files: read with a declared schema, write with a header.

Text cells keep their leading and trailing white space both ways (Spark's
CSV writer would trim it by default). NULL is written as an empty field and
an empty string as ``""``, so both survive a round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_KEEP_SPACE = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Marker the reader gives a quoted empty cell, so it is not confused with the
# unquoted empty field that stands for NULL; it is turned back into "".
_EMPTY = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema: str,
             null_tokens: Sequence[str] = ()) -> DataFrame:
    """Read a CSV file or folder with a header row and the given schema.

    ``null_tokens`` lists extra cell texts to read as NULL (an empty,
    unquoted field always reads as NULL).
    """
    df = (spark.read.options(header="true", mode="FAILFAST", emptyValue=_EMPTY, **_KEEP_SPACE)
          .schema(schema).csv(path))
    df = df.select(*[F.when(F.col(f.name) == F.lit(_EMPTY), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                     if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema.fields])
    if null_tokens:
        df = df.replace(list(null_tokens), None)
    return df


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header, replacing earlier output."""
    df.write.mode("overwrite").options(header="true", **_KEEP_SPACE).csv(path)
