"""Plain delimited files as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CORRUPT = "_corrupt_record"


def read_delimited(spark: SparkSession, path: str, sep: str = "|", encoding: str = "ISO-8859-1",
                   schema: StructType | str | None = None, multi_line: bool = True) -> DataFrame:
    """Read delimited text files with a header row, as the register ships them.

    Quoted fields may hold the separator, line breaks and doubled quotes.
    Every column is text unless a schema is given.  Records with too few or
    too many fields are kept, padded or cut, with their raw text in
    ``_corrupt_record``; nothing aborts the read.  ``multi_line=False`` lets
    Spark split large files, at the price of not supporting quoted line breaks.
    """
    reader = (spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
              .option("quote", '"').option("escape", '"').option("multiLine", multi_line)
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT))
    if schema is None:
        names = reader.csv(path).columns
        schema = ", ".join(f"`{n}` string" for n in names) + f", `{CORRUPT}` string"
    elif isinstance(schema, StructType) and CORRUPT not in schema.fieldNames():
        schema = StructType(schema.fields).add(CORRUPT, "string")
    return reader.schema(schema).csv(path)
