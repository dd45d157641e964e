"""Readers for the raw delimited files of a rating lake.

Each reader states its schema and the quoting rules of its file format:

* unquoted TSV with ``\\N`` for null and 0/1 booleans (title dumps);
* quoted CSV whose only null is the empty field, so a key spelled ``null``
  survives and zero-padded IDs stay text (link file, slug site);
* headerless files with a multi-character delimiter, optionally Latin-1
  (demographic panel);
* quoted TSV whose header is replaced by position (knowledge-graph export).

Booleans of the title dump are read as integers and cast afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Control characters that no delivered file holds: a separator that leaves a
# line whole, and what stands for null while a quoted file is read.
WHOLE_LINE, NOTHING = "\u0001", "\u0002"


def read_unquoted_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Tab-separated with header; quotes are ordinary characters, ``\\N`` is null and an empty field is empty text."""
    lines = (spark.read.option("header", True).option("enforceSchema", True).option("sep", WHOLE_LINE).option("quote", "")
             .option("escape", "").option("mode", "FAILFAST").schema("line string").csv(path))
    parts = F.split("line", "\t", -1)

    def field(position: int, kind: T.DataType):
        text = F.when(parts[position] != "\\N", parts[position])
        return text.cast("int").cast(kind) if isinstance(kind, T.BooleanType) else text.cast(kind)
    return lines.select(*[field(k, f.dataType).alias(f.name) for k, f in enumerate(schema.fields)])


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Quoted CSV with header; only the empty field without quotes is null."""
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("nullValue", NOTHING).option("mode", "FAILFAST").schema(schema).csv(path))


def read_multichar(spark: SparkSession, path: str, schema: T.StructType, sep: str = "::",
                   encoding: str = "UTF-8", quoted: bool = False) -> DataFrame:
    """Headerless file with a multi-character delimiter (e.g. ``::``)."""
    reader = (spark.read.option("header", False).option("sep", sep)
              .option("encoding", encoding).option("mode", "FAILFAST"))
    if not quoted:
        reader = reader.option("quote", "")
    return reader.schema(schema).csv(path)


def read_quoted_tsv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Quoted TSV, all text; the header row is skipped and columns named by position."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (spark.read.option("header", True).option("sep", "\t").option("quote", '"')
            .option("escape", '"').option("nullValue", NOTHING).option("mode", "FAILFAST").schema(schema).csv(path))


def infer_and_describe(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """Infer a delimited file's schema and list it as (column, type, nullable) rows.

    Inference samples the file on the executors; only the resulting schema,
    one entry per column, reaches the driver.
    """
    opts = {"header": "true", "inferSchema": "true"}
    opts.update({k: str(v) for k, v in (options or {}).items()})
    schema = spark.read.options(**opts).csv(path).schema
    rows = [(f.name, f.dataType.simpleString(), f.nullable, i + 1) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "column string, type string, nullable boolean, position int")
