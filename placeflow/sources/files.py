"""Reading landed delimited files: CSV in several encodings, tab-separated dumps, header aliases.

Uploaded spreadsheets exported as CSV arrive in UTF-8 (often with a
byte-order mark) or GBK, may carry ``#`` comment lines, and name the same
field under different headers (Chinese or English). ``read_delimited`` reads
a folder of such files with Spark's CSV source; ``resolve_aliases`` maps the
headers that are present onto fixed fields, taking the first alias that is
present, non-null and parseable, per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "\ufeff"
# Charsets Spark's text sources accept without the JDK charset setting.
STANDARD_CHARSETS = ("iso-8859-1", "us-ascii", "utf-16", "utf-16be", "utf-16le", "utf-32", "utf-8")


def read_delimited(spark: SparkSession, path: str, *, sep: str = ",", encoding: str = "UTF-8",
                   comment: str | None = "#", header: bool = True, mode: str = "PERMISSIVE",
                   null_value: str | None = None) -> DataFrame:
    """All columns as text, header names cleaned of a byte-order mark and surrounding spaces."""
    if encoding.lower().replace("_", "-") not in STANDARD_CHARSETS:
        # Spark accepts the JDK's other charsets (GBK among them) only with this setting.
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    reader = (spark.read.option("header", header).option("sep", sep).option("encoding", encoding)
              .option("mode", mode).option("inferSchema", False))
    if comment:
        reader = reader.option("comment", comment)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    df = reader.csv(path)
    return df.toDF(*[c.replace(BOM, "").strip() for c in df.columns])


def read_tsv_dump(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated query output: ``NULL`` is null and malformed lines are dropped."""
    return read_delimited(spark, path, sep="\t", comment=None, mode="DROPMALFORMED", null_value="NULL")


def resolve_aliases(df: DataFrame, fields: Mapping[str, tuple[str, Sequence[str]]]) -> DataFrame:
    """One column per field: the first of its header aliases that is present, non-empty and parses.

    ``fields`` maps an output name to ``(spark type, aliases in order)``. Aliases
    missing from the file are skipped; a field with no alias present is null.
    """
    present = set(df.columns)
    cols = []
    for name, (dtype, aliases) in fields.items():
        options = []
        for alias in aliases:
            if alias in present:
                text = F.trim(F.col(f"`{alias}`"))
                text = F.when(text == "", F.lit(None)).otherwise(text)
                options.append(text.try_cast(dtype))
        value = F.coalesce(*options) if options else F.lit(None).cast(dtype)
        cols.append(value.alias(name))
    return df.select(*cols)
