"""Extracts delivered as CSV files: columns found by heading, types checked, texts unchanged.

Deliveries of one table differ in their headings and in the order of their
columns.  A heading counts by its letters and digits alone, ignoring case, so
``Customer ID``, ``customer_id`` and ``CustomerID`` are one; other names of a
column are listed as aliases.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlight.sources.io import write_parquet
from ledgerlight.sources.tables import SCHEMAS

#: Quotes are doubled inside quoted text; an unquoted empty field is null, a quoted one is empty text.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "lineSep": "\n",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "",
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

#: The reader puts this value in unquoted empty fields and then takes it for null; no text holds it.
READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\ue000null\ue000", "emptyValue": ""}

RETAIL_ALIASES = {"invoice_id": ["Invoice", "InvoiceNo"], "ts": ["InvoiceDate"], "unit_price": ["Price"]}


def _plain(heading: str) -> str:
    return re.sub(r"[\W_]+", "", heading).casefold()


def match_headings(headings: Sequence[str], columns: Sequence[str],
                   aliases: Mapping[str, Sequence[str]]) -> dict[str, str]:
    """The heading of each wanted column; fails if one has none or several."""
    found = {}
    for column in columns:
        names = {_plain(name) for name in (column, *aliases.get(column, ()))}
        matches = [heading for heading in headings if _plain(heading) in names]
        if len(matches) != 1:
            raise ValueError(f"{column} must stand under one heading, but has {matches} of {list(headings)}")
        found[column] = matches[0]
    return found


def read_extract(spark: SparkSession, path: str, schema: T.StructType,
                 aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """One extract, a file or a folder of files with equal headings, under the names and types of ``schema``.

    A value that does not fit its column's type fails the job, as does a file
    whose headings differ from the first one's.  Further columns are left out.
    Text may span several lines, so that a file is read by one task; large
    extracts should come as many files.
    """
    headings = spark.read.options(**READ_OPTIONS).csv(path).columns
    found = match_headings(headings, schema.names, aliases)
    types = {heading: schema[column].dataType for column, heading in found.items()}
    by_position = T.StructType([T.StructField(h, types.get(h, T.StringType())) for h in headings])
    rows = spark.read.options(**READ_OPTIONS, mode="FAILFAST", enforceSchema=False).schema(by_position).csv(path)
    return rows.select(*[F.col(f"`{heading}`").alias(column) for column, heading in found.items()])


def import_retail_extracts(spark: SparkSession, paths: Sequence[str], table: str) -> DataFrame:
    """Unite extracts of invoice lines in the table at path ``table``, one row per line, repeats included."""
    schema = SCHEMAS["retail_lines"]
    lines = reduce(DataFrame.unionByName, (read_extract(spark, path, schema, RETAIL_ALIASES) for path in paths))
    return write_parquet(lines, table)
