"""CSV extracts: texts, nulls and types survive, and a wrong heading or value fails."""

import pytest

from ledgerlight.sources.extracts import CSV_OPTIONS, RETAIL_ALIASES, import_retail_extracts, match_headings
from ledgerlight.sources.tables import SCHEMAS

# Invoice lines made up for the test, with texts that CSV files easily change.
TEXTS = [None, "", " ", 'say "hi"', '"', '""', "a,b", "two\nlines", "cr\rlf\r\nend", "back\\slash\\", "\\\"", " padded ",
         "Ünïcode ✓", "NULL", "#1", "'", "tab\t", "\n", "007"]


def lines(spark):
    return spark.sql("SELECT timestamp_ntz'2010-12-01 08:26:00.123456' AS ts").crossJoin(spark.createDataFrame(
        [(f"00{k}", t or "x", t, k - 3, 0.1 * k, None if k % 3 else 12345.0, "EIRE ") for k, t in enumerate(TEXTS)],
        "invoice_id string, stock_code string, description string, quantity int, unit_price double, customer_id double, "
        "country string")).select(*SCHEMAS["retail_lines"].names)


def test_lines_survive_two_kinds_of_extract(spark, tmp_path):
    rows = lines(spark)
    rows.toDF("Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country").write.options(
        **CSV_OPTIONS).csv(f"{tmp_path}/a")
    rows.toDF("InvoiceNo", "stockcode", "DESCRIPTION", "Quantity", "Invoice Date", "UnitPrice", "CustomerID", "Country").select(
        "Country", "UnitPrice", "InvoiceNo", "CustomerID", "stockcode", "Quantity", "Invoice Date", "DESCRIPTION").write.options(
        **CSV_OPTIONS).csv(f"{tmp_path}/b")
    found = import_retail_extracts(spark, [f"{tmp_path}/a", f"{tmp_path}/b"], f"{tmp_path}/lines")
    assert found.schema == SCHEMAS["retail_lines"]
    key = lambda row: (row.invoice_id, row.quantity)
    assert sorted(found.collect(), key=key) == sorted(rows.collect() * 2, key=key)


def test_missing_or_doubled_columns_fail(spark, tmp_path):
    lines(spark).drop("country").write.options(**CSV_OPTIONS).csv(f"{tmp_path}/a")
    with pytest.raises(ValueError, match="country"):
        import_retail_extracts(spark, [f"{tmp_path}/a"], f"{tmp_path}/lines")
    with pytest.raises(ValueError, match="unit_price"):
        match_headings(["Price", "UnitPrice"], ["unit_price"], RETAIL_ALIASES)


def test_value_of_another_type_fails(spark, tmp_path):
    rows = lines(spark)
    rows.withColumn("quantity", rows.quantity.cast("string").substr(1, 0)).replace("", "six", ["quantity"]).write.options(
        **CSV_OPTIONS).csv(f"{tmp_path}/a")
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        import_retail_extracts(spark, [f"{tmp_path}/a"], f"{tmp_path}/lines")
