"""CSV exports: missing-value spellings, exact text and round trips."""

from __future__ import annotations

import os
import tempfile

import pytest

from kopascore.plans.ingest import load_csv_transactions


ROW = {
    "TransactionId": "T1", "BatchId": "B1", "AccountId": "A1", "CustomerId": "C1", "CurrencyCode": "KES", "CountryCode": "254",
    "ProductCategory": "airtime", "ChannelId": "ChannelId_1", "Amount": "1.5", "Value": "2", "TransactionStartTime": "2025-06-01T23:59:59Z", "PricingStrategy": "2",
}


def write_rows(path, columns: list[str], rows: list[dict]) -> None:
    quoted = lambda text: '"' + text.replace('"', '""') + '"'
    lines = [",".join(columns), *(",".join(quoted({**ROW, "note": "x"}[c] if c not in row else row[c]) for c in columns) for row in rows)]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")


def test_exports_with_different_columns_load_into_one_table(spark, tmp_path):
    # Made-up exports: other orders, a further column, odd text, and fields that can't be read.
    odd = ['a,"b"\\', " two\nlines\r\nhere ", "NA ", "\u00a0é", "\\n", "'"]
    columns = list(ROW)
    folder = tmp_path / "feed with space"
    folder.mkdir()
    write_rows(folder / "a.csv", columns, [{"TransactionId": f"a{i}", "ProductCategory": text} for i, text in enumerate(odd)])
    write_rows(folder / "b.csv", columns[::-1], [{"TransactionId": "b0", "Amount": "-Infinity", "CountryCode": "NA", "Value": "nan", "CustomerId": "null"}, {"TransactionId": "b1", "PricingStrategy": "2.0"}])
    bad = [{"Amount": "12,5"}, {"CountryCode": "1.5"}, {"TransactionStartTime": "2025-02-30T00:00:00Z", "Value": "two\nlines"}, {"TransactionId": "c3"}]
    write_rows(folder / "c.csv", ["note", *columns[6:], *columns[:6]], bad)
    (folder / "d.csv").write_text(",".join(columns) + "\nshort,row\n")
    out = str(tmp_path / "out")
    rows = {r.TransactionId: r for r in load_csv_transactions(spark, str(folder), out).collect()}
    assert sorted(rows) == ["a0", "a1", "a2", "a3", "a4", "a5", "b0", "b1", "c3"]
    assert [rows[f"a{i}"].ProductCategory for i in range(6)] == odd
    assert (rows["b0"].Amount, rows["b0"].CountryCode, rows["b0"].Value, rows["b0"].CustomerId) == (float("-inf"), None, None, None)
    assert rows["b1"].PricingStrategy == 2 and str(rows["c3"].TransactionStartTime) == "2025-06-01 23:59:59"
    rejects = {tuple(r.unreadable): r.record for r in spark.read.parquet(f"{out}/rejects").collect()}
    assert rejects.keys() == {("Amount",), ("CountryCode",), ("Value", "TransactionStartTime"), ("*",)}
    assert '"12,5"' in rejects[("Amount",)] and "two\nlines" in rejects[("Value", "TransactionStartTime")] and rejects[("*",)].strip() == "short,row"


def test_csv_without_a_column_or_rows(spark, tmp_path):
    write_rows(tmp_path / "a.csv", list(ROW), [])
    assert load_csv_transactions(spark, str(tmp_path / "a.csv"), str(tmp_path / "out")).count() == 0
    write_rows(tmp_path / "b.csv", [c for c in ROW if c != "Amount"], [{}])
    with pytest.raises(ValueError, match="Amount"):
        load_csv_transactions(spark, str(tmp_path / "*.csv"), str(tmp_path / "out"))
