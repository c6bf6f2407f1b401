"""Readers: declared schemas for Parquet and CSV, and streams from table folders."""

from decimal import Decimal

from builders import d, table, tables, ts, write_tables
from leadroi.settings import Settings
from leadroi.sources.tables import read_table
from leadroi.streaming import jobs
from leadroi.streaming.jobs import StreamPaths


def test_uploaded_sales_from_csv(spark, scratch):
    # Made-up sale rows, one with two numbers in a cell and one with no revenue.
    rows = [dict(uid="0001", er_id="T1", client_name="Ana", sale_date=d("2022-06-01"), revenue=Decimal("10.50"),
                 mobile_number="0412 345 678 / 03 9123 4567", email="a@example.com"),
            dict(uid="0002", er_id="T1", client_name="Bo", sale_date=d("2022-06-02"), revenue=None,
                 land_line="(03) 9123 4567")]
    src = table(spark, "sheet_sales", rows)
    src.coalesce(1).write.option("header", "true").csv(f"{scratch}/sheet_sales.csv")
    back = read_table(spark, scratch, "sheet_sales", fmt="csv")
    assert back.schema == src.schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))


def test_stream_reads_a_table_folder(spark, scratch):
    write_tables(spark, f"{scratch}/dims", tables(spark, tenants=[dict(er_id="T1", wj_id="45")]))
    calls = tables(spark, tracked_calls=[dict(uid="A", account="45", caller="611",
                                              dateStartGMT=ts("2022-06-10 00:00"))]).tracked_calls
    calls.write.parquet(f"{scratch}/in/tracked_calls")
    got = jobs.call_leads_stream(spark, f"{scratch}/in", f"{scratch}/dims", StreamPaths(f"{scratch}/state"),
                                 Settings())
    assert [(r.er_id, r.caller) for r in got.collect()] == [("T1", "611")]
