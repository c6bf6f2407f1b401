"""The table of uploaded sales: any order of loads, repeated loads and failed ones give the same rows.

All sheets are made up for the test.
"""

import random
from collections import defaultdict
from decimal import Decimal

from builders import d, table, ts
from leadroi.plans import queries as q
from leadroi.plans import uploads
from leadroi.settings import Settings


def _line(upload, line, at, uid="1", revenue="10", er_id="T1", **cells):
    row = dict(upload_id=upload, line_no=line, uploaded_at=ts(at), er_id=er_id, uid=uid, sale_date=d("2022-06-01"))
    return row | dict(revenue=None if revenue is None else Decimal(revenue), email="a@example.com") | cells


SHEETS = [
    [_line(1, 1, "2022-07-01"), _line(1, 2, "2022-07-01", uid="2", revenue="20"), _line(1, 3, "2022-07-01", uid="2", revenue="21")],
    [_line(2, 1, "2022-08-01", revenue=None, email="")],
    [_line(3, 7, "2022-08-01", uid="3"), _line(3, 8, "2022-08-01", er_id="T2", revenue="5")],
    [_line(4, 1, "2022-07-15", revenue="99"), _line(4, 2, "2022-07-15", uid="3", revenue="98")],
    [_line(5, 1, "2022-08-01", uid="3", revenue="33")],
]


def _current(spark, path):
    rows = uploads.current_sales(spark, path).collect()
    assert len({(r.er_id, r.uid) for r in rows}) == len(rows)
    return {(r.er_id, r.uid): (r.revenue and int(r.revenue), r.email, r.n_uploads) for r in rows}


EXPECTED = {
    ("T1", "1"): (None, "", 3), ("T1", "2"): (21, "a@example.com", 1), ("T1", "3"): (33, "a@example.com", 3), ("T2", "1"): (5, "a@example.com", 1),
}


def test_loads_in_any_order_and_twice_give_the_same_sales(spark, scratch):
    load = lambda sheets, path: uploads.merge_uploads(table(spark, "sheet_uploads", sum(sheets, [])), path)
    load(SHEETS, f"{scratch}/once")
    assert _current(spark, f"{scratch}/once") == EXPECTED
    order = SHEETS + SHEETS[1:3]
    random.Random(4).shuffle(order)
    for sheet in order:
        load([sheet], f"{scratch}/singly")
    assert _current(spark, f"{scratch}/singly") == EXPECTED


def test_a_merge_writes_touched_parts_only(spark, scratch):
    uploads.merge_uploads(table(spark, "sheet_uploads", [_line(1, i, "2022-07-01", uid=str(i)) for i in range(300)]), scratch)
    uploads.merge_uploads(table(spark, "sheet_uploads", SHEETS[1]), scratch)
    written = sorted(r["count"] for r in spark.read.parquet(f"{scratch}/rows").groupBy("version").count().collect())
    assert written[0] < 30 and written[1] == 300
    assert len(_current(spark, scratch)) == 300


def test_readers_ignore_a_merge_without_a_snapshot(spark, scratch):
    assert uploads.current_sales(spark, scratch).count() == 0
    uploads.merge_uploads(table(spark, "sheet_uploads", SHEETS[0]), scratch)
    before = _current(spark, scratch)
    spark.read.parquet(f"{scratch}/rows").drop("version").write.partitionBy("part").parquet(f"{scratch}/rows/version=unfinished")
    assert _current(spark, scratch) == before
    uploads.merge_uploads(table(spark, "sheet_uploads", []), scratch)
    assert _current(spark, scratch) == before
    uploads.merge_uploads(table(spark, "sheet_uploads", sum(SHEETS[1:], [])), scratch)
    assert _current(spark, scratch) == EXPECTED


def test_restated_sales_leave_their_old_month(spark):
    """Sale 1 moves from June to July, then loses its revenue; sale 2 is corrected within June."""
    lines = [
        _line(1, 1, "2022-06-30 15:00", revenue="10"), _line(1, 2, "2022-06-30 15:00", uid="2", revenue="20"),
        _line(2, 1, "2022-08-02", revenue="10", sale_date=d("2022-07-05")), _line(2, 2, "2022-08-02", uid="2", revenue="20", email="new@example.com"),
        _line(3, 1, "2022-08-03", revenue=None, sale_date=d("2022-07-05")), _line(3, 2, "2022-08-03", uid="2", revenue="25"),
    ]
    random.Random(1).shuffle(lines)
    rows = uploads.restatements(table(spark, "sheet_uploads", lines), Settings()).collect()
    got = {(str(r.sale_month), str(r.upload_month)): (r.n_new, r.n_changed, int(r.revenue_change), int(r.revenue_known)) for r in rows}
    # The first upload is of 1 July in Melbourne.
    assert got == {
        ("2022-06-01", "2022-07-01"): (2, 0, 30, 30), ("2022-06-01", "2022-08-01"): (0, 2, -5, 25), ("2022-07-01", "2022-08-01"): (0, 2, 0, 0),
    }


def test_restated_months_end_at_the_revenue_of_the_current_sales(spark, data_dir):
    for folder in (f"{data_dir}/sf0.001", f"{data_dir}/odd"):
        want, known = defaultdict(Decimal), {}
        for r in q.sales_upload_merge(spark, folder).collect():
            want[r.er_id, r.sale_date.replace(day=1)] += r.revenue or 0
        for r in sorted(q.sales_restatements(spark, folder).collect(), key=lambda r: r.upload_month):
            known[r.er_id, r.sale_month] = r.revenue_known
        assert known and {k: v for k, v in known.items() if v} == {k: v for k, v in want.items() if v}
