"""Files in watched folders, with made-up contents and rows worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from frames import D, T

from placeflow.sources import watched_files
from placeflow.sources.tables import Tables

ENGLISH = 'date,category,consultant,department,amount,note\n2025-03-07,rent, Ann ,Ops,"1,234.50","two\nlines, ""quoted"""\nbad,rent,,,5,\n2025/3/7,rent,,,N/A,\n'
CHINESE = "# 备注\r\n\r\n金额,日期,费用类型\r\n80,2025/3/7,工资\r\n"


def landed(spark, *files):
    rows = [(i, path, T(2026, 1, 1 + i), content) for i, (path, content) in enumerate(files)]
    return Tables.from_frames(spark, {"landed_files": spark.createDataFrame(
        rows, "landing_id bigint, file_path string, landed_at timestamp_ntz, content binary")})


def test_files_are_routed_and_imported_once(spark, tmp_path):
    files = [("f/watched/x/Expense.csv", b"old"), ("f/watched/x/Expense.csv", ENGLISH.encode("utf-8-sig")),
             ("f/watched/工资/a.csv", CHINESE.encode("gbk")), ("f/watched/finance/salary/a.csv", b"a\n1\n"),
             ("f/watched/Backup/salary.csv", b"a\n1\n"), ("f/watched/x/~$salary.csv", b"a\n1\n"), ("f/watched/x/rent预算.csv", b"a\n1\n"),
             ("f/watched/x/deals.csv", None), ("f/watched/x/notes.csv", b"a\n1\n")]
    expected = [("f/watched/finance/salary/a.csv", None, "skipped", 0), ("f/watched/x/Expense.csv", "reimburse", "imported", 3),
                ("f/watched/x/deals.csv", "deals", "failed", 0), ("f/watched/x/notes.csv", None, "skipped", 0),
                ("f/watched/工资/a.csv", "salary", "imported", 1)]
    for _ in range(2):
        got = watched_files.watched_folder_import(landed(spark, *files), str(tmp_path))
        assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[0]) == expected
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 4


def test_cost_files_reach_the_ledger_whatever_their_form(spark, tmp_path):
    def lines(*files):
        got = watched_files.csv_cost_landing(landed(spark, *files), str(tmp_path)).orderBy("file_path", "row_no").collect()
        return [(r.file_path[-5:], r.row_no, r.booked_on, r.cost_type, r.consultant, r.amount, r.note) for r in got]

    first = [("f/watched/fixed/a.csv", ENGLISH.encode()), ("f/watched/fixed/b.csv", CHINESE.encode("gbk"))]
    a = [("a.csv", 1, D(2025, 3, 7), "fixed", "Ann", Decimal("1234.50"), 'two\nlines, "quoted"'), ("a.csv", 2, None, "fixed", None, Decimal(5), None)]
    assert lines(*first) == lines(*first) == a + [("b.csv", 1, D(2025, 3, 7), "salary", None, Decimal(80), None)]
    # Landed again without a data row, the file has no lines left.
    assert lines(*first, ("f/watched/fixed/b.csv", b"amount\n")) == a
