"""Uploaded deal, forecast and settings files, made up for the tests, with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from frames import D, T, tables

from placeflow.plans import uploads
from placeflow.sources import keyed_tables
from placeflow.sources.published import publish, published, write_together
from placeflow.sources.tables import Tables
from placeflow.sources.watched_files import records

DEALS = "deal_id,client_name,consultant,deal_date,fee_amount,actual_payment,prior_year_collection,payment_status\n"


def landed(spark, *files, recruiters=()):
    """(path, day of January 2026, content) per landing."""
    rows = [(i, f"f/watched/{path}", T(2026, 1, day), content.encode()) for i, (path, day, content) in enumerate(files)]
    frames = {"landed_files": spark.createDataFrame(rows, "landing_id bigint, file_path string, landed_at timestamp_ntz, content binary")}
    return Tables.from_frames(spark, frames | {"recruiters": tables(spark, recruiters=list(recruiters)).recruiters})


def test_deals_keep_the_last_landing_of_an_id_and_take_replaced_files_back(spark, tmp_path):
    a = ("deals/a.csv", 1, DEALS + 'D1, Acme ,Ann,2025/3/7,"1,106,000",1106000,1000000,paid\nD2,,,bad,x,5,,\nD1,Late,,,1,,,\n ,No id,,,9,,,\n')
    b = ("deals/b.csv", 2, DEALS + "D2,Bold,Bo,2025-04-01,70,10,20, \nD3,,,,,,,\n")

    def imported(*files):
        return sorted(map(tuple, uploads.deal_file_import(landed(spark, *files), str(tmp_path)).collect()))

    zero = Decimal("0.00")
    d1 = ("D1", "Late", None, None, Decimal(1), zero, zero, zero, None)
    d2 = ("D2", "Bold", "Bo", D(2025, 4, 1), Decimal(70), Decimal(10), Decimal(20), Decimal(-10), None)
    d3 = ("D3", None, None, None, zero, zero, zero, zero, None)
    assert imported(a) == [d1, ("D2", None, None, None, zero, Decimal(5), zero, Decimal(5), None)]
    assert imported(a, b) == [d1, d2, d3]
    folders = published(spark, f"{tmp_path}/deals")
    assert imported(a, b) == [d1, d2, d3] and published(spark, f"{tmp_path}/deals") == folders
    # Landed again without D2 and D3, the file takes them back: D2 falls to the older file's row.
    again = ("deals/b.csv", 3, DEALS + "D4,,,,8,,,\n")
    assert [r[0] for r in imported(a, b, again)] == ["D1", "D2", "D4"]
    assert imported(a, b, again)[1][5] == Decimal(5)


def test_buckets_without_changes_are_not_written_again(spark, tmp_path):
    schema = "id string, landing_id long, landed_at timestamp, row_no int, v int"
    data = [(f"k{i}", 1, T(2026, 1, 1), i, i) for i in range(40)] + [("k7", 2, T(2026, 1, 2), 1, 99), ("k7", 3, T(2025, 1, 2), 1, -1)]

    def run(*landings):
        wanted = spark.createDataFrame([(x,) for x in landings], "landing_id long")
        rows = spark.createDataFrame(data, schema)
        out = keyed_tables.update(wanted, lambda new: rows.join(new, "landing_id", "left_semi"), "id", str(tmp_path), buckets=8)
        return {r.id: r.v for r in out.collect()}, published(spark, str(tmp_path))

    values, before = run(1)
    assert values == {f"k{i}": i for i in range(40)}
    values, after = run(1, 2)
    assert values["k7"] == 99 and sum(before[b] != after[b] for b in before) == 1
    assert run(1, 2, 3)[0]["k7"] == 99
    assert run(1, 3)[0]["k7"] == 7
    assert run()[0] == {}


def test_forecasts_derive_missing_fees_and_probabilities(spark, tmp_path):
    content = ("预测编号,用户,收费基数,费率,预计佣金,最新进展,成功率,预计成功时间\n"
               'F1,Ann,"100,000",0.2,0,客户2面,,2026-02-01\nF2,,200000,25,-,推荐简历给客户,0,\nF3,,,,500,谈判,0.3,\nF4,,1000,,,,40,\nF5,,1000,,,发offer,,\n')
    got = uploads.forecast_file_import(landed(spark, ("forecast/x.csv", 1, content)), str(tmp_path)).orderBy("forecast_id").collect()
    assert [(r.fee, r.probability, round(r.weighted, 6)) for r in got] == [(20000, 35, 7000), (50000, 10, 5000), (500, 30, 150), (200, 40, 80), (200, 80, 160)]
    assert got[0].close_date == D(2026, 2, 1) and got[0].consultant == "Ann" and got[3].stage is None


def test_settings_hold_until_the_next_file_and_cost_past_months(spark, tmp_path):
    people = [{"user_id": 1, "english_name": "Ann Lee"}, {"user_id": 2, "english_name": "Bo Chan"}]
    files = [("consultants/p.csv", 5, "name,base_salary,is_active,join_date\nann lee,10000,,2025/1/2\nNobody,5,,\n"),
             ("consultants/p.csv", 9, "name,base_salary,is_active,join_date\nAnn Lee,10000,是,2025-01-02\nBo Chan,x,no,\n"),
             ("consultants/q.csv", 20, '姓名,底薪,在职\nAnn Lee,1,1\nAnn Lee,"12,000",True\n')]
    for order in (files, files[::-1]):
        got = uploads.recruiter_settings_import(landed(spark, *order, recruiters=people), f"{tmp_path}/{order[0][1]}")
        assert sorted(map(tuple, got.collect())) == [
            (1, D(2026, 1, 5), D(2026, 1, 19), Decimal(10000), True, D(2025, 1, 2)), (1, D(2026, 1, 20), None, Decimal(12000), True, None),
            (2, D(2026, 1, 9), None, Decimal(20000), False, None)]
    set_aside = spark.read.parquet(published(spark, f"{tmp_path}/5/settings")["unmatched"])
    assert [r.name for r in set_aside.collect()] == ["Nobody"]
    history = spark.createDataFrame([(1, D(2026, 3, 9), D(2026, 5, 4), Decimal(10000), True), (1, D(2026, 5, 5), None, Decimal(12000), True),
                                     (2, D(2026, 4, 1), D(2026, 4, 30), Decimal(7), True), (3, D(2026, 2, 1), D(2026, 2, 3), Decimal(9), True)],
                                    "user_id long, valid_from date, valid_to date, base_salary decimal(18,2), is_active boolean")
    assert sorted(map(tuple, uploads.historical_salary_cost(history).collect())) == [
        ("2026-02", 0, Decimal(0), Decimal(0)), ("2026-03", 1, Decimal(10000), Decimal(30000)), ("2026-04", 2, Decimal(10007), Decimal(30021)),
        ("2026-05", 1, Decimal(12000), Decimal(36000)), ("2026-06", 1, Decimal(12000), Decimal(36000))]
    assert uploads.historical_salary_cost(history, "2026-01").collect() == []


def test_monthly_profit_adds_up_the_imports(spark, tmp_path):
    t = landed(spark, ("deals/d.csv", 1, DEALS + "D1,,,2026-01-05,100,60,10,\nD2,,,,7,7,,\n"),
               ("salary/s.csv", 1, "date,category,amount\n2026-01-31,工资,25\n2026-02-01,rent,4\n"),
               ("forecast/f.csv", 1, "预测编号,预计佣金,成功率,预计成功时间\nF1,200,50,2026-02-10\n"))
    got = {r.month: tuple(map(float, r[1:])) for r in uploads.upload_to_profit(t, str(tmp_path)).collect()}
    assert got == {"2026-01": (1, 100, 60, 10, 25, 0, 0, 35, 0), "2026-02": (0, 0, 0, 0, 0, 0, 4, -4, 100), None: (1, 7, 7, 0, 0, 0, 0, 7, 0)}


def test_comments_never_change_the_rows():
    plain = b'date,note\n1,"a\n# inside\nb"\n"#7 rent",x\n'
    commented = b'# cost,"draft\ndate,note\n#"\n1,"a\n# inside\nb"\n\n#,,"\n"#7 rent",x\n# last "'
    assert records(plain) == records(commented) == [["date", "note"], ["1", "a\n# inside\nb"], ["#7 rent", "x"]]


def test_a_broken_run_leaves_the_published_tables(spark, tmp_path):
    def failing():
        raise RuntimeError("lost")

    store = str(tmp_path)
    first = write_together(spark, store, "one", {"a": lambda: spark.range(3), "b": lambda: spark.range(0)})
    with pytest.raises(RuntimeError):
        write_together(spark, store, "two", {"a": lambda: spark.range(9), "b": failing})
    assert published(spark, store) == first
    assert spark.read.parquet(first["a"]).count() == 3 and spark.read.parquet(first["b"]).columns == ["id"]
    publish(spark, store, {})
    assert published(spark, store) == {}
