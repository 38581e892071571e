"""Delimited landings: encodings, byte-order marks, comments, dumps and header aliases."""

from __future__ import annotations

from placeflow.sources.files import read_delimited, read_tsv_dump, resolve_aliases

# Field name, type and header aliases in order (made-up headers for the test).
DEAL_FIELDS = {
    "consultant": ("string", ["顾问", "consultant"]),
    "client_name": ("string", ["客户", "client"]),
    "fee_amount": ("decimal(18,2)", ["佣金", "fee", "fee_amount"]),
}


def test_utf8_with_bom_and_comments(spark, tmp_path):
    folder = tmp_path / "utf8"
    folder.mkdir()
    # Made-up rows for the test.
    (folder / "deals.csv").write_text("\ufeff顾问,客户,佣金\n# a comment line\nGrace Lin,Acme,120000\nTony,Beta,abc\n",
                                      encoding="utf-8")
    df = resolve_aliases(read_delimited(spark, str(folder)), DEAL_FIELDS)
    rows = sorted((r["consultant"], r["client_name"], None if r["fee_amount"] is None else float(r["fee_amount"]))
                  for r in df.collect())
    assert rows == [("Grace Lin", "Acme", 120000.0), ("Tony", "Beta", None)]


def test_gbk_and_later_aliases(spark, tmp_path):
    folder = tmp_path / "gbk"
    folder.mkdir()
    (folder / "deals.csv").write_bytes("consultant,客户,fee\n王伟,华辰医疗, 5000 \n".encode("gbk"))
    df = resolve_aliases(read_delimited(spark, str(folder), encoding="GBK"), DEAL_FIELDS)
    row = df.collect()[0]
    assert (row["consultant"], row["client_name"], float(row["fee_amount"])) == ("王伟", "华辰医疗", 5000.0)


def test_tsv_dump_drops_malformed_lines(spark, tmp_path):
    folder = tmp_path / "dump"
    folder.mkdir()
    (folder / "invoices.tsv").write_text("id\tstatus\tamount\n1\tSent\t10\n2\tNULL\t20\nbroken line\n3\tReceived\t30\n",
                                         encoding="utf-8")
    rows = sorted(tuple(r) for r in read_tsv_dump(spark, str(folder)).collect())
    assert rows == [("1", "Sent", "10"), ("2", None, "20"), ("3", "Received", "30")]
