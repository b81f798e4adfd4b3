"""Landed CSV parsing and line numbering on made-up files."""

import os

import pytest

from ledgerflow.sources import landed_csv as C

HEADER = C.header_line()
GOOD = "1,PAYMENT,10.50,C1,100.00,89.50,M1,0.00,0.00,0,0"

# Lines of one made-up landed file: (text, expected reason or None for a row, or "skip").
LINES = [
    ("\ufeff" + HEADER + "\r", "skip"),
    (GOOD + "\r", None),
    ('2,"CASH_OUT",1.2345E+05,"C,2",5,0,C3,NULL,,0,0', None),
    (",TRANSFER,NaN,C4,1,2,C5,0,0,0,0", None),
    ('3,DEBIT,1,"say ""hi""",1,2,C5,0,0,0,0', None),
    ("", "skip"),
    (HEADER, "skip"),
    ("4,PAYMENT,12,5O,C1,1,0,M1,0,0,0,0", "field_count"),
    ("5,PAYMENT,n/a,C1,1,0,M1,0,0,0,0", "bad_value"),
    ("step,CASH_IN,1,C1,1,2,C2,0,0,0,0", "bad_value"),
    ("6,PAYMENT,1,C1,1,0,M1,0,0,0", "field_count"),
    ("7,PAYMENT,1,C1,1,0,M1,0,0,0,0,extra", "field_count"),
    ("8,PAYMENT,1, C1,1,0,M1,0,0,1.5,0", "bad_value"),
    ("99999999999,PAYMENT,1,C1,1,0,M1,0,0,0,0", "bad_value"),
]


@pytest.fixture()
def landed(scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(os.path.join(folder, "day=1"), exist_ok=True)
    with open(os.path.join(folder, "day=1", "a.csv"), "w", encoding="utf-8", newline="") as out:
        out.write("\n".join(text for text, _ in LINES))
    return folder


def test_rows_and_quarantine_split_every_line(spark, landed):
    parsed = C.read_transactions_csv(spark, landed)
    rows = parsed.rows.collect()
    quarantine = {r.line_no: r.reason for r in parsed.quarantine.collect()}
    want_rows = [i + 1 for i, (_, reason) in enumerate(LINES) if reason is None]
    want_bad = {i + 1: reason for i, (_, reason) in enumerate(LINES) if reason not in (None, "skip")}
    assert len(rows) == len(want_rows)
    assert quarantine == want_bad


def test_cells_are_typed_unquoted_and_nulled(spark, landed):
    rows = {r.step: r for r in C.read_transactions_csv(spark, landed).rows.collect()}
    assert rows[1].amount == 10.5 and rows[1].type == "PAYMENT"
    assert rows[2].type == "CASH_OUT" and rows[2].nameOrig == "C,2" and rows[2].amount == 123450.0
    assert rows[2].oldbalanceDest is None and rows[2].newbalanceDest is None
    assert rows[3].nameOrig == 'say "hi"'
    nan_row = rows[None]
    assert nan_row.amount != nan_row.amount


def test_quarantined_lines_keep_their_text_and_file(spark, landed):
    q = C.read_transactions_csv(spark, landed).quarantine.collect()
    assert {r.file_name for r in q} == {"day=1/a.csv"}
    assert all(not r.line.endswith("\r") for r in q)


def test_line_numbers_survive_files_split_across_tasks(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "big")
    os.makedirs(folder)
    expected = {}
    for f in range(3):
        # Made-up lines of varying length, so files split at different line boundaries.
        lines = [f"{f}-{i}-" + "x" * (i % 50) for i in range(1, 4001)]
        name = f"f{f}.csv"
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write("\n".join(lines))
        expected.update({(name, i + 1): text for i, text in enumerate(lines)})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        lines = C.read_lines(spark, folder)
        assert lines.rdd.getNumPartitions() > 3
        got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected


def test_rows_are_parsed_without_shuffle_or_join(spark, landed):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        C.read_transactions_csv(spark, landed).rows.explain("formatted")
    plan = out.getvalue()
    assert "Exchange" not in plan and "Join" not in plan


def test_columns_follow_each_files_header_when_asked(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "orders")
    os.makedirs(folder)
    names = HEADER.split(",")
    swapped = [names[2], names[0]] + names[1:2] + names[3:]
    # Made-up files: one in the declared order, one with amount first and step second.
    with open(os.path.join(folder, "declared.csv"), "w", encoding="utf-8") as out:
        out.write("\n".join([HEADER, GOOD]))
    values = GOOD.split(",")
    with open(os.path.join(folder, "swapped.csv"), "w", encoding="utf-8") as out:
        out.write("\n".join([",".join(swapped), ",".join([values[2], values[0]] + values[1:2] + values[3:])]))
    per_file = C.read_transactions_csv(spark, folder, header_order="per_file")
    rows = per_file.rows.collect()
    assert len(rows) == 2 and all((r.step, r.type, r.amount) == (1, "PAYMENT", 10.5) for r in rows)
    assert per_file.quarantine.count() == 0
    declared = C.read_transactions_csv(spark, folder)
    assert declared.rows.count() == 1 and declared.quarantine.count() == 2


def test_files_may_lack_columns_or_have_others(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "partners")
    os.makedirs(folder)
    # A made-up feed: a blank line first, names in upper case, an unknown column, most columns missing.
    lines = ["", "\ufeffCHANNEL,AMOUNT,TYPE,AMOUNT\r", "web,10.5,PAYMENT,x\r", "CHANNEL,AMOUNT,TYPE,AMOUNT", "web,10.5,PAYMENT", "web,ten,PAYMENT,1"]
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8", newline="") as out:
        out.write("\n".join(lines))
    parsed = C.read_transactions_csv(spark, folder, header_order="per_file")
    (found,) = parsed.rows.collect()
    assert {name: value for name, value in found.asDict().items() if value is not None} == {"type": "PAYMENT", "amount": 10.5}
    assert sorted((r.line_no, r.reason) for r in parsed.quarantine.collect()) == [(5, "field_count"), (6, "bad_value")]
