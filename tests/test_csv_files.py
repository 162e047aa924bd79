"""Merged CSV files against a plain character-by-character reader."""

import os

from chairtime.plans import ingest
from chairtime.sources.csv_files import merge_csv, split_records
from chairtime.sources.tables import EXPORT_CSV, read_table


def plain(text):
    """(line, fields) of all records, one character at a time."""
    out, fields, value, quoted, line, start, at = [], [], "", False, 1, 1, 0
    while at < len(text):
        c, two = text[at], text[at:at + 2]
        if quoted and two == '""':
            value, at = value + '"', at + 1
        elif c == '"' and (quoted or not value):
            quoted = not quoted
        elif not quoted and c == ",":
            fields, value = [*fields, value], ""
        elif not quoted and (c == "\n" or two == "\r\n"):
            at += two == "\r\n"
            out, fields, value = [*out, (start, [*fields, value])], [], ""
            start = line + 1
        else:
            value += c
        line += text[at] == "\n"
        at += 1
    return out + ([(start, [*fields, value])] if fields or value else [])


def test_records_and_lines():
    # Made-up files with the marks that matter to a reader.
    for end in ("\n", "\r\n"):
        text = end.join(['a,b', '"x ""y""",1', f'"two{end}{end}lines",\\n', ',""', 'last, z '])
        assert list(split_records(text)) == plain(text)
        assert list(split_records(text + end)) == plain(text)
    assert list(split_records("a,b\nx\ry,z")) == [(1, ["a", "b"]), (2, ["x\ry", "z"])]


def test_merge_of_all_files(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = {(r.file_name, r.line_number): r for r in ingest.csv_merge(spark, root).collect()}
    expected = 0
    for file in read_table(spark, root, "export_csv_files").collect():
        (_, header), *records = plain(file.content)
        for line, fields in records:
            expected += 1
            row, named = got[file.file_name, line], dict(zip(header, fields))
            for name in EXPORT_CSV.fieldNames():
                value = named.get(name) or None
                if name == "total_amount":
                    try:
                        value = float(value) if value and value.lower().strip("+-") not in ("nan", "inf", "infinity") else None
                    except ValueError:
                        value = None
                assert row[name] == value
    assert len(got) == expected > 0


def test_column_order_and_odd_files(spark):
    files = [("a", "notes,appointment_id\nn,1\n"), ("b", "appointment_id,notes\n1,n"), ("c", None), ("d", ""), ("e", "notes\n")]
    rows = merge_csv(spark.createDataFrame(files, "file_name string, content string"), EXPORT_CSV).collect()
    assert sorted((r.file_name, r.line_number, r.appointment_id, r.notes) for r in rows) == [("a", 2, "1", "n"), ("b", 2, "1", "n")]
