"""CSV export parsing against a character-by-character reference parser.

The reference parser below reads a whole file in one pass; the Spark parser
never holds a whole file, so agreement on built edge cases and on the test
tables checks the prefix-sum record numbering and the field splitting.
"""

import pytest
from pyspark.sql import functions as F

from starmart.plans import loading
from starmart.schema import LANDING_COLUMNS, RECORD_FIELDS
from starmart.sources import csv_export
from starmart.sources.landing import read_table
from tests.helpers import assert_same_rows

N = len(RECORD_FIELDS)


def parse_file(text):
    """Records of one CSV text as lists of fields; None for an unquoted empty field.

    Returns (records, open_at_end).
    """
    records, fields, buf = [], [], []
    quoted = in_quotes = False
    i = 0
    while i < len(text):
        ch = text[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < len(text) and text[i + 1] == '"':
                    buf.append('"')
                    i += 1
                else:
                    in_quotes = False
            else:
                buf.append(ch)
        elif ch == '"':
            in_quotes = quoted = True
        elif ch in ",\n":
            fields.append("".join(buf) if (buf or quoted) else None)
            buf, quoted = [], False
            if ch == "\n":
                records.append(fields)
                fields = []
        else:
            buf.append(ch)
        i += 1
    fields.append("".join(buf) if (buf or quoted) else None)
    records.append(fields)
    return records, in_quotes


def parse_body(numbered_lines):
    """Records after the header line; an empty last line outside quotes ends the file."""
    _, *lines = [line for _, line in sorted(numbered_lines)]
    if not lines:
        return [], False
    records, open_at_end = parse_file("\n".join(lines))
    if lines[-1] == "" and not open_at_end:
        records.pop()
    return records, open_at_end


def expected_ingest(lines):
    """(file_name, file_order, record_no, fields) for well-formed files, header skipped."""
    files = {}
    for r in lines:
        files.setdefault((r["file_name"], r["file_order"]), []).append((r["line_no"], r["line"]))
    out = []
    for (name, order), ls in files.items():
        body, open_at_end = parse_body(ls)
        if open_at_end or any(len(rec) != N for rec in body):
            continue
        out.extend((name, order, i + 1, rec) for i, rec in enumerate(body))
    return out


def record_line(values):
    """One CSV record from field texts; each value is written exactly as given."""
    return ",".join(values)


def plain(i, **over):
    vals = [f"v{i}_{k}" for k in range(N)]
    for k, v in over.items():
        vals[int(k[1:])] = v
    return vals


def built_lines():
    # Made-up export files for the test, with awkward quoting on purpose.
    header = ",".join(RECORD_FIELDS)
    a = [header]
    a.append(record_line(plain(1)))
    # Quoted field with a comma, doubled quotes, a quoted empty and an unquoted empty.
    a.append(record_line(plain(2, f1='"Smith, Jr."', f2='"say ""hi"""', f3='""', f4="")))
    # A quoted field spanning three physical lines.
    spanning = plain(3, f40='"first line\nsecond, with comma\n""third"""')
    a.extend(record_line(spanning).split("\n"))
    a.append(record_line(plain(4, f0=" spaced ", f5="back\\slash", f6="tab\there")))
    a.append(record_line(plain(2, f1='"Smith, Jr."', f2='"say ""hi"""', f3='""', f4="")))
    # File b: one record has 49 fields, so the whole file is rejected.
    b = [header, record_line(plain(5)), record_line(plain(6)[:-1])]
    # File c: ends inside an open quote, rejected.
    c = [header, record_line(plain(7)), record_line(plain(8, f49='"never closed')), "tail"]
    # File d: loads before a and holds a record that starts with a newline in quotes.
    d = [header] + record_line(plain(9, f0='"\nleading"')).split("\n") + [record_line(plain(10))]
    rows = []
    for name, order, ls in (("a.csv", 2, a), ("b.csv", 1, b), ("c.csv", 3, c), ("d.csv", 0, d)):
        rows.extend(
            {"file_name": name, "file_order": order, "line_no": n + 1, "line": line}
            for n, line in enumerate(ls)
        )
    return rows


def lines_frame(spark, rows):
    return spark.createDataFrame(
        [(r["file_name"], r["file_order"], r["line_no"], r["line"]) for r in rows],
        "file_name string, file_order int, line_no bigint, line string",
    )


def as_ingest_rows(expected):
    return [(name, no, *rec) for name, _, no, rec in expected]


@pytest.mark.parametrize("block", [1, 2, 3, 1 << 16])
def test_built_files_match_reference_parser(spark, block):
    rows = built_lines()
    df = lines_frame(spark, rows)
    got = csv_export.bind_fields(csv_export.well_formed(csv_export.parse_records(df, block)))
    expected = expected_ingest(rows)
    assert {e[0] for e in expected} == {"a.csv", "d.csv"}
    assert_same_rows(got.collect(), as_ingest_rows(expected))


def test_built_edge_values(spark):
    got = {
        (r.file_name, r.record_no): r
        for r in csv_export.ingest_csv(lines_frame(spark, built_lines())).collect()
    }
    second = got[("a.csv", 2)]
    assert second[RECORD_FIELDS[1]] == "Smith, Jr."
    assert second[RECORD_FIELDS[2]] == 'say "hi"'
    assert second[RECORD_FIELDS[3]] == ""
    assert second[RECORD_FIELDS[4]] is None
    assert got[("a.csv", 3)][RECORD_FIELDS[40]] == 'first line\nsecond, with comma\n"third"'
    assert got[("a.csv", 4)][RECORD_FIELDS[0]] == " spaced "
    assert got[("d.csv", 1)][RECORD_FIELDS[0]] == "\nleading"
    assert len(got) == 7


def test_rejected_files_are_reported(spark):
    records = csv_export.parse_records(lines_frame(spark, built_lines()))
    assert sorted(r.file_name for r in csv_export.rejected_files(records).collect()) == [
        "b.csv", "c.csv",
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("block", [3, 1 << 16])
def test_rejected_inbox_files_name_the_first_malformed_record(spark, data_root, folder, block):
    lines = read_table(spark, f"{data_root}/{folder}", "csv_inbox_lines")
    files = {}
    for r in lines.collect():
        files.setdefault(r.file_name, []).append((r.line_no, r.line))
    expected = []
    for name, numbered in files.items():
        records, open_at_end = parse_body(numbered)
        bad = [i for i, rec in enumerate(records) if len(rec) != N or (open_at_end and i == len(records) - 1)]
        if bad:
            expected.append((name, bad[0] + 1, len(records[bad[0]])))
    assert expected
    assert_same_rows(csv_export.rejected_files(csv_export.parse_records(lines, block)).collect(), expected)


def test_empty_last_line_ends_the_file(spark):
    # Made-up export files: one ends with a newline, one with a blank record before it.
    body = [",".join(RECORD_FIELDS), record_line(plain(1)), ""]
    rows = [
        {"file_name": name, "file_order": k, "line_no": n + 1, "line": line}
        for k, (name, lines) in enumerate({"ends.csv": body, "blank.csv": [*body, ""]}.items())
        for n, line in enumerate(lines)
    ]
    records = csv_export.parse_records(lines_frame(spark, rows))
    assert_same_rows(csv_export.rejected_files(records).collect(), [("blank.csv", 2, 1)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_reference_parser(spark, data_root, folder):
    lines = read_table(spark, f"{data_root}/{folder}", "csv_lines")
    expected = expected_ingest([r.asDict() for r in lines.collect()])
    got = csv_export.ingest_csv(lines)
    assert list(got.columns) == ["file_name", "record_no", *RECORD_FIELDS]
    assert_same_rows(got.collect(), as_ingest_rows(expected))


def test_row_ids_follow_load_order(spark):
    rows = built_lines()
    lines = lines_frame(spark, rows)
    numbered = csv_export.number_records(
        csv_export.ingest_csv(lines), csv_export.file_orders(lines)
    )
    ordered = sorted(expected_ingest(rows), key=lambda e: (e[1], e[2]))
    expected = [(i + 1, *e[3]) for i, e in enumerate(ordered)]
    assert list(numbered.columns) == list(LANDING_COLUMNS)
    assert_same_rows(numbered.collect(), expected)


def test_load_appends_each_file_once(spark, tmp_path):
    rows = built_lines()
    lines = lines_frame(spark, rows)
    root = str(tmp_path / "wh")
    rejected = loading.load_csv_exports(spark, lines, root)
    assert sorted(r.file_name for r in rejected.collect()) == ["b.csv", "c.csv"]
    # A rerun after the load finished adds nothing.
    loading.load_csv_exports(spark, lines, root)
    stored = spark.read.parquet(f"{root}/landing").select(*LANDING_COLUMNS)
    ordered = sorted(expected_ingest(rows), key=lambda e: (e[1], e[2]))
    assert_same_rows(stored.collect(), [(i + 1, *e[3]) for i, e in enumerate(ordered)])
    # A later export continues the numbering.
    later = lines_frame(spark, [
        {"file_name": "e.csv", "file_order": 9, "line_no": 1, "line": ",".join(RECORD_FIELDS)},
        {"file_name": "e.csv", "file_order": 9, "line_no": 2, "line": record_line(plain(11))},
    ])
    loading.load_csv_exports(spark, later, root)
    ids = spark.read.parquet(f"{root}/landing").agg(F.max("raw_id"), F.count("*")).first()
    assert ids[0] == ids[1] == len(ordered) + 1


def test_load_report_names_each_file(spark, tmp_path):
    root = str(tmp_path / "wh")
    loading.load_csv_exports(spark, lines_frame(spark, built_lines()), root)
    report = {r.file_name: r for r in spark.read.parquet(f"{root}/load_report").collect()}
    assert sorted(report) == ["a.csv", "b.csv", "c.csv", "d.csv"]
    assert [n for n, r in sorted(report.items()) if r.loaded] == ["a.csv", "d.csv"]
    assert report["a.csv"].records == 5 and report["a.csv"].bad_records == 0
    assert report["b.csv"].bad_records == 1


def test_quotes_in_mid_field_and_open_headers(spark, tmp_path):
    # Made-up export files with damaged and unusual quoting.
    header = ",".join(RECORD_FIELDS)
    files = {
        "sound.csv": [header, record_line(plain(1, f0='"abc"def', f1='ab"c"d', f2='XL "long, wide" cut', f3='"' + '""' * 100_000 + '"'))],
        "header_only.csv": [header],
        "open_header.csv": ['"' + header, record_line(plain(2))],
        "open_early.csv": [header, record_line(plain(3, f4='12" wide')), *[record_line(plain(4))] * 50],
    }
    rows = [
        {"file_name": name, "file_order": k, "line_no": n + 1, "line": line}
        for k, (name, lines) in enumerate(files.items()) for n, line in enumerate(lines)
    ]
    lines = lines_frame(spark, rows)
    (record,) = csv_export.ingest_csv(lines).where("file_name = 'sound.csv'").collect()
    assert [record[RECORD_FIELDS[k]] for k in range(3)] == ["abcdef", "abcd", "XL long, wide cut"]
    assert record[RECORD_FIELDS[3]] == '"' * 100_000
    loading.load_csv_exports(spark, lines, str(tmp_path / "wh"))
    report = {r.file_name: r.loaded for r in spark.read.parquet(str(tmp_path / "wh/load_report")).collect()}
    assert report == {"sound.csv": True, "header_only.csv": True, "open_header.csv": True, "open_early.csv": False}
