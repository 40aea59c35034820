"""Export files: record splitting, header rule, positional rejects and per-file counts."""

from __future__ import annotations

import pandas as pd

from quarry.plans import exports as plans
from quarry.sources.exports import split_records
from tests.helpers import table_dir


def _row(app_id, name, review_id, votes, width=22):
    fields = ["x", app_id, name, review_id, "en", "body", "1", "1", "True", votes]
    fields += ["0"] * (width - len(fields))
    return fields[:width]


def _csv(records):
    out = []
    for rec in records:
        cells = []
        for f in rec:
            if any(ch in f for ch in ',"\n\r'):
                f = '"' + f.replace('"', '""') + '"'
            cells.append(f)
        out.append(",".join(cells))
    return out


def _exports():
    # Made-up export files exercising quoting, widths, blank lines and bad bytes.
    header = ",".join(["idx", " App_ID ", "app_name", "review_id"] + [f"f{i}" for i in range(4, 22)])
    lines = _csv(
        [
            _row("10", "Line\nbreak", "r1", "5"),
            _row("10", 'Say "hi"', "r2", "1"),
            _row("0730", "Comma, name", "r3", "3.0"),
            _row("20", "Tab\tname", "r4", ""),
            _row("20", "Short", "r5", "4", width=9),
            _row("20", "Long", "r6", "7", width=23),
            _row("", "NoId", "r7", "9"),
            _row("30", "Inf", "r8", "inf"),
        ]
    )
    body1 = (header + "\r\n" + "\r\n".join(lines[:4]) + "\r\n\r\n" + "\n".join(lines[4:]) + "\n").encode()
    body1 = body1.replace(b"Tab\tname", b"Tab\tn\xffme")
    body2 = ("\n".join(_csv([_row("40", "NoHeader", "r9", "3")])) + "\n").encode()
    return pd.DataFrame(
        {
            "export_id": [1, 2, 3],
            "file_name": ["a.csv", "b.csv", "empty.csv"],
            "exported_at": pd.to_datetime(["2024-01-01"] * 3),
            "body": [body1, body2, b""],
        }
    )


def test_csv_scan_fields(spark):
    folder = table_dir(review_exports=_exports())
    got = {(r.export_id, r.record_no): r for r in plans.csv_scan(spark, folder).collect()}
    assert sorted(got) == [(1, n) for n in range(2, 10)] + [(2, 1)]
    assert got[(1, 2)].app_name == "Line\nbreak"
    assert got[(1, 3)].app_name == 'Say "hi"'
    assert got[(1, 4)].app_id == "0730" and got[(1, 4)].app_name == "Comma, name"
    assert got[(1, 5)].app_name == "Tab\tn�me" and got[(1, 5)].votes_helpful is None
    assert got[(1, 6)].n_fields == 9 and got[(1, 6)].votes_helpful is None
    assert got[(1, 7)].n_fields == 23 and got[(1, 7)].votes_helpful == "7"
    assert got[(1, 8)].app_id is None


def test_positional_rejects_and_counts(spark):
    folder = table_dir(review_exports=_exports())
    emitted = {(r.export_id, r.record_no): r for r in plans.csv_scan_positional(spark, folder).collect()}
    # Record numbers count the header and the blank line (record 6).
    assert sorted(emitted) == [(1, 2), (1, 3), (1, 4), (1, 5), (1, 8), (2, 1)]
    assert emitted[(1, 5)].app_name == "Tab n�me"
    assert emitted[(1, 4)].is_helpful == 1 and emitted[(1, 3)].is_helpful == 0
    counts = {r.export_id: (r.processed, r.emitted, r.rejected) for r in plans.ingest_counts(spark, folder).collect()}
    assert counts == {1: (10, 5, 4), 2: (1, 1, 0), 3: (0, 0, 0)}


def test_export_statistics(spark):
    folder = table_dir(review_exports=_exports())
    got = {r.app_id: (r.total_reviews, r.helpful_reviews_count) for r in plans.helpful_reviews_exports(spark, folder).collect()}
    assert got == {"10": (2, 1), "0730": (1, 1), "20": (2, 1), "40": (1, 1)}


def test_record_splitting_rules():
    from quarry.sources.exports import split_records

    body = b'h,app_id\r\n"a\r\nb",1\n\r\nx,2\ry,3\n"q""uote",4'
    assert list(split_records(body)) == [["h", "app_id"], ["a\r\nb", "1"], [], ["x", "2\ry", "3"], ['q"uote', "4"]]


def test_no_record_is_lost_to_carriage_returns_or_private_use_characters():
    body = "a,b\rc,\ue000d\r\n1,2\n".encode()
    assert list(split_records(body)) == [["a", "b\rc", "\ue000d"], ["1", "2"]]
