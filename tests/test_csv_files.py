"""CSV files cut into blocks at any place."""

from __future__ import annotations

import csv
import os
from contextlib import contextmanager

import numpy as np
import pytest

from quarry.sources.csv_files import read_csv_folder

HEADER = ["id", "a text\nwith a break", "note"]


@contextmanager
def _blocks_of(spark, size):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _write(folder, name, records, header=HEADER, end="\n"):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
        csv.writer(out, lineterminator=end).writerows([header, *records])


def _read(spark, folder):
    return [tuple(r)[1:] for r in sorted(read_csv_folder(spark, folder, "note", "id").collect(), key=lambda r: r.row_idx)]


@pytest.mark.parametrize("size", [7, 61, 1000, 1 << 27])
def test_records_do_not_depend_on_the_cuts(spark, scratch_dir, size):
    # Made-up records: quotes, commas and line breaks everywhere, and one field longer than many blocks.
    rng = np.random.default_rng(3)
    pool = ['"', ",", "\n", "\r\n", "é", "x", " ", "\n\n", '""']
    records = [[str(n), "".join(rng.choice(pool, 5)), "".join(rng.choice(pool, rng.integers(0, 7)))] for n in range(25)]
    records[8][2] = 'line, "quoted"\n' * 12
    _write(scratch_dir, "a.csv", records[:15])
    _write(scratch_dir, "b.csv", records[15:], end="\r\n")
    _write(scratch_dir, "c.csv", [])
    with _blocks_of(spark, size):
        assert _read(spark, scratch_dir) == [(r[2] or None, r[0]) for r in records]


def test_short_records_blank_lines_and_bad_bytes(spark, scratch_dir):
    # Made-up corrupt text: a byte that is no UTF-8 stands right before a closing quote.
    with open(os.path.join(scratch_dir, "a.csv"), "wb") as out:
        out.write(b'\xef\xbb\xbf"id",note\n1\n\n2,"a\xc3"\n3,b,more\n4,"never closed\n5,c')
    for size in (5, 1 << 27):
        with _blocks_of(spark, size):
            assert _read(spark, scratch_dir) == [(None, "1"), ("a�", "2"), ("b", "3"), ("never closed\n5,c", "4")]


def test_another_header_is_an_error(spark, scratch_dir):
    _write(scratch_dir, "a.csv", [["1", "2", "3"]])
    _write(scratch_dir, "b.csv", [["1", "2", "3"]], header=["id", "note", "other"])
    with pytest.raises(Exception, match="has the header"):
        _read(spark, scratch_dir)
