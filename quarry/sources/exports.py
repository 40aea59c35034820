"""Raw CSV export files stored as bytes, one file per row of ``review_exports``.

Spark's CSV reader needs files on storage and cannot number records, so each file body is
split into records inside the task that reads it: Python's ``csv`` module runs over the decoded
text in an Arrow-batched ``mapInPandas``. Everything after the split (header detection, field
selection, cleaning, rejects, statistics) is Spark expressions and aggregations.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.reviews import clean_field, is_helpful, lenient_votes, votes_infinite

RECORD_SCHEMA = (
    "export_id bigint, record_no bigint, data_no bigint, n_fields int, fields array<string>"
)
# Zero-based positions of the four fields the review jobs use, and the minimum record width.
FIELD_POSITIONS = {"app_id": 1, "app_name": 2, "review_id": 3, "votes_helpful": 9}
MIN_FIELDS = 10
_BARE_CR = re.compile("\r(?!\n)")
# Private-use characters: one that a file lacks can stand for its bare carriage returns.
_STANDINS = [*range(0xE000, 0xF900), *range(0xF0000, 0xFFFFE)]
# Allow fields as long as a table cell can be: a record must never be split.
csv.field_size_limit((1 << 31) - 1)


def split_records(body: bytes) -> Iterator[list[str]]:
    """Records of one CSV file: LF or CRLF ends a record outside quotes, ``""`` is a quote.

    Invalid UTF-8 becomes U+FFFD. A blank line yields an empty list.
    """
    text = body.decode("utf-8", errors="replace")
    # Python's reader would end a record at a bare CR; only LF and CRLF do here, so a CR not
    # followed by LF is carried through the reader as a private-use character and restored.
    standin = next(c for c in map(chr, _STANDINS) if c not in text) if _BARE_CR.search(text) else ""
    if standin:
        text = _BARE_CR.sub(standin, text)
    # newline="\n" ends physical lines only at LF; the reader drops a CR before it.
    for record in csv.reader(io.StringIO(text, newline="\n")):
        yield [f.replace(standin, "\r") for f in record] if standin else record


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, nos, data_nos, widths, fields = [], [], [], [], []
        for export_id, body in zip(batch["export_id"], batch["body"]):
            data_no = 0
            for record_no, record in enumerate(split_records(bytes(body or b"")), start=1):
                ids.append(export_id)
                nos.append(record_no)
                if record:
                    data_no += 1
                    data_nos.append(data_no)
                else:
                    data_nos.append(None)
                widths.append(len(record))
                fields.append(record)
        if not ids:
            continue
        yield pd.DataFrame(
            {
                "export_id": pd.Series(ids, dtype="int64"),
                "record_no": pd.Series(nos, dtype="int64"),
                "data_no": pd.Series(data_nos, dtype="Int64"),
                "n_fields": pd.Series(widths, dtype="int32"),
                "fields": fields,
            }
        )


def spread_files(exports: DataFrame) -> DataFrame:
    """Let all cores parse, however the files are stored.

    Many export files can sit in one Parquet row group, which Spark reads as one task; then the
    files are hash-spread by id first. Large tables already arrive in enough partitions and are
    left as they are (no shuffle of file bodies).
    """
    files = exports.select("export_id", "body")
    target = exports.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < target:
        return files.repartition(target, "export_id")
    return files


def export_records(exports: DataFrame) -> DataFrame:
    """Every record of every export file.

    ``record_no`` counts all records from 1, blank lines included; ``data_no`` counts only
    non-blank records and is null for a blank line.
    """
    return spread_files(exports).mapInPandas(_records, RECORD_SCHEMA)


def _field(pos: int):
    return F.get(F.col("fields"), pos)


def _header_test():
    return F.coalesce(F.lower(_field(FIELD_POSITIONS["app_id"])).contains("app_id"), F.lit(False))


def scan_named_fields(records: DataFrame) -> DataFrame:
    """Data records with the four named fields as text; blank lines and a header skipped."""
    data = records.where(F.col("data_no").isNotNull())
    header = (F.col("data_no") == 1) & _header_test()
    return data.where(~header).select(
        "export_id",
        F.col("data_no").alias("record_no"),
        "n_fields",
        *[F.nullif(_field(pos), F.lit("")).alias(name) for name, pos in FIELD_POSITIONS.items()],
    )


def positional_records(records: DataFrame) -> DataFrame:
    """Every record, cleaned, with ``is_header`` and its reject reason (null when emitted)."""
    header = (F.col("record_no") == 1) & _header_test()
    cleaned = records.select(
        "export_id",
        "record_no",
        "n_fields",
        header.alias("is_header"),
        *[clean_field(_field(pos)).alias(name) for name, pos in FIELD_POSITIONS.items()],
    )
    reason = (
        F.when(F.col("is_header"), F.lit(None).cast("string"))
        .when(F.col("n_fields") < MIN_FIELDS, F.lit("too_few_fields"))
        .when(F.col("app_id") == "", F.lit("empty_app_id"))
        .when(F.col("review_id") == "", F.lit("empty_review_id"))
        .when(votes_infinite("votes_helpful"), F.lit("infinite_votes"))
    )
    return cleaned.withColumn("reason", reason).withColumn(
        "is_helpful", is_helpful(lenient_votes("votes_helpful")).cast("int")
    )


def emitted(positional: DataFrame) -> DataFrame:
    """Records the positional ingest emits, as flagged reviews."""
    return positional.where(F.col("reason").isNull() & ~F.col("is_header")).select(
        "export_id", "record_no", "app_id", "app_name", "review_id", "is_helpful"
    )


def rejected(positional: DataFrame) -> DataFrame:
    """Quarantined records: where they came from and why they were rejected."""
    return positional.where(F.col("reason").isNotNull()).select(
        "export_id", "record_no", "n_fields", "reason"
    )


def ingest_counts(exports: DataFrame, positional: DataFrame) -> DataFrame:
    """Per export file: records processed, emitted and rejected.

    A skipped header counts only as processed; a file with no records gets zeros.
    """
    outcomes = positional.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("reason").isNull() & ~F.col("is_header")).alias("emitted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    return exports.select("export_id").join(outcomes, "export_id", "left").select(
        "export_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("processed", "emitted", "rejected")],
    )
