"""Reading exports from folders of CSV files on storage.

A quoted field may hold line breaks, so a task that starts in the middle of a file cannot tell from
its own lines whether it starts inside quotes. The number of quotes before it tells: one pass counts
the quotes of every block of every file, and the next one parses all blocks side by side. Pieces of
the records that cross from one block to another are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import durable
from quarry.sources.exports import split_records

CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
PIECE_SCHEMA = "file string, block bigint, place bigint, opens boolean, piece binary, fields array<string>"
PIECE_COLUMNS = ["file", "block", "place", "opens", "piece", "fields"]
_BOM = b"\xef\xbb\xbf"


class _Records:
    """Reads texts that hold whole records: the fields ``columns``, empty and missing ones as None."""

    def __init__(self, header: list[str], columns: tuple[str, ...]) -> None:
        self.header, self.positions = header, [header.index(c) for c in columns]

    def read(self, file: str, block: int, place: int, lines: list[bytes]) -> Iterator[tuple[int, list[str | None] | None]]:
        """(place, fields) of every record but blank lines; a file's header has no fields."""
        text = b"\n".join(lines).removesuffix(b"\r")
        if block == place == 0:
            text = text.removeprefix(_BOM)
        for record in filter(None, split_records(text)):
            if block == place == 0:
                if record != self.header:
                    raise ValueError(f"{file} has the header {record}, not {self.header}")
                yield place, None
            else:
                yield place, [(record[p] or None) if p < len(record) else None for p in self.positions]
            place += 1


def _parse_blocks(records: _Records) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Parses the lines of blocks into records; those that cross a block's ends stay pieces of text.

    A piece that ``opens`` begins a record; other pieces continue the record of an earlier block.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, place, quoted, opens = ("", 0), 0, False, False
        piece: list[bytes] = []  # lines of a record that is not complete yet

        def rest() -> list[tuple]:
            return [(*at, place, opens, b"\n".join(piece), None)] if piece else []

        for batch in batches:
            out: list[tuple] = []
            for block, lines in batch.groupby(["file", "block"], sort=False):
                if block != at:
                    out += rest()
                    at, place, piece, opens = block, 0, [], False
                    quoted = bool(lines["quoted"].iloc[0])
                whole: list[bytes] = []
                for line in lines["line"]:
                    opens = opens or not quoted
                    piece.append(line)
                    quoted ^= line.count(b'"') % 2 == 1
                    if not quoted:
                        if opens:
                            whole += piece
                        else:
                            out += rest()
                            place += 1
                        piece = []
                for place, fields in records.read(*at, place, whole):
                    out.append((*at, place, True, None, fields))
                place += bool(whole)
            yield pd.DataFrame(out, columns=PIECE_COLUMNS)
        yield pd.DataFrame(rest(), columns=PIECE_COLUMNS)

    return run


def _join_pieces(records: _Records) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Parses records given as lists of pieces."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [next(records.read(*row), (0, None))[1] for row in batch.itertuples(index=False, name=None)]
            yield batch.drop(columns="pieces").assign(fields=found)

    return run


def read_csv_folder(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """``row_idx`` and the named text columns of every record of the CSV files of ``folder``.

    Every file has the same header; another one fails the job. Quotes stand only around fields and,
    doubled, inside quoted ones. Quoted line breaks and white space are kept, empty and missing fields
    are null, blank lines are skipped. ``row_idx`` orders the records by file name, then by place in the
    file; it is a tuple, not a number. Large files are parsed by many tasks, cut wherever
    ``spark.sql.files.maxPartitionBytes`` says; compressed ones by one task each.
    """
    records = _Records(spark.read.options(**CSV_OPTIONS, multiLine=True).csv(folder).columns, columns)
    lines = spark.read.text(folder, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")
    )
    quotes = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of a file (128 MB unless set otherwise), so it may be broadcast.
    starts = durable(
        lines.groupBy("file", "block")
        .agg(F.sum(quotes).alias("n"))
        .select("file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) % 2 == 1).alias("quoted"))
    )
    known = F.coalesce("quoted", F.raise_error(F.lit("the files were cut at other places than before; read them again")).cast("boolean"))
    placed = lines.join(F.broadcast(starts), ["file", "block"], "left").select(
        "file", "block", known.alias("quoted"), F.col("line").cast("binary").alias("line")
    )
    parsed = durable(placed.mapInPandas(_parse_blocks(records), PIECE_SCHEMA))

    # At most two pieces for each block.
    in_order = Window.partitionBy("file").orderBy("block", "place")
    crossing = (
        parsed.where(F.col("piece").isNotNull())
        .withColumn("record", F.count_if("opens").over(in_order))
        .groupBy("file", "record")
        .agg(F.sort_array(F.collect_list(F.struct("block", "place", "piece"))).alias("p"))
        .select("file", F.col("p")[0]["block"].alias("block"), F.col("p")[0]["place"].alias("place"), F.col("p.piece").alias("pieces"))
        .mapInPandas(_join_pieces(records), "file string, block bigint, place bigint, fields array<string>")
    )
    whole = parsed.where(F.col("piece").isNull()).select("file", "block", "place", "fields")
    return whole.union(crossing).where(F.col("fields").isNotNull()).select(
        F.struct("file", "block", "place").alias("row_idx"), *[F.col("fields")[n].alias(c) for n, c in enumerate(columns)]
    )
