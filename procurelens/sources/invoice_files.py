"""Invoice XML files of any size, each read by many tasks.

A file is cut behind every ``</row>``. Nearly every piece is then one plain
transaction, which a task can parse by itself wherever it lies. What remains of
a file is small: its head, its end and any unusual piece. That goes through one
XML parser in file order, with a short stand-in element for each run of plain
transactions. A file is thus judged as if it had been parsed in one go: it
must be well-formed to its end, and only direct children of its root count.

A piece has to fit in a task's memory, so a file must hold a ``</row>`` at least every
few hundred megabytes. Files in UTF-16 are one piece.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.operators.sizing import broadcast_if_small
from procurelens.session import run_dir
from procurelens.sinks.tables import replace_table
from procurelens.sources.invoices import INVOICE_COLUMNS, INVOICE_ELEMENTS, ROW_TYPE, row_texts

ROW_END = b"</row>"
_ROW_START = re.compile(rb"\s*<row[\s>]")
# Without these a row means the same in element content, and changes nothing inside a comment, CDATA section or instruction.
_UNUSUAL = re.compile(rb"[\"'%\x80-\xff]|<!|<\?|\?>|--|\]\]")
_STAND_IN = "plain-transactions"
_ERRORS = (ElementTree.ParseError, ValueError, LookupError)

_TEXTS = "struct<" + ", ".join(f"{e}: string" for e, _ in INVOICE_ELEMENTS) + ">"
_PIECES = f"file_name string, block bigint, nth bigint, bytes bigint, texts {_TEXTS}, piece binary"
_PIECE_TYPE = pa.schema([("file_name", pa.string()), ("block", pa.int64()), ("nth", pa.int64()), ("bytes", pa.int64()),
                         ("texts", ROW_TYPE), ("piece", pa.binary())])
_JUDGED = f"file_name string, block bigint, nth bigint, texts {_TEXTS}, well_formed boolean"
_JUDGED_TYPE = pa.schema([("file_name", pa.string()), ("block", pa.int64()), ("nth", pa.int64()), ("texts", ROW_TYPE),
                          ("well_formed", pa.bool_())])
_RUN = ["file_name", "block", "nth"]


def _plain_row(piece: bytes) -> dict | None:
    """Element texts of a piece that is one plain transaction, else None."""
    if not _ROW_START.match(piece) or _UNUSUAL.search(piece):
        return None
    try:
        return row_texts(ElementTree.fromstring(piece + ROW_END))
    except _ERRORS:
        return None


def _parse_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse plain transactions; ``nth`` counts the other pieces of the block so far, so it names a run between two of them."""
    place, nth = None, 0
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            if place != (r["file_name"], r["block"]):
                place, nth = (r["file_name"], r["block"]), 0
            texts = _plain_row(r["piece"])
            nth += texts is None
            out.append({"file_name": r["file_name"], "block": r["block"], "nth": nth, "bytes": len(r["piece"]) + len(ROW_END),
                        "texts": texts, "piece": r["piece"] if texts is None else None})
        yield pa.RecordBatch.from_pylist(out, _PIECE_TYPE)


class _FileParser:
    """One file's parser. Elements are let go once they have been read, so memory stays small."""

    def __init__(self):
        self.parser = ElementTree.XMLPullParser(("start", "end"))
        self.open: list[ElementTree.Element] = []
        self.broken = False

    def rows(self, data: bytes, last: bool = False) -> list[ElementTree.Element]:
        """Transactions completed so far and not given yet; the parser may hold some back until the ``last`` data."""
        found = []
        if self.broken:
            return found
        try:
            self.parser.feed(data)
            if last:
                self.parser.close()
            for event, element in self.parser.read_events():
                if event == "start":
                    self.open.append(element)
                    continue
                self.open.pop()
                if len(self.open) == 1 and element.tag == "row":
                    found.append(element)
                if self.open and not (len(self.open) > 1 and self.open[1].tag == "row"):
                    self.open[-1].remove(element)
        except _ERRORS:
            self.broken = True
        return found


def _judge_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse what is left of each file, in order.

    Gives a row for each transaction found, one for each run of plain transactions
    that are children of the root, and one for the file itself.
    """
    parser, waiting = _FileParser(), b""
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            name = r["file_name"]
            if r["ends_with_row"] is not None:
                data = waiting if r["ends_with_row"] else b""
            elif r["piece"] is None:
                data = waiting + f"<row><{_STAND_IN}.{r['block']}.{r['nth']}/></row>".encode()
            else:
                data = waiting + r["piece"]
            for row in parser.rows(data, last=r["ends_with_row"] is not None):
                if len(row) and str(row[0].tag).startswith(_STAND_IN):
                    _, block, nth = row[0].tag.split(".")
                    out.append({"file_name": name, "block": int(block), "nth": int(nth)})
                else:
                    out.append({"file_name": name, "texts": row_texts(row)})
            waiting = ROW_END if r["piece"] is not None else b""
            if r["ends_with_row"] is not None:
                out.append({"file_name": name, "well_formed": not parser.broken})
                parser = _FileParser()
        yield pa.RecordBatch.from_pylist(out, _JUDGED_TYPE)


def read_invoice_files(spark: SparkSession, path: str, glob: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Element texts of every transaction in the XML files under ``path``, and the files that are not well-formed.

    Both carry ``file_name``. A file that is not well-formed gives no rows,
    wherever its error lies. Spark passes over files of no bytes, so they are in neither.
    """
    only = {} if glob is None else {"pathGlobFilter": glob}
    folder = run_dir(spark, "invoice-files")
    name = F.col("_metadata.file_path").alias("file_name")
    files = spark.read.format("binaryFile").options(**only).load(path).select(name, F.col("_metadata.file_size").alias("size"))
    cut = spark.read.options(lineSep=ROW_END.decode(), **only).text(path).select(
        name, F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("piece"))
    pieces = replace_table(cut.mapInArrow(_parse_pieces, _PIECES), f"{folder}/pieces")

    # The reader drops the last ``</row>`` of a file that ends with one; the file's size tells.
    ends = pieces.groupBy("file_name").agg(F.sum("bytes").alias("bytes")).join(broadcast_if_small(files), "file_name").select(
        "file_name", F.lit(2**63 - 1).alias("block"), F.lit(0).cast("bigint").alias("nth"), F.lit(2).alias("step"),
        F.lit(None).cast("binary").alias("piece"), (F.col("bytes") <= F.col("size")).alias("ends_with_row"))
    unknown = F.lit(None).cast("boolean").alias("ends_with_row")
    unusual = pieces.where("piece is not null").select(*_RUN, F.lit(0).alias("step"), "piece", unknown)
    runs = pieces.where("piece is null").select(*_RUN).distinct().select(
        *_RUN, F.lit(1).alias("step"), F.lit(None).cast("binary").alias("piece"), unknown)
    rest = unusual.unionByName(runs).unionByName(ends).repartition("file_name").sortWithinPartitions(*_RUN, "step")
    judged = replace_table(rest.mapInArrow(_judge_files, _JUDGED), f"{folder}/judged")

    good = judged.where("well_formed").select("file_name")
    accepted = judged.join(broadcast_if_small(good), "file_name", "left_semi")
    plain = pieces.where("texts is not null").join(
        broadcast_if_small(accepted.where("block is not null").select(*_RUN)), _RUN, "left_semi")
    rows = plain.select("file_name", "texts").unionByName(accepted.where("texts is not null").select("file_name", "texts"))
    return (rows.select("file_name", *[F.col("texts")[e].alias(c) for e, c in INVOICE_ELEMENTS]).select("file_name", *INVOICE_COLUMNS),
            files.join(good, "file_name", "left_anti").select("file_name"))
