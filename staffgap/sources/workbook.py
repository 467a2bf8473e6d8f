"""Decode spreadsheet workbooks (.xlsx) into the cell table, on executors.

Files are listed with Spark's ``binaryFile`` source and decoded by
``mapInArrow``: each task opens its files' zip archives with the standard
library and streams cells out in Arrow batches, so any number of workbooks
is decoded in parallel and no file passes through the driver. A workbook
cannot be split, so parallelism is across files.

Cells come out as ``path, sheet, sheet_index, row, col, kind, value`` with
0-based positions; ``kind`` is text, number, date or bool; whole numbers are
written without ``.0`` and dates as ISO text. An empty sheet yields one row
with a NULL value so that sheet selection still sees it.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Tasks carry this module's code, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SCHEMA = "path string, sheet string, sheet_index int, row long, col int, kind string, value string"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_REF = re.compile(r"([A-Z]+)([0-9]+)")
_ARROW_SCHEMA = pa.schema([
    ("path", pa.string()), ("sheet", pa.string()), ("sheet_index", pa.int32()), ("row", pa.int64()),
    ("col", pa.int32()), ("kind", pa.string()), ("value", pa.string()),
])


class WorkbookError(ValueError):
    """A file is not a readable .xlsx workbook."""


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _is_date_format(code: str) -> bool:
    plain = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return bool(re.search(r"[dmyhs]", plain))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    formats = root.find(f"{_MAIN}numFmts")
    if formats is not None:
        for f in formats:
            custom[int(f.get("numFmtId"))] = f.get("formatCode", "")
    dated = set()
    xfs = root.find(f"{_MAIN}cellXfs")
    for i, xf in enumerate([] if xfs is None else list(xfs)):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in _DATE_FORMAT_IDS or (fmt in custom and _is_date_format(custom[fmt])):
            dated.add(i)
    return dated


def _render_number(text: str) -> str:
    number = float(text)
    return str(int(number)) if number.is_integer() and abs(number) < 1e15 else repr(number)


def _render_date(serial: float, date1904: bool) -> str:
    epoch = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    moment = epoch + dt.timedelta(days=serial)
    moment = moment.replace(microsecond=0) if moment.microsecond < 500 else moment
    return moment.date().isoformat() if moment.time() == dt.time(0) else moment.isoformat(sep=" ")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def workbook_cells(path: str, data: bytes) -> Iterator[tuple]:
    """Cells of every sheet of one workbook, in sheet order."""
    try:
        z = zipfile.ZipFile(io.BytesIO(data))
        book = ET.fromstring(z.read("xl/workbook.xml"))
    except (zipfile.BadZipFile, KeyError) as exc:
        raise WorkbookError(f"{path} is not an .xlsx workbook") from exc
    props = book.find(f"{_MAIN}workbookPr")
    date1904 = props is not None and props.get("date1904", "0") in ("1", "true")
    rels = {r.get("Id"): r.get("Target") for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(f"{_PKG}Relationship")}
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]
    dated = _date_styles(z)
    for index, sheet in enumerate(book.find(f"{_MAIN}sheets")):
        name = sheet.get("name")
        target = rels[sheet.get(f"{_REL}id")]
        member = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        emitted = False
        row_number = col = -1
        # Rows and cells may leave out where they stand; they then follow the one before.
        for event, node in ET.iterparse(z.open(member), ("start", "end")):
            if node.tag == f"{_MAIN}row":
                if event == "start":
                    row_number, col = int(node.get("r", row_number + 2)) - 1, -1
                else:
                    node.clear()
                continue
            if node.tag != f"{_MAIN}c" or event == "start":
                continue
            ref = _REF.match(node.get("r", ""))
            col = _column_index(ref.group(1)) if ref else col + 1
            kind, value = _cell_value(node, shared, dated, date1904)
            if value is not None:
                emitted = True
                yield path, name, index, row_number, col, kind, value
        if not emitted:
            yield path, name, index, 0, 0, "text", None


def _cell_value(node, shared, dated, date1904) -> tuple[str, str | None]:
    kind = node.get("t", "n")
    v = node.find(f"{_MAIN}v")
    if kind == "inlineStr":
        inline = node.find(f"{_MAIN}is")
        return "text", None if inline is None else _text(inline)
    if v is None or v.text is None:
        return "text", None
    if kind == "s":
        return "text", shared[int(v.text)]
    if kind in ("str", "e"):
        return "text", v.text
    if kind == "b":
        return "bool", "true" if v.text.strip() in ("1", "true") else "false"
    if kind == "d":
        return "date", v.text[:10] if v.text.endswith("T00:00:00") else v.text.replace("T", " ")
    if int(node.get("s", "0")) in dated:
        return "date", _render_date(float(v.text), date1904)
    return "number", _render_number(v.text)


def _decode_batches(batches: Iterator[pa.RecordBatch], batch_rows: int = 8192) -> Iterator[pa.RecordBatch]:
    buffer: list[tuple] = []
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            for cell in workbook_cells(path, content):
                buffer.append(cell)
                if len(buffer) >= batch_rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(_ARROW_SCHEMA.names, c)) for c in buffer], _ARROW_SCHEMA)
                    buffer = []
    if buffer:
        yield pa.RecordBatch.from_pylist([dict(zip(_ARROW_SCHEMA.names, c)) for c in buffer], _ARROW_SCHEMA)


def decode_workbooks(spark: SparkSession, folder: str, file_glob: str = "*.xlsx", recursive: bool = False) -> DataFrame:
    """The cell table of every workbook matching ``file_glob`` in ``folder``."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", file_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(folder).select("path", "content")
    return files.mapInArrow(_decode_batches, CELL_SCHEMA)


def decode_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The cell table of the given workbook files."""
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    return files.mapInArrow(_decode_batches, CELL_SCHEMA)


def export_listing(spark: SparkSession, folder: str) -> DataFrame:
    """``path, modified_at, length`` of every file under ``folder``, without
    reading file contents (the listing feeds :func:`latest_export_files`)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", files["modificationTime"].alias("modified_at"), "length")
