"""Landed files read as row tables: spreadsheets, zip archives, survey payloads.

Spark has no reader for spreadsheets or zip archives. The two data sources here plan one
partition per sheet and per archive member, and read it as a stream: neither a file nor a
sheet nor a member is ever held as a whole, so each may exceed a task's memory.

* spreadsheets (``.xlsx``) -> ``(book, sheet, row_no, cells)``
* zip archives of CSV extracts -> ``(archive, member, line_no, line, landed_at)``
* payloads, one JSON file each -> ``(path, dataset, year, fetched_at, body)``

The folder must be one that ``pyarrow.fs`` can open on the driver and the executors: a shared
mount, HDFS, S3 or Google Cloud Storage.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from fnmatch import fnmatch

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from panelkit.sources.tables import CENSUS_PAYLOADS, SURVEY_LINES, WORKBOOK_ROWS

BATCH_ROWS = 10_000
BATCH_CHARS = 4_000_000
LISTING_THREADS = 16

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"^([A-Z]+)(\d+)$")
# Built-in number formats that show a calendar date.
DATE_FORMATS = {14, 15, 16, 17, 22}
# Parts of a number format that are literal text, colours, locales or fill characters.
_FORMAT_TEXT = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]|[_*].')


def column_index(letters: str) -> int:
    """Zero-based index of a spreadsheet column name ('A' -> 0, 'AA' -> 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def shows_date(code: str) -> bool:
    """Whether a number format shows a calendar date, not just a number or a time."""
    letters = set(_FORMAT_TEXT.sub("", code.lower().replace("general", "")))
    return bool(letters & set("dy")) or ("m" in letters and not letters & set("hs"))


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Numbers of the cell styles under which a number is a date."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    own = {int(f.get("numFmtId")): shows_date(f.get("formatCode", ""))
           for f in root.findall("m:numFmts/m:numFmt", _NS)}
    ids = [int(xf.get("numFmtId", 0)) for xf in root.findall("m:cellXfs/m:xf", _NS)]
    return {i for i, n in enumerate(ids) if own.get(n, n in DATE_FORMATS)}


def date_text(days: str, from_1904: bool) -> str:
    """``YYYY-MM-DD``, with the time if there is one, of a spreadsheet's day count.

    Day 0 is 1904-01-01 in one date system. In the other, day 1 is 1900-01-01 and day 60
    is a 29 February 1900 that never was; it is read as the day before.
    """
    count = float(days)
    if from_1904:
        origin = dt.datetime(1904, 1, 1)
    else:
        origin = dt.datetime(1899, 12, 31) if count < 60 else dt.datetime(1899, 12, 30)
    moment = origin + dt.timedelta(seconds=round(count * 86_400))
    return moment.date().isoformat() if moment.time() == dt.time() else moment.isoformat(" ")


def shared_texts(zf: zipfile.ZipFile) -> list[str]:
    """The texts that a workbook's cells refer to by number."""
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    texts = []
    with zf.open("xl/sharedStrings.xml") as stream:
        for _, el in _closed(stream, "si"):
            texts.append(_text(el))
    return texts


def _closed(stream, tag: str) -> Iterator[tuple[ET.Element, ET.Element]]:
    """(parent, element) for each element of a tag as it is read; it is forgotten afterwards."""
    name, parents = f"{{{_NS['m']}}}{tag}", []
    for event, el in ET.iterparse(stream, ("start", "end")):
        if event == "start":
            parents.append(el)
            continue
        parents.pop()
        if el.tag == name:
            yield parents[-1], el
            parents[-1].remove(el)


def _sheet_paths(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, member path) in workbook order."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
    out = []
    for s in wb.find("m:sheets", _NS).findall("m:sheet", _NS):
        target = targets[s.get(f"{{{_NS['r']}}}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
        out.append((s.get("name"), posixpath.normpath(path)))
    return out


def sheet_rows(zf: zipfile.ZipFile, path: str) -> Iterator[tuple[int, list]]:
    """(row_no, cells) of one sheet, read row by row.

    Cells are texts left to right; a blank cell is None. Shared and inline
    strings are resolved; numbers keep the text stored in the file, and a number whose
    format shows a date becomes ``YYYY-MM-DD`` text.
    """
    dates = _date_styles(zf)
    settings = ET.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
    shared = None
    with zf.open(path) as stream:
        for _, row in _closed(stream, "row"):
            cells: list = []
            for c in row.findall("m:c", _NS):
                m = _REF.match(c.get("r", ""))
                idx = column_index(m.group(1)) if m else len(cells)
                cells += [None] * (idx - len(cells))
                kind = c.get("t", "n")
                v = c.find("m:v", _NS)
                if kind == "inlineStr":
                    is_ = c.find("m:is", _NS)
                    value = _text(is_) if is_ is not None else None
                elif v is None or v.text is None:
                    value = None
                elif kind == "s":
                    shared = shared_texts(zf) if shared is None else shared
                    value = shared[int(v.text)]
                elif kind == "n" and int(c.get("s", 0)) in dates:
                    value = date_text(v.text, from_1904)
                else:
                    value = v.text
                cells.append(value)
            yield int(row.get("r")) - 1, cells


def member_lines(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[tuple[int, str]]:
    """(line_no, line) of one archive member, read line by line; lines end at a line feed."""
    with zf.open(info) as stream:
        for i, line in enumerate(stream):
            yield i, line.removesuffix(b"\n").rstrip(b"\r").decode("utf-8")


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file named by a path or URI, and its path there."""
    if re.match(r"[a-zA-Z][\w+.-]+://", path):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


def landed_files(folder: str, glob: str) -> list[str]:
    """The files under ``folder`` whose names fit ``glob``; none at all or an empty one is an error."""
    system, inner = storage(folder)
    found = system.get_file_info(fs.FileSelector(inner, allow_not_found=True, recursive=True))
    files = [f for f in found if f.type == fs.FileType.File and fnmatch(f.base_name, glob)]
    if not files:
        raise FileNotFoundError(f"no file {glob} has landed under {folder}")
    # keep the scheme and host, which a file system leaves out of its paths
    names = [folder.rstrip("/") + f.path[len(inner.rstrip("/")):] for f in files]
    for name, file in zip(names, files):
        if not file.size:
            raise ValueError(f"{name} is empty")
    return sorted(names)


@contextmanager
def opened_zip(path: str) -> Iterator[zipfile.ZipFile]:
    """A zip file opened for reading in parts; one that is cut off or damaged fails by its path."""
    system, inner = storage(path)
    try:
        with system.open_input_file(inner) as file, zipfile.ZipFile(file) as zf:
            yield zf
    except (zipfile.BadZipFile, zlib.error, EOFError) as exc:
        raise ValueError(f"{path} is cut off or damaged: {exc}") from exc


@dataclass
class ZipPart(InputPartition):
    """One sheet or archive member: the file, the part's name, and where it lies in the file."""
    path: str
    name: str
    place: str | int


class _ZipReader(DataSourceReader):
    """Lists the parts of all zip files of a folder and reads each in bounded batches."""

    def __init__(self, options: dict[str, str], schema):
        self.folder, self.glob = options["path"], options["glob"]
        self.arrow = to_arrow_schema(schema)

    def parts(self, zf: zipfile.ZipFile) -> Iterable[tuple[str, str | int]]:
        raise NotImplementedError

    def rows(self, zf: zipfile.ZipFile, part: ZipPart) -> Iterator[tuple]:
        raise NotImplementedError

    def partitions(self) -> list[ZipPart]:
        files = landed_files(self.folder, self.glob)

        def listed(path: str) -> list[ZipPart]:
            with opened_zip(path) as zf:
                return [ZipPart(path, name, place) for name, place in self.parts(zf)]

        with ThreadPoolExecutor(LISTING_THREADS) as pool:
            return [part for found in pool.map(listed, files) for part in found]

    def read(self, partition: ZipPart) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        with opened_zip(partition.path) as zf:
            for row in self.rows(zf, partition):
                rows.append(row)
                size += sum(map(len, filter(None, row[3]))) if isinstance(row[3], list) else len(row[3])
                if len(rows) >= BATCH_ROWS or size >= BATCH_CHARS:
                    yield self._batch(rows)
                    rows, size = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(zip(*rows), self.arrow)], schema=self.arrow)


class SheetReader(_ZipReader):
    def parts(self, zf):
        return _sheet_paths(zf)

    def rows(self, zf, part):
        book = posixpath.basename(part.path)
        for row_no, cells in sheet_rows(zf, part.place):
            yield book, part.name, row_no, cells


class MemberReader(_ZipReader):
    def parts(self, zf):
        return [(info.filename, i) for i, info in enumerate(zf.infolist()) if not info.is_dir()]

    def rows(self, zf, part):
        archive, info = posixpath.basename(part.path), zf.infolist()[part.place]
        landed = dt.datetime(*info.date_time)
        for line_no, line in member_lines(zf, info):
            yield archive, part.name, line_no, line, landed


class WorkbookSource(DataSource):
    """Sheet rows of the spreadsheets under a folder, one partition per sheet."""

    @classmethod
    def name(cls) -> str:
        return "panelkit_workbooks"

    def schema(self):
        return WORKBOOK_ROWS

    def reader(self, schema):
        return SheetReader(self.options, schema)


class ArchiveSource(DataSource):
    """Lines of the zip archives under a folder, one partition per archive member."""

    @classmethod
    def name(cls) -> str:
        return "panelkit_archives"

    def schema(self):
        return SURVEY_LINES

    def reader(self, schema):
        return MemberReader(self.options, schema)


def _read(spark: SparkSession, source: type[DataSource], path: str, glob: str) -> DataFrame:
    spark.dataSource.register(source)
    return spark.read.format(source.name()).option("glob", glob).load(path)


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Every sheet row of every spreadsheet under ``path`` as the workbook row table."""
    return _read(spark, WorkbookSource, path, glob)


def read_archives(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Every line of every member of every zip archive under ``path``.

    A member may hold any amount of data; it is read in one task, in bounded batches.
    """
    return _read(spark, ArchiveSource, path, glob)


def read_payloads(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """Landed survey payloads, one row per file.

    A file lies at ``.../<dataset>/<year>/<name>`` below ``path``; its own ``path`` column is the
    part below the folder. A file that lies elsewhere fails the job by its name.
    """
    landed_files(path, glob)  # Spark's own readers pass over empty files
    root = lambda p: re.sub(r"^[a-zA-Z][\w+.-]*:(//[^/]*)?", "", p).rstrip("/")
    place = r"([^/]+)/(\d{4})/[^/]+$"
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    inner = F.regexp_replace("path", "^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    found = files.withColumn("path", F.substr(inner, F.lit(len(root(path)) + 2)))
    checked = F.when(F.col("path").rlike("(^|/)" + place), F.col("path")).otherwise(F.raise_error(
        F.concat(F.lit("no dataset and year in the path of the payload "), F.col("path"))))
    return found.select(
        checked.alias("path"), F.regexp_extract("path", place, 1).alias("dataset"),
        F.regexp_extract("path", place, 2).cast("int").alias("year"),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        F.decode("content", "UTF-8").alias("body")).to(CENSUS_PAYLOADS)
