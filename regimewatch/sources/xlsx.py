"""The cell values of one .xlsx file (ECMA-376), read with the standard library inside a task."""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from regimewatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# What reading a cut-off, encrypted or malformed file can raise. The file is in memory, so none is transient.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# The built-in number formats that show a date.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}
# Quoted text, escaped characters and [colours] in a format code say nothing about the value.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^]]*]')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_CELL_COLUMN = re.compile(r"[A-Z]{1,3}(?=\d)")
_MAX_ROWS = 2**31 - 1

Cell = tuple[str, str]
"""A cell's type (date, number, text, boolean or error) and its value as text, dates in ISO form."""


class Workbook:
    """An opened workbook. Any method may raise one of ``DAMAGE``."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        self._book = self._parse("xl/workbook.xml")
        links = self._parse("xl/_rels/workbook.xml.rels")
        self._part_by_id = {
            link.attrib["Id"]: _resolve_part_name(link) for link in links
        }
        part_by_kind = {
            posixpath.basename(link.attrib["Type"]): _resolve_part_name(link)
            for link in links
        }
        self._strings = [
            _text(item)
            for item in self._parse(part_by_kind.get("sharedStrings")).findall("{*}si")
        ]
        self._date_styles = _date_styles(self._parse(part_by_kind.get("styles")))
        self._is_1904 = any(
            p.get("date1904") in ("1", "true")
            for p in self._book.findall("{*}workbookPr")
        )

    def sheets(self) -> Iterator[tuple[str, Iterator[tuple[int, dict[int, Cell]]]]]:
        """Each sheet's name and its rows that hold values, as a row number and the cells by column number."""
        for sheet in self._book.findall("{*}sheets/{*}sheet"):
            (link,) = (value for name, value in sheet.items() if name.endswith("}id"))
            yield sheet.attrib["name"], self._rows(self._part_by_id[link])

    def _parse(self, part: str | None) -> Element:
        return (
            Element("absent")
            if part is None
            else ElementTree.fromstring(self._archive.read(part))
        )

    def _rows(self, part: str) -> Iterator[tuple[int, dict[int, Cell]]]:
        row_no = 0
        for _, row in ElementTree.iterparse(self._archive.open(part)):
            if not row.tag.endswith("}row"):
                continue
            namespace = row.tag.removesuffix("row")
            row_no = int(row.get("r", row_no + 1))
            col_no = 0
            cells = {}
            if not 0 < row_no <= _MAX_ROWS:
                raise ValueError(f"impossible row number {row_no}")
            for element in row.findall(namespace + "c"):
                col_no = _parse_column_number(element.get("r", "")) or col_no + 1
                if cell := self._cell(element, namespace):
                    cells[col_no] = cell
            row.clear()
            if cells:
                yield row_no, cells

    def _cell(self, element: Element, namespace: str) -> Cell | None:
        kind = element.get("t", "n")
        stored = element.findtext(namespace + "v")
        if kind == "inlineStr":
            inline = element.find(namespace + "is")
            return None if inline is None else ("text", _text(inline))
        if not stored:
            return None
        match kind:
            case "s":
                return "text", self._strings[int(stored)]
            case "str":
                return "text", stored
            case "b":
                return "boolean", "TRUE" if stored in ("1", "true") else "FALSE"
            case "e":
                return "error", stored
            case "d":
                return "date", date.fromisoformat(stored.partition("T")[0]).isoformat()
        number = float(stored)
        day = (
            self._day(number) if int(element.get("s", 0)) in self._date_styles else None
        )
        return ("date", day.isoformat()) if day else ("number", repr(number))

    def _day(self, serial: float) -> date | None:
        # The 1900 system counts a 29 February 1900, its day 60, that never was.
        epoch = (
            date(1904, 1, 1)
            if self._is_1904
            else date(1899, 12, 31 if 0 < serial < 60 else 30)
        )
        try:
            return epoch + timedelta(days=serial)
        except (OverflowError, ValueError):
            return None


def _resolve_part_name(link: Element) -> str:
    return posixpath.normpath(posixpath.join("/xl", link.attrib["Target"])).lstrip("/")


def _text(item: Element) -> str:
    """Plain or formatted text, without phonetic guides."""
    joined = "".join(
        run.text or "" for path in ("{*}t", "{*}r/{*}t") for run in item.findall(path)
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), joined)


def _date_styles(styles: Element) -> set[int]:
    """The positions of the cell styles whose number format shows a day or a year."""
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom in styles.findall("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", custom.get("formatCode", "")).lower()
        is_date[int(custom.attrib["numFmtId"])] = any(
            sign in code for sign in ("d", "mmm", "y")
        )
    formats = [
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    ]
    return {position for position, number in enumerate(formats) if is_date.get(number)}


def _parse_column_number(address: str) -> int:
    """28 for ``AB7``, or 0 without an address."""
    letters = _CELL_COLUMN.match(address)
    number = 0
    for letter in letters[0] if letters else "":
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
