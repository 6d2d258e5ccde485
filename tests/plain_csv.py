"""Character-by-character reference parser for CSV downloads, used to verify the Spark parser."""

from dataclasses import dataclass, field

from caseledger.schemas import HISTORY_KEY
from tests.builders import read_rows


@dataclass
class ParsedDownload:
    verdict: str
    header: list[str] = field(default_factory=list)
    lines: list[list[str]] = field(default_factory=list)

    def records(self) -> list[dict]:
        """Return each row as a dict keyed by column name.

        Duplicate column names use the first occurrence. Empty or missing fields become None.
        """
        column_indexes = {name: self.header.index(name) for name in self.header}
        padded_rows = (row + [""] * len(self.header) for row in self.lines)
        return [
            {name: row[index] or None for name, index in column_indexes.items()}
            for row in padded_rows
        ]


def parse_download(content: str | None) -> ParsedDownload:
    rows = _split_records((content or "").removeprefix("\ufeff"))
    if rows is None:
        return ParsedDownload("bad_syntax")
    if not rows:
        return ParsedDownload("empty")
    header, *data_rows = rows
    if not set(HISTORY_KEY) <= set(header):
        return ParsedDownload("missing_key")
    if any(len(row) > len(header) for row in data_rows):
        return ParsedDownload("long_record")
    return ParsedDownload("ok", header, data_rows)


def downloads(data_dir: str) -> dict[int, ParsedDownload]:
    return {
        row["file_id"]: parse_download(row["content"])
        for row in read_rows(data_dir, "csv_files")
    }


def read_numbered_records(data_dir: str) -> list[tuple[int, int, dict]]:
    """Return (file ID, record number, record) tuples, newest file first."""
    return [
        (file_id, record_no, record)
        for file_id, download in sorted(downloads(data_dir).items(), reverse=True)
        for record_no, record in enumerate(download.records(), 1)
    ]


def group_records_by_key(data_dir: str) -> dict[tuple, list[tuple[int, int, dict]]]:
    """Group the output of ``read_numbered_records`` by history key, stripping any ``.0`` suffix.

    The first entry in each group is the record that deduplication keeps.
    """
    records_by_key = {}
    for entry in read_numbered_records(data_dir):
        key = tuple(
            entry[2][name] and entry[2][name].removesuffix(".0") for name in HISTORY_KEY
        )
        records_by_key.setdefault(key, []).append(entry)
    return records_by_key


def _split_records(text: str) -> list[list[str]] | None:
    if text.endswith("\r"):
        return None
    rows = []
    fields = []
    field_chars = []
    state = "start"
    for offset, char in enumerate(text + "\n"):
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                field_chars.append(char)
        elif char == '"' and state != "bare":
            field_chars += ['"'] if state == "closed" else []
            state = "quoted"
        elif text.startswith("\r\n", offset):
            continue
        elif char in ",\n":
            if char == "," or fields or state != "start":
                fields.append("".join(field_chars))
            if char == "\n" and fields:
                rows.append(fields)
                fields = []
            field_chars, state = [], "start"
        elif state == "closed" or char in '"\r':
            return None
        else:
            field_chars.append(char)
            state = "bare"
    return None if state == "quoted" else rows
