"""Executor-side CSV helpers for finding record boundaries and parsing blocks into fields.

Spark's CSV reader applies one header to all files in a scan, cannot read inside archives, and
cannot split files with multiline fields. These helpers cover those cases.

As in the `csv` module, a quote opens a quoted section only at the start of a field; anywhere else
it is a literal character. An unterminated quoted section extends to the end of the text.
"""

import codecs
import csv
import io
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import csv as arrow_csv

from velolake.functions.cells import WHITE_SPACE
from velolake.layouts import COLUMN_BY_HEADER, TRIP_COLUMNS

# Maximum string size supported by Spark and Arrow.
LONGEST_STRING_BYTES = 2**31 - 1

_OPENING_QUOTE = r'(?<![^,\r\n])"'
_LITERAL_QUOTE = r'(?<=[^,\r\n])"'
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UP_TO_OPEN_QUOTE = re.compile(
    rf'(?:[^"]++|{_OPENING_QUOTE}{_QUOTED_TEXT}"|{_LITERAL_QUOTE})*+'
)

# Matches one record without its line ending. The regex behaves the same in Python and Spark.
RECORD = re.compile(rf'(?:[^"\r\n]++|{_OPENING_QUOTE}{_QUOTED_TEXT}"?|")++')
_COMPLETE_LINES = re.compile(rf"(?:(?:{RECORD.pattern})?+[\r\n])*+")


def ends_in_quotes(text: str) -> bool:
    return _UP_TO_OPEN_QUOTE.match(text).end() < len(text)


def _last_record_end(text: str) -> int:
    """Return the offset after the last unquoted line ending, or 0 if there is none."""
    end = max(text.rfind("\n"), text.rfind("\r")) + 1
    if _UP_TO_OPEN_QUOTE.match(text, 0, end).end() == end:
        return end
    return _COMPLETE_LINES.match(text).end()


def _parser_state_prefix(partial_record: str) -> str:
    """Return at most one character that reproduces the parser state after `partial_record`."""
    if ends_in_quotes(partial_record):
        return '"'
    return "" if ends_in_quotes(partial_record + '"') else "x"


def iter_complete_records(
    chunks: Iterable[bytes], encoding: str = "utf-8-sig"
) -> Iterator[str]:
    """Decode chunks, dropping invalid bytes, and yield blocks aligned to record boundaries.

    A record may span any number of chunks; earlier chunks are never rescanned.
    """
    buffer, buffered_bytes, prefix = [], 0, ""
    for text in codecs.iterdecode(chunks, encoding, errors="ignore"):
        if end := _last_record_end(prefix + text):
            yield "".join([*buffer, text[: end - len(prefix)]])
            buffer, buffered_bytes, prefix, text = [], 0, "", text[end - len(prefix) :]
        buffer.append(text)
        buffered_bytes = buffered_bytes + len(text.encode())
        prefix = _parser_state_prefix(prefix + text)
        if buffered_bytes > LONGEST_STRING_BYTES:
            raise OverflowError(
                "A record is too long to be held; is a quote never closed?"
            )
    if buffered_bytes:
        yield "".join(buffer)


def _records(text: str) -> list[list[str]]:
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    return list(filter(None, csv.reader(io.StringIO(text, newline=""))))


def consume_header(blocks: Iterator[str]) -> tuple[list[str] | None, str]:
    """Consume blocks up to the header and return its column names and the rest of its block.

    Column names are stripped and lowercased.
    """
    for text in blocks:
        if header_match := RECORD.search(text):
            names = [
                name.strip(WHITE_SPACE).lower()
                for name in _records(header_match.group())[0]
            ]
            return names, text[header_match.end() :]
    return None, ""


def _conform_to_schema(records: list[list[str]], schema: pa.Schema) -> pa.Table:
    """Convert records to a table, filling missing fields with nulls and dropping extra fields."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )


def _split_cells(text: str, num_columns: int) -> pa.Table:
    """Parse CSV text into `num_columns` columns. Only ragged rows fall back to Python's parser."""
    schema = pa.schema((str(position), pa.string()) for position in range(num_columns))
    ragged_rows = []

    def collect_ragged_row(row: arrow_csv.InvalidRow) -> str:
        ragged_rows.append(row.text)
        return "skip"

    # Prepend a newline so Arrow does not treat the first character as a byte order mark.
    data = f"\n{text}".encode()
    well_formed = arrow_csv.read_csv(
        pa.BufferReader(data),
        arrow_csv.ReadOptions(
            use_threads=False, block_size=len(data), column_names=schema.names
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=collect_ragged_row
        ),
        arrow_csv.ConvertOptions(column_types=schema, check_utf8=False),
    )
    if not ragged_rows:
        return well_formed
    if ends_in_quotes(ragged_rows[-1]):
        # Arrow strips the final line ending, but here it belongs to an unterminated quoted field.
        ragged_rows[-1] = (
            ragged_rows[-1].rstrip("\r\n") + text[len(text.rstrip("\r\n")) :]
        )
    return pa.concat_tables(
        [well_formed, _conform_to_schema(_records("\n".join(ragged_rows)), schema)]
    )


def trip_cells(header: list[str] | None, body: str | None) -> pa.Table:
    """Parse a block into the trip columns. If several headers map to one column, use the last."""
    records = _split_cells(body, len(header)) if body else pa.table({})
    columns_by_name = dict(
        zip(map(COLUMN_BY_HEADER.get, header or []), records.columns)
    )
    null_column = pa.nulls(len(records), pa.string())
    return pa.table(
        {column: columns_by_name.get(column, null_column) for column in TRIP_COLUMNS}
    )
