"""Parsing of CSV text stored in a column.

``from_csv`` is unsuitable for incoming files: it needs the field count in advance and accepts
numbers such as ``NaN`` or ``1d``. These functions use regular expressions instead.
"""

import re
from collections.abc import Iterator
from tempfile import SpooledTemporaryFile

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType

from barlake.functions.numeric import finite

# Lines buffered after an open quote spill to disk above this size, as the quote may never close.
_SPOOL_MAX_BYTES = 8 << 20

_LEADING_BYTE_ORDER_MARK = r"\A(?:\r?\n)*+\uFEFF"
_LINE_END = r"\r?\n"
# Possessive quantifiers prevent regex stack overflows on long fields.
_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_VALID_FIELD = f'(?:{_QUOTED_FIELD_PREFIX}"|[^",][^,]*+|)'
_VALID_RECORD = f"(?:{_VALID_FIELD},)*+{_VALID_FIELD}"
_UNTERMINATED_RECORD = f"(?:{_VALID_FIELD},)*+{_QUOTED_FIELD_PREFIX}"
_INTEGER = r"\A[+-]?[0-9]++\z"
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_lines(text: Column) -> Column:
    """Split file contents on LF or CRLF, dropping empty lines and any leading byte-order mark."""
    without_bom = F.regexp_replace(text, _LEADING_BYTE_ORDER_MARK, "")
    return F.array_remove(F.split(without_bom, _LINE_END), "")


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing CR left by splitting CRLF text on LF."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def has_malformed_quotes(record: Column) -> Column:
    """Check whether any field starts with a quote but doesn't end with its closing quote."""
    return record.contains('"') & ~record.rlike(rf"\A{_VALID_RECORD}\z")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line ends inside a quoted field, which may continue on the next line."""
    return line.contains('"') & line.rlike(rf"\A{_UNTERMINATED_RECORD}\z")


def join_quoted_lines(lines: Iterator[bytes], n_fields: int) -> Iterator[bytes]:
    """Yield CSV records from one file's ordered lines, reassembling multiline records.

    Lines are joined only if they form a correctly quoted record with ``n_fields`` fields. Otherwise
    the first line is yielded on its own, so an unclosed quote doesn't consume the following lines.
    There is no limit on record length.
    """
    is_unterminated = re.compile(_UNTERMINATED_RECORD.encode()).fullmatch
    is_valid_record = re.compile(
        f"{','.join([_VALID_FIELD] * n_fields)}\r?".encode()
    ).fullmatch
    reader_stack = [lines]

    def read_line() -> bytes | None:
        while reader_stack:
            if (line := next(reader_stack[-1], None)) is not None:
                return line
            reader_stack.pop()
        return None

    for record in iter(read_line, None):
        if is_unterminated(record):
            # Only lines with an unescaped quote affect the record's structure; each ends a field.
            lookahead = SpooledTemporaryFile(_SPOOL_MAX_BYTES)
            boundary_lines = [record]
            for line in iter(read_line, None):
                lookahead.write(line + b"\n")
                if b'"' in line.replace(b'""', b""):
                    boundary_lines.append(line)
                    if len(boundary_lines) > n_fields or not is_unterminated(
                        b'"' + line
                    ):
                        break
            if is_valid_record(b"\n".join(boundary_lines)):
                record = b"\n".join([record, *_read_spooled_lines(lookahead)])
            else:
                reader_stack.append(_read_spooled_lines(lookahead))
        yield record


def _read_spooled_lines(spool: SpooledTemporaryFile) -> Iterator[bytes]:
    with spool:
        spool.seek(0)
        yield from (line[:-1] for line in spool)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields. Quotes inside a double-quoted field are escaped by doubling.

    Backslashes are literal, whitespace is not trimmed, and stray quotes are preserved.
    """
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA))
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def is_number(field: Column) -> Column:
    """Check whether a field is numeric, with an optional sign, decimal point and exponent."""
    return field.rlike(_NUMBER)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if empty or invalid. Doubles must be finite."""
    if isinstance(data_type, LongType):
        return F.when(field.rlike(_INTEGER), field.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        return F.when(is_number(field), finite(field.try_cast(data_type)))
    return F.when(field != "", field.try_cast(data_type))


def has_type_mismatch(field: Column, data_type: DataType) -> Column:
    """Check whether a field fails to parse as ``data_type``. Empty fields match any type."""
    return field.isNotNull() & (field != "") & parse_field(field, data_type).isNull()
