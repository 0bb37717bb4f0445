"""Column expressions for formatting email headers, addresses and MIME parts.

All free text is encoded, so messages are pure ASCII and no value can terminate a header or a part.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    base64,
    concat,
    concat_ws,
    date_format,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    substring_index,
    transform,
    when,
)

from loadwright.functions.text import is_full_match, null_to_empty, percent_encode
from loadwright.functions.times import format_timestamp

_CRLF = "\r\n"
_FOLD = "\r\n "
# The base64 alphabet has no underscore, so these boundaries cannot appear in encoded content.
_BOUNDARIES = {"mixed": "=_part", "alternative": "=_body"}
_ADDRESS_PATTERN = r"[A-Za-z0-9.!#$%&'*+/=?^_`{|}~-]+@[A-Za-z0-9.-]+"
_NAMED_ADDRESS_PATTERN = rf"([^<>]*?) *<({_ADDRESS_PATTERN})>"


def encode_header_text(text: Column) -> Column:
    """Encode `text` as RFC 2047 encoded words. An 11-character chunk always fits in one word."""
    chunks = regexp_extract_all(null_to_empty(text), lit("(?s).{1,11}"), 0)
    encoded_words = transform(
        chunks, lambda chunk: format_string("=?utf-8?b?%s?=", base64(chunk))
    )
    return array_join(encoded_words, _FOLD)


def is_mailbox(text: Column) -> Column:
    """Check whether `text` has the form `name@host` or `Display Name <name@host>`. Never null."""
    return is_full_match(
        null_to_empty(text), f"{_ADDRESS_PATTERN}|{_NAMED_ADDRESS_PATTERN}"
    )


def mailbox(text: Column) -> Column:
    """Format a mailbox for a header, encoding its display name."""
    display_name, address = (
        regexp_extract(text, _NAMED_ADDRESS_PATTERN, group) for group in (1, 2)
    )
    named_address = format_string("%s <%s>", encode_header_text(display_name), address)
    return when(display_name == "", text).otherwise(named_address)


def format_mailbox_list(mailboxes: Column) -> Column:
    return array_join(transform(mailboxes, mailbox), f",{_FOLD}")


def format_date_header(utc_timestamp: Column) -> Column:
    date_text = date_format(utc_timestamp.cast("date"), "EEE, dd MMM yyyy")
    return concat_ws(
        " ",
        date_text,
        substring_index(format_timestamp(utc_timestamp), " ", -1),
        lit("+0000"),
    )


def format_headers(headers: Mapping[str, Column]) -> Column:
    """Format `headers` as header lines terminated by a blank line."""
    lines = [
        concat(lit(f"{name}: "), value, lit(_CRLF)) for name, value in headers.items()
    ]
    return concat(*lines, lit(_CRLF))


def multipart_headers(subtype: str) -> dict[str, Column]:
    return {
        "Content-Type": lit(f'multipart/{subtype}; boundary="{_BOUNDARIES[subtype]}"')
    }


def boundary_delimiter(subtype: str, is_closing: bool = False) -> Column:
    """Return the boundary line that precedes each part, or the closing one if `is_closing`."""
    return lit(f"--{_BOUNDARIES[subtype]}{'--' if is_closing else ''}{_CRLF}")


def encode_base64(content: Column) -> Column:
    """Encode `content` as base64 lines.

    Chunks whose size is a multiple of 57 bytes can be encoded separately and then concatenated.
    """
    return concat(base64(content), lit(_CRLF))


def _format_part_headers(media_type: str, disposition: Column) -> Column:
    content_headers = {
        "Content-Type": lit(media_type),
        "Content-Disposition": disposition,
    }
    return format_headers(
        {**content_headers, "Content-Transfer-Encoding": lit("base64")}
    )


def text_part(text: Column, subtype: str) -> Column:
    """Build an inline MIME part of type `text/<subtype>`."""
    return concat(
        _format_part_headers(f"text/{subtype}; charset=utf-8", lit("inline")),
        encode_base64(text),
    )


def format_attachment_headers(filename: Column) -> Column:
    disposition = concat(lit("attachment; filename*=utf-8''"), percent_encode(filename))
    return _format_part_headers("application/octet-stream", disposition)
