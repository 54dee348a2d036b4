"""Parse and format Common Log Format lines.

A line's *entry* is its prefix up to the last digit of the response size. Trailing content, such
as the referrer and user agent of the Combined Log Format, does not affect validity.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring_index,
    when,
)

FIELDS = (
    "host",
    "ident",
    "user_id",
    "time_raw",
    "method",
    "resource",
    "protocol",
    "status",
    "bytes",
)

# The Common Log Format: host ident user [time] "method resource protocol" status size.
# In Java regexes, \S, \s, \w and \d are ASCII character classes.
ENTRY_PATTERN = r'^\S+ \S+ \S+ \[[\w:/]+\s[+-]\d{4}\] "\S+ \S+ \S+" \d{3} \d+'

# Prefixes of the format, used to find where a rejected line stops matching.
TIME_PREFIX_PATTERN = r"^\S+ \S+ \S+ \[[\w:/]+\s[+-]\d{4}\]"
REQUEST_PREFIX_PATTERN = TIME_PREFIX_PATTERN + r' "\S+ \S+ \S+"'
STATUS_PREFIX_PATTERN = REQUEST_PREFIX_PATTERN + r" \d{3} "

# Servers log a dash in place of the size when the response has no body.
DASH_SIZE_PATTERN = r"-(?!\S)"
LENIENT_ENTRY_PATTERN = STATUS_PREFIX_PATTERN + rf"(?:\d+|{DASH_SIZE_PATTERN})"


def matches(line: Column, pattern: str = ENTRY_PATTERN) -> Column:
    """Return an array containing the line's entry, or an empty array if there is no match."""
    return regexp_extract_all(line, lit(pattern), 0)


def _extract_token(entry: Column, position: int) -> Column:
    """Return the space-separated token at `position`, where 1 is the first and -1 the last."""
    span = substring_index(entry, " ", position)
    if abs(position) == 1:
        return span
    return substring_index(span, " ", -1 if position > 0 else 1)


def size(entry: Column) -> Column:
    """Return the response size, or null if it is not a valid 64-bit integer."""
    return _extract_token(entry, -1).try_cast("bigint")


def fields(entry: Column) -> dict[str, Column]:
    """Parse an entry into its nine typed fields, keyed by name.

    The entry is already validated, so splitting on spaces is sufficient and much cheaper than
    rerunning the regex for each field. The timestamp may contain a tab instead of a space, so the
    fields after it are indexed from the end.
    """
    time_tokens = substring_index(substring_index(entry, " ", 5), " ", -2)
    method_token = _extract_token(entry, -5)
    protocol_token = _extract_token(entry, -3)
    return {
        "host": _extract_token(entry, 1),
        "ident": _extract_token(entry, 2),
        "user_id": _extract_token(entry, 3),
        "time_raw": substring_index(substring_index(time_tokens, "]", 1), "[", -1),
        "method": substr(method_token, lit(2)),
        "resource": _extract_token(entry, -4),
        "protocol": left(protocol_token, length(protocol_token) - 1),
        "status": _extract_token(entry, -2).cast("int"),
        "bytes": size(entry),
    }


def referrer(line: Column) -> Column:
    """Extract the quoted referrer directly after the size, or an empty string if absent."""
    return regexp_extract(line, ENTRY_PATTERN + r' "([^"]*)"', 1)


def server(file_name: Column | str) -> Column:
    """Extract the server name from a log file name of the form `server/file`."""
    return substring_index(file_name, "/", 1)


def replace_status(line: Column, status: int) -> Column:
    """Replace the three-digit status code, leaving the rest of the line unchanged."""
    return regexp_replace(
        line, rf"({REQUEST_PREFIX_PATTERN}) \d{{3}} ", f"$1 {status:03d} "
    )


def rejection_reason(line: Column) -> Column:
    """Return a reason code for the first format check that an invalid line fails."""
    return (
        when(line.isNull() | ~line.rlike(r"\S"), "blank")
        .when(~line.rlike(TIME_PREFIX_PATTERN), "bad_head")
        .when(~line.rlike(REQUEST_PREFIX_PATTERN), "bad_request")
        .when(~line.rlike(STATUS_PREFIX_PATTERN), "bad_status")
        .when(line.rlike(ENTRY_PATTERN), "size_overflow")
        .when(line.rlike(STATUS_PREFIX_PATTERN + DASH_SIZE_PATTERN), "dash_size")
        .otherwise("bad_size")
    )


def format_log_line() -> Column:
    """Format the nine field columns as a log line. Values are not escaped."""
    status = col("status").cast("string")
    return concat_ws(
        " ",
        "host",
        "ident",
        "user_id",
        concat(lit("["), "time_raw", lit("]")),
        concat(lit('"'), "method"),
        "resource",
        concat("protocol", lit('"')),
        when(length(status) < 3, lpad(status, 3, "0")).otherwise(status),
        col("bytes").cast("string"),
    )
