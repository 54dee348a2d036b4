"""Extract paths, routes and path prefixes from request URLs, without decoding or normalising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substring_index,
    when,
)


def path(resource: Column | str) -> Column:
    """Strip the query string from the resource."""
    return substring_index(resource, "?", 1)


def route(resource: Column | str) -> Column:
    """Return the path with every all-digit segment replaced by `{id}`."""
    return regexp_replace(path(resource), r"(?<![^/])\d++(?![^/])", "{id}")


def folder(url_path: Column, depth: Column) -> Column:
    """Return the path prefix up to and including the `depth`-th slash, which must exist."""
    return concat(call_function("substring_index", url_path, lit("/"), depth), lit("/"))


def path_depth(url_path: Column) -> Column:
    """Count the slashes in a path."""
    return octet_length(url_path) - octet_length(replace(url_path, lit("/")))


def section(resource: Column | str) -> Column:
    """Return the path up to and including its second slash, or `/` if it has fewer than two."""
    full_path = path(resource)
    prefix = substring_index(full_path, "/", 2)
    return when(prefix == full_path, "/").otherwise(concat(prefix, lit("/")))
