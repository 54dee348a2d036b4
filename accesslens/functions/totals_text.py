"""The two text serialisation formats that monitors use to exchange totals.

Neither format needs escaping: keys contain no whitespace and totals contain only digits, so
entries are delimited by a comma and a space, and a key ends at its entry's last separator.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    left,
    length,
    lit,
    replace,
    sort_array,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from accesslens.functions.numbers import count_desc_sort_key


@dataclass(frozen=True)
class TotalsFormat:
    """Text format for a bracketed list of (key, total) entries."""

    opening: str
    entry_opening: str
    separator: str
    entry_closing: str
    closing: str

    @property
    def empty(self) -> str:
        """The serialised form of an empty list."""
        return self.opening + self.closing

    def is_well_formed(self, text: Column) -> Column:
        """Check that the entire string is a list of zero or more entries. Never returns null."""
        entry_pattern = (
            rf"{re.escape(self.entry_opening)}\S+{re.escape(self.separator)}"
            rf"\d{{1,18}}{re.escape(self.entry_closing)}"
        )
        # Java matches possessive groups iteratively; greedy ones overflow the stack on long lists.
        entries_pattern = rf"(?:{entry_pattern}(?:, {entry_pattern})*+)?"
        pattern = (
            rf"^{re.escape(self.opening)}{entries_pattern}{re.escape(self.closing)}\z"
        )
        return text.isNotNull() & text.rlike(pattern)

    def entries(self, text: Column) -> Column:
        """Split well-formed text into entries without brackets. Return null for an empty list."""
        prefix_len = len(self.opening + self.entry_opening)
        suffix_len = len(self.entry_closing + self.closing)
        body = substring(text, prefix_len + 1, length(text) - prefix_len - suffix_len)
        # Split on a single character so that Spark does not compile a regex for every row.
        space_delimited = replace(
            body, lit(f"{self.entry_closing}, {self.entry_opening}"), lit(" ")
        )
        return when(text != self.empty, split(space_delimited, " "))

    def key(self, entry: Column) -> Column:
        """Extract the key: everything before the entry's last separator."""
        return left(entry, length(entry) - length(self._digits(entry)) - 1)

    def total(self, entry: Column) -> Column:
        """Extract the total: the number after the entry's last separator."""
        return self._digits(entry).cast("bigint")

    def listing(self) -> Column:
        """Aggregate `metric_key` and `total` into a serialised list, sorted by total descending."""
        entries = transform(
            sort_array(collect_list(count_desc_sort_key("total", "metric_key"))),
            lambda entry: concat(
                lit(self.entry_opening),
                entry["metric_key"],
                lit(self.separator),
                entry["total"].cast("string"),
                lit(self.entry_closing),
            ),
        )
        return concat(lit(self.opening), array_join(entries, ", "), lit(self.closing))

    def _digits(self, entry: Column) -> Column:
        return substring_index(entry, self.separator, -1)


# Message payloads look like [(200,41), (404,3)] and stored documents like {200=41, 404=3}.
PAYLOAD_FORMAT = TotalsFormat("[", "(", ",", ")", "]")
DOCUMENT_FORMAT = TotalsFormat("{", "", "=", "", "}")
