r"""Column expressions for rendering and parsing the chat template.

    <s>[ROLE]user[/ROLE][INST]Hello[/INST][ROLE]assistant[/ROLE]Hi</s>

Assistant text ends with `</s>`; text from any other role is wrapped in `[INST]` and `[/INST]`.
Control tokens in a role or text are escaped with a backslash after the first character: `<\/s>`.
Tokens that already have backslashes there get one more, which makes escaping reversible.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
    zip_with,
)

from accesslens.llm.columns import extract_substrings

ASSISTANT = "assistant"
BOS_TOKEN = "<s>"

_CONTROL_START_PATTERN = r"(<(?=\\*+/?s>)|\[(?=\\*+/?(?:INST|ROLE)\]))"
_TURN_PATTERN = r"(?s)\[ROLE\](.*?)\[/ROLE\](?:\[INST\])?(.*?)(?:\[/INST\]|</s>)"


def escape_control_tokens(text: Column) -> Column:
    """Escape any control tokens in the text."""
    return regexp_replace(text, _CONTROL_START_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse `escape_control_tokens`."""
    return regexp_replace(text, _CONTROL_START_PATTERN + r"\\", "$1")


def opening(role: Column) -> Column:
    """Return the turn prefix for the given role."""
    inst_token = when(role == ASSISTANT, "").otherwise("[INST]")
    return concat(
        lit("[ROLE]"), escape_control_tokens(role), lit("[/ROLE]"), inst_token
    )


def closing(role: Column) -> Column:
    """Return the turn suffix for the given role."""
    return when(role == ASSISTANT, "</s>").otherwise("[/INST]")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the unescaped `role` and `text` of each turn."""
    roles, texts = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, text: struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_masked_text(formatted: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by the loss mask spans."""
    return array_join(transform(extract_substrings(formatted, spans), unescape), "")
