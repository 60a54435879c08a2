"""Format numbers, render templates and escape values for HTML, Markdown and CSV."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    contains,
    format_number,
    greatest,
    lit,
    regexp_replace,
    replace,
    when,
)

from studytrail.functions import ColumnOrName, as_column

_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}

# Characters that Markdown would parse as a cell delimiter, emphasis, code, link, tag or entity.
_MARKDOWN_SYNTAX = (
    r"[\\|*`~\[]|<(?=[A-Za-z/!?])|&(?=#?\w+;)|(?<![\p{L}\p{N}])_|_(?![\p{L}\p{N}])"
)
_LINE_BREAK = r"\R|[\x1c-\x1e]"


def shown(value: ColumnOrName) -> Column:
    """Format a number to one decimal place, rounding from the double's exact value."""
    return call_function("format_number", value, lit("0.0"))


def format_percent(value: ColumnOrName) -> Column:
    return concat(shown(value), lit("%"))


def gap_text(gap: ColumnOrName) -> Column:
    """Format the gap as a percentage with an explicit sign."""
    return concat(when(as_column(gap) >= 0, "+").otherwise(""), format_percent(gap))


def thousands(count: ColumnOrName) -> Column:
    return format_number(count, 0)


def fill_template(template: str, substitutions: Mapping[str, ColumnOrName]) -> Column:
    """Substitute each `{name}` placeholder, returning null if any substituted value is null.

    Substitution is not recursive, and unknown placeholders are left unchanged.
    """
    placeholders = {f"{{{name}}}": value for name, value in substitutions.items()}
    parts = re.split(r"(\{\w+\})", template)
    return concat(*[placeholders[p] if p in placeholders else lit(p) for p in parts])


def html_text(text: ColumnOrName) -> Column:
    """Escape HTML special characters so that the text renders literally."""
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def markdown_text(text: ColumnOrName) -> Column:
    """Escape text so that it renders literally within a single Markdown table cell."""
    return regexp_replace(
        regexp_replace(text, _MARKDOWN_SYNTAX, r"\\$0"), _LINE_BREAK, "<br>"
    )


def csv_cell(text: ColumnOrName) -> Column:
    """Format text as a CSV field, quoting only when needed. Null becomes an empty string."""
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    needs_quotes = greatest(*[contains(text, lit(character)) for character in '",\r\n'])
    return coalesce(when(needs_quotes, quoted), text, lit(""))
