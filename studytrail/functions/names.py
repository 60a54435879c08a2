"""Normalize student names and IDs, preserving nulls, case and character width."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    lit,
    regexp_replace,
    rlike,
    substring,
    trim,
    when,
)

from studytrail.functions import ColumnOrName
from studytrail.policy import SHORT_ID_LENGTH

# Regex character class contents. Java's \s misses U+3000, which is common in Japanese names.
_WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
_KANJI = r"\x{4e00}-\x{9faf}"


def _propagate_null(name: ColumnOrName, normalized: Column) -> Column:
    """Propagate nulls explicitly so that a null check doesn't re-evaluate the normalization."""
    return when(isnotnull(name), coalesce(normalized, lit("")))


def tidy_name(name: ColumnOrName = "student_name") -> Column:
    """Trim the name and collapse each run of whitespace to a single space."""
    return _propagate_null(name, trim(regexp_replace(name, f"[{_WHITE_SPACE}]+", " ")))


def solid_name(name: ColumnOrName = "student_name") -> Column:
    """Remove all whitespace from the name."""
    return _propagate_null(name, regexp_replace(name, f"[{_WHITE_SPACE}]", ""))


def bare_name(name: ColumnOrName = "student_name") -> Column:
    """Remove all whitespace and underscores (ASCII and full-width) from the name."""
    return _propagate_null(name, regexp_replace(name, f"[{_WHITE_SPACE}_＿]", ""))


def has_kanji(name: ColumnOrName = "student_name") -> Column:
    """Return whether the name contains kanji. Kana and the iteration mark 々 don't count."""
    return rlike(name, lit(f"[{_KANJI}]"))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return rlike(text, lit(rf"^[{_WHITE_SPACE}]*+\z"))


def short_id(student_id: ColumnOrName = "student_id") -> Column:
    """Return the official student ID, dropping the suffix that some devices append."""
    return substring(student_id, 1, SHORT_ID_LENGTH)
