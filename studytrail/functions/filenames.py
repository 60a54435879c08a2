"""Build and sanitize file names for per-student output."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    octet_length,
    regexp_replace,
    substring,
    translate,
    when,
    xxhash64,
)

from studytrail.functions import ColumnOrName, as_column

# Characters reserved on some file systems, and their full-width replacements.
_RESERVED_CHARS = '/\\:*?"<>|~'
_REPLACEMENT_CHARS = "／＼：＊？＂＜＞｜～"

# File names are limited to 255 bytes; reserve 10 for the extension and a name collision suffix.
_MAX_BYTES = 245
_HASH_BYTES = 17
_TRUNCATED_LENGTH = 52


def history_file_key(name: ColumnOrName, student_id: ColumnOrName) -> Column:
    """Build the `name_id` file key for a student's session history CSV."""
    return concat_ws("_", translate(name, " 　", "__"), translate(student_id, " ", ""))


def report_file_key(name: ColumnOrName, student_id: ColumnOrName) -> Column:
    """Build the `id_name` file key for a student's report, or just the name if the ID is null."""
    return concat_ws("_", student_id, translate(name, " ", "_"))


def safe_file_name(text: ColumnOrName) -> Column:
    """Sanitize text into a single, non-hidden path segment that prevents path traversal.

    Modified names get a hash of the original appended to avoid collisions. Names are truncated
    only if they would exceed the file name length limit.
    """
    text = as_column(text)
    sanitized = regexp_replace(
        translate(text, _RESERVED_CHARS, _REPLACEMENT_CHARS), r"^[._]|\p{Cc}|^\z", "＿"
    )
    fits_with_hash = octet_length(sanitized) <= _MAX_BYTES - _HASH_BYTES
    stem = when(fits_with_hash, sanitized).otherwise(
        substring(sanitized, 1, _TRUNCATED_LENGTH)
    )
    is_valid = (sanitized == text) & (octet_length(text) <= _MAX_BYTES)
    return when(is_valid, text).otherwise(concat_ws("~", stem, F.hex(xxhash64(text))))
