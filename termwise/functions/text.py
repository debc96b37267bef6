"""String column helpers for formatting and comparing report values."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    substring,
    translate,
    trim,
    when,
)

from termwise import codes

ZIP_LENGTH = 5


def concat_null_safe(*cols: Column | str) -> Column:
    """Concatenate columns, treating nulls as empty strings instead of returning null."""
    return concat_ws("", *cols)


def display_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join first and last name with a space. The space is kept even if a name is null."""
    return concat_null_safe(first_name, lit(" "), last_name)


def short_zip(zip_code: Column | str) -> Column:
    return substring(zip_code, 1, ZIP_LENGTH)


def course_name(
    subject: Column | str = "subject", course_number: Column | str = "course_number"
) -> Column:
    """Join subject and course number with a space, returning null if either is null."""
    return concat(subject, lit(" "), course_number)


def yes_no(condition: Column) -> Column:
    return when(condition, codes.YES).otherwise(codes.NO)


def comparable(text: Column | str) -> Column:
    """Normalize text for comparison by trimming spaces and lowercasing ASCII letters only."""
    trimmed = trim(text)
    is_ascii = octet_length(text) == length(text)
    ascii_lowercased = translate(
        trimmed, string.ascii_uppercase, string.ascii_lowercase
    )
    return when(is_ascii, lower(trimmed)).otherwise(ascii_lowercased)
