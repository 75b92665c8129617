"""String expressions for encoding repair, character filtering and value mapping."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substring_index,
    trim,
    url_decode,
    when,
)

# Mojibake from mis-decoding Ñ twice, plus the variants from reading its bytes as Latin-1.
GARBLED_ENYE = "Ãƒâ€˜"
GARBLED_ENYE_FORMS = (
    GARBLED_ENYE,
    GARBLED_ENYE.encode("cp1252").decode("latin-1"),
    GARBLED_ENYE.encode("utf-8").decode("latin-1"),
)
# Non-ASCII letters to preserve when cleaning names.
SPANISH_LETTERS = "ñÑáéíóúÁÉÍÓÚ"


def replace_each(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace every literal occurrence of each key with its value, in mapping order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def repair_enye(text: Column) -> Column:
    """Restore Ñ from its known mojibake forms. Other mis-decoded text is unchanged."""
    return replace_each(text, dict.fromkeys(GARBLED_ENYE_FORMS, "Ñ"))


def keep_characters(text: Column, extra: str = SPANISH_LETTERS) -> Column:
    """Remove every character that is neither ASCII nor in `extra`."""
    # In Java regexes, listed characters are faster than ranges, and matching is twice as fast as
    # replacing.
    allowed = "".join(rf"\x{{{code:X}}}" for code in [*range(128), *map(ord, extra)])
    is_clean = text.rlike(rf"\A[{allowed}]*\z")
    return when(is_clean, text).otherwise(regexp_replace(text, f"[^{allowed}]", ""))


def recode_containing(text: Column, labels: Mapping[str, str]) -> Column:
    """Return the label of the first key contained in the text, or the text if no key matches."""
    return coalesce(
        *(when(text.contains(key), label) for key, label in labels.items()), text
    )


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def is_not_blank(text: Column) -> Column:
    """Return whether the text contains a non-space character. Null input returns false."""
    return text.isNotNull() & (trim(text) != "")


def has_non_ascii(text: Column) -> Column:
    return octet_length(text) > length(text)


def file_name(uri: Column) -> Column:
    """Extract the percent-decoded file name from a URI."""
    return url_decode(replace_each(substring_index(uri, "/", -1), {"+": "%2B"}))
