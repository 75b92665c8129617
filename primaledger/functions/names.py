"""Normalization of person and company names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, trim, upper

from primaledger.functions.text import GARBLED_ENYE_FORMS, replace_each

_ACCENTED = "ÁÉÍÓÚÜÑÇ"
_UNACCENTED = "AEIOUUNC"
# Offices record the client's branch on a separate line below the name.
_BRANCH_NOTE_PATTERN = r"[\r\n]\s*(?:SEDE|SUCURSAL|OFICINA)\b[^\r\n]*"
# A symbol such as ® gains a leading Â when its UTF-8 bytes are decoded as Latin-1.
_MOJIBAKE_PREFIX_PATTERN = r"Â(?=[\xA0-\xBF])"


def _to_mojibake(text: str) -> str:
    return text.encode("utf-8").decode("latin-1")


def _build_encoding_repairs() -> dict[str, str]:
    """Map uppercased mojibake sequences to the correct letters, in replacement order.

    Combining accents are composed first, since mis-decoded text may also contain them.
    """
    nfd_to_nfc = {
        unicodedata.normalize("NFD", letter): letter for letter in f"{_ACCENTED}ÃÂË"
    }
    repairs = {
        form: "Ñ" for enye in GARBLED_ENYE_FORMS for form in (enye, _to_mojibake(enye))
    }
    repairs |= {
        _to_mojibake(letter): letter for letter in _ACCENTED + _ACCENTED.lower()
    }
    longest_first = sorted(repairs, key=len, reverse=True)
    return nfd_to_nfc | {form.upper(): repairs[form].upper() for form in longest_first}


def tidy_name(name: Column) -> Column:
    """Uppercase a name, repair encoding errors and normalize whitespace.

    Branch notes, emoji and control characters are removed.
    """
    repaired = replace_each(upper(name), _build_encoding_repairs())
    stripped = regexp_replace(
        repaired, f"{_BRANCH_NOTE_PATTERN}|{_MOJIBAKE_PREFIX_PATTERN}", ""
    )
    return trim(regexp_replace(stripped, r"[\p{Z}\p{C}\p{So}\uFE0F]+", " "))


def name_key(tidied: Column) -> Column:
    """Build a match key from a cleaned name by removing accents and punctuation; "" if no words."""
    unaccented = regexp_replace(
        translate(tidied, _ACCENTED, _UNACCENTED), r"[\p{M}.]", ""
    )
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{N}&]+", " "))
