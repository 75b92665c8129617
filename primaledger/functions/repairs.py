"""Normalize unambiguous raw values whose format the cleaning steps cannot parse.

Values already in the standard format are left unchanged.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, trim, when

from primaledger.functions.dates import PADDED_DATE_PATTERN
from primaledger.functions.numbers import parse_number

# Applied in order: strip the time, convert to day-first, add the century, zero-pad day and month.
_DATE_REWRITES = {
    r" \d{1,2}:\d\d(?::\d\d)?\z": "",
    r"\A(\d{4})-(\d\d)-(\d\d)\z": "$3/$2/$1",
    r"/(\d\d)\z": "/20$1",
    r"(?<!\d)(\d)/": "0$1/",
}
# Amounts entered manually by the offices use "." for thousands and "," as the decimal separator.
_LOCAL_MONEY_PATTERN = (
    r"\A *+\$? *+[+-]?(?:\d++|\d{1,3}(?:\.\d{3})++)(?:,\d{1,2})? *+\z"
)
_PREFIXED_ID_PATTERN = r"\A *+(?:ING-)?(\d++) *+\z"


def repair_date(text: Column) -> Column:
    """Normalize to dd/mm/yyyy, handling unpadded or ISO dates, 2-digit years, times and spaces."""
    repaired = trim(text)
    for pattern, replacement in _DATE_REWRITES.items():
        repaired = regexp_replace(repaired, pattern, replacement)
    return when(text.rlike(PADDED_DATE_PATTERN), text).otherwise(repaired)


def repair_money(text: Column) -> Column:
    """Convert amounts like "$ 1.200" or "12,50" to numeric strings. Ambiguous "1,200" is kept."""
    is_local_format = parse_number(text).isNull() & text.rlike(_LOCAL_MONEY_PATTERN)
    return when(is_local_format, translate(text, ",.$ ", ".")).otherwise(text)


def repair_id(text: Column) -> Column:
    """Strip the "ING-" prefix and surrounding spaces from a numeric entry id."""
    return regexp_replace(text, _PREFIXED_ID_PATTERN, "$1")
