"""Parse numbers, durations, titles and codes from messy strings. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    split,
    struct,
    substr,
    substring_index,
    translate,
    trim,
    when,
)

from foldwise.functions.columns import ColumnOrName, column, aliased
from foldwise.functions.missing import finite

INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
DURATION = r"\A([0-9]+) days? ([0-9]{1,2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)\z"
SECONDS_PER_DURATION_PART = (86_400, 3_600, 60, 1)
CURRENCY_SYMBOLS = "$€£¥"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, this does not ignore a trailing newline."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed digit string as a 64-bit integer."""
    return when(is_full_match(text, INTEGER), column(text).try_cast("bigint"))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal number. A plain cast would also accept padding, `1d`, `0x1p3` and `Infinity`."""
    return when(is_full_match(text, DECIMAL), finite(column(text).try_cast("double")))


def parse_money(text: ColumnOrName) -> Column:
    """Parse a currency amount such as `$1,250.50`, treating commas as thousands separators."""
    return parse_decimal(trim(translate(column(text), CURRENCY_SYMBOLS + ",", "")))


def parse_decimal_comma(text: ColumnOrName) -> Column:
    """Parse a number that uses a comma or a period as its decimal separator."""
    return parse_decimal(translate(trim(column(text)), ",", "."))


def parse_rate(text: ColumnOrName) -> Column:
    """Parse a rate such as `4,75 %`, ignoring units and whitespace and treating a comma as the decimal separator."""
    return parse_decimal_comma(regexp_replace(column(text), r"[^0-9eE.,+-]", ""))


def parse_duration(text: ColumnOrName) -> Column:
    """Parse a duration such as `0 days 00:01:02.500000` into seconds."""
    return sum(
        regexp_extract(trim(column(text)), DURATION, group).try_cast("double") * seconds
        for group, seconds in enumerate(SECONDS_PER_DURATION_PART, start=1)
    )


def name_title(full_name: ColumnOrName) -> Column:
    """Extract the title from a name formatted as `Surname, Title. Given`."""
    return substring_index(get(split(column(full_name), ", ", 3), 1), ".", 1)


def split_code(code: ColumnOrName) -> Column:
    """Split a code such as `A/5. 21171` into a struct of its normalized `prefix` and trailing `number`."""
    text = trim(column(code))
    raw_prefix = rtrim(text, lit("0123456789"))
    digits = substr(text, length(raw_prefix) + 1)
    trimmed = rtrim(raw_prefix, lit(" ,."))
    prefix = (
        when(digits == "", text)
        .when(trimmed == "", "Unknown")
        .otherwise(translate(trimmed, "/. ", ""))
    )
    return struct(*aliased(prefix=prefix, number=digits.try_cast("bigint")))
