"""Parse hyperparameters logged as Python dict literals, using regexes so the input is never evaluated as code."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    btrim,
    coalesce,
    concat,
    forall,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from foldwise.functions.columns import ColumnOrName, column, aliased
from foldwise.functions.missing import is_finite
from foldwise.functions.text import DECIMAL, is_full_match

_QUOTED = r"'[^']*+'"
_WRAPPER = r"np\.(?:float64|int64)\(\s*+"
_PLAIN_VALUE = rf"{DECIMAL}|{_QUOTED}|True|False|None"
_ENTRY = rf"{_QUOTED}\s*+:\s*+(?:{_PLAIN_VALUE}|{_WRAPPER}{DECIMAL}\s*+\))"
_DICTIONARY = rf"\s*+\{{\s*+(?:{_ENTRY}\s*+(?:,\s*+|(?=\}})))*+\}}\s*+"
_HUGE_NUMBER = r"[eE]\+?[0-9]{3}|[0-9]{200}"
_NAME_AND_VALUE = rf"'([^']*+)'\s*+:\s*+(?:{_WRAPPER})?({_PLAIN_VALUE})"


def is_parseable(text: ColumnOrName) -> Column:
    """Check whether `parse_params` accepts the text. A full parse runs only if a number might overflow."""
    parse_succeeded = when(
        column(text).rlike(_HUGE_NUMBER), parse_params(text).isNotNull()
    )
    return coalesce(parse_succeeded, is_full_match(text, _DICTIONARY), lit(False))


def parse_params(text: ColumnOrName) -> Column:
    """Parse a flat dict literal into an array of `(param, kind, number_value, text_value)`, sorted by name.

    `kind` is number, text, boolean or none. Type wrappers such as `np.int64(3)` are stripped, and
    duplicate keys keep their last value. Returns null unless the entire input is a flat dict.
    """
    names, literals = (
        regexp_extract_all(column(text), lit(_NAME_AND_VALUE), group)
        for group in (1, 2)
    )
    raw_entries = zip_with(names, literals, _typed_entry)
    # Wrapping the entries in an array binds them to a lambda variable, so the regexes are evaluated only once.
    return when(
        is_full_match(text, _DICTIONARY),
        transform(array(raw_entries), _deduplicate_entries)[0],
    )


def config_key(entries: ColumnOrName) -> Column:
    """Build a canonical string key that two parsed dicts share if and only if their names and values match."""

    def format_entry(entry: Column) -> Column:
        quoted_text = when(
            entry.kind == "text", concat(lit("'"), entry.text_value, lit("'"))
        )
        value = coalesce(
            entry.number_value.cast("string"),
            quoted_text,
            entry.text_value,
            lit("None"),
        )
        return concat(lit("'"), entry.param, lit("': "), value)

    return concat(
        lit("{"), array_join(transform(entries, format_entry), ", "), lit("}")
    )


def _typed_entry(name: Column, literal: Column) -> Column:
    is_text = literal.startswith("'")
    is_boolean = literal.isin("True", "False")
    kind = (
        when(is_text, "text")
        .when(is_boolean, "boolean")
        .when(literal == "None", "none")
    )
    return struct(
        *aliased(
            param=name,
            kind=kind.otherwise("number"),
            number_value=when(kind.isNull(), literal.try_cast("double") + 0.0),
            text_value=when(is_text | is_boolean, btrim(literal, lit("'"))),
        )
    )


def _deduplicate_entries(entries: Column) -> Column:
    """Return the last entry for each parameter, sorted by name, or null if any number overflows."""

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(
            F.slice(entries.param, index + 2, size(entries)), entry.param
        )

    all_finite = forall(entries.number_value, lambda x: x.isNull() | is_finite(x))
    return when(all_finite, sort_array(F.filter(entries, is_last_occurrence)))
