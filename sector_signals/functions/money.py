"""Deal values as the Brazilian press writes them: ``R$ 1,5 mi``, ``US$ 2 bilhões``, ``R$ 1.500.000,00``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract,
    translate,
    try_element_at,
)

from sector_signals.functions.literals import typed_literal
from sector_signals.functions.text import null_to_empty, strip

# Maps each unit suffix to its base-10 exponent.
UNIT_EXPONENTS = {
    "mil": 3,
    "m": 6,
    "mi": 6,
    "milhão": 6,
    "milhões": 6,
    "b": 9,
    "bi": 9,
    "bilhão": 9,
    "bilhões": 9,
}
CURRENCIES = {"r": "BRL", "us": "USD"}

_UNITS_PATTERN = "|".join(sorted(UNIT_EXPONENTS, key=len, reverse=True))
_HEADLINE_AMOUNT_PATTERN = (
    rf"R\$ ?[0-9]++(?:[.,][0-9]++)*+(?: ?(?iu:{_UNITS_PATTERN})(?!\p{{L}}))?"
)
_GROUPED_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]{3})*+(?:,[0-9]+)?"
_DOT_DECIMAL_PATTERN = r"[0-9]+\.[0-9]+"
_MONEY_PATTERN = rf"\A(r|us)\$ ?(?:({_GROUPED_NUMBER_PATTERN})|({_DOT_DECIMAL_PATTERN}))(?: ?({_UNITS_PATTERN}))?\z"
_SYMBOL, _GROUPED, _POINTED, _UNIT = 1, 2, 3, 4


def extract_money_text(title: Column | str) -> Column:
    """Extract the first BRL amount in a headline verbatim, or an empty string if there is none."""
    return null_to_empty(regexp_extract(title, _HEADLINE_AMOUNT_PATTERN, 0))


def parse_currency(value: Column | str) -> Column:
    """Return the currency code; null unless the entire string is a valid monetary value."""
    return try_element_at(
        typed_literal(CURRENCIES, "map<string,string>"), _extract_group(value, _SYMBOL)
    )


def parse_amount(value: Column | str) -> Column:
    """Parse the amount in its original currency. Equal amounts yield the same double regardless of format."""
    mantissa = concat(
        translate(_extract_group(value, _GROUPED), ",.", "."),
        _extract_group(value, _POINTED),
    )
    exponents = typed_literal({"": 0, **UNIT_EXPONENTS}, "map<string,string>")
    return concat(
        mantissa, lit("e"), try_element_at(exponents, _extract_group(value, _UNIT))
    ).try_cast("double")


def _extract_group(value: Column | str, group: int) -> Column:
    return regexp_extract(lower(strip(value)), _MONEY_PATTERN, group)
