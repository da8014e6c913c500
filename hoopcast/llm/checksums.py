"""Spark SQL expressions that validate card, bank account and routing number checksums."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lookup table for doubled digits in the Luhn sum, and digit weights for routing numbers.
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
ROUTING_WEIGHTS = (3, 7, 1)


def extract_digits(text: Column) -> Column:
    """Remove everything except ASCII digits from `text`."""
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(text: Column) -> Column:
    """Check whether the digits of `text` end in a valid Luhn check digit."""
    doubled = F.lit(list(LUHN_DOUBLED))
    terms = F.transform(
        F.reverse(_digit_values(text)),
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return _array_sum(terms) % 10 == 0


def passes_routing_check(text: Column) -> Column:
    """Check whether the digits of `text` satisfy the US bank routing number checksum."""
    weights = F.lit(list(ROUTING_WEIGHTS))
    terms = F.transform(_digit_values(text), lambda digit, i: digit * weights[i % 3])
    return _array_sum(terms) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Check whether an IBAN, with or without spaces, satisfies the mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    chars = F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0)
    return F.aggregate(chars, F.lit(0), update_remainder) == 1


def _digit_values(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("[0-9]"), 0).cast("array<int>")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)
