"""Comparing hand-entered codes and names, and cleaning free text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_code(c: Column | str) -> Column:
    """A code without regard to case or trailing spaces. Null stays null."""
    return F.upper(F.rtrim(c))


def code_label(c: Column | str) -> Column:
    """A code as reports group by it: normalised, with ``''`` in place of null."""
    return F.coalesce(norm_code(c), F.lit(""))


def norm_name(c: Column | str) -> Column:
    """A name as it is sorted and matched: lower case without trailing spaces."""
    return F.lower(F.rtrim(c))


def is_blank(c: Column | str) -> Column:
    """True for null, empty and all-space text."""
    return F.coalesce(F.rtrim(c), F.lit("")) == ""


def split_list(c: Column | str, delimiter: str = ",") -> Column:
    """The tokens of a delimited list. Empty ones stay; only the last loses trailing spaces."""
    if len(delimiter) != 1:
        raise ValueError(f"the delimiter must be one character, not {delimiter!r}")
    return F.split(F.rtrim(c), f"\\x{{{ord(delimiter):x}}}")


def code_list(c: Column | str) -> Column:
    """The distinct normalised codes of a comma-separated list."""
    return F.array_distinct(F.transform(split_list(c), norm_code))


def is_listed(c: Column | str, codes: str) -> Column:
    """Whether a code is in a comma-separated list. A null code is neither in nor out."""
    return norm_code(c).isin([norm_code(F.lit(code)) for code in codes.split(",")])


def flatten_newlines(c: Column | str) -> Column:
    """Each carriage return and each line feed becomes one space."""
    return F.replace(F.replace(c, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def ascii_upper(c: Column | str) -> Column:
    """Upper-case the ASCII letters and leave the rest alone."""
    return F.translate(c, string.ascii_lowercase, string.ascii_uppercase)
