"""Parse the text fields of review rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# '[h, t]': helpful votes, then all votes; blanks allowed around each number.
HELPFUL_PATTERN = r"^\[\s*(\d+)\s*,\s*(\d+)\s*\]\z"
DIGITS = "0123456789"


def review_year(review_time: Column) -> Column:
    """Integer year from the last four characters, NULL unless all four are ASCII digits.

    Checked without a regular expression: the last four characters, with
    every digit removed, must leave nothing.
    """
    last4 = F.substring(review_time, -4, 4)
    all_digits = (F.length(review_time) >= 4) & (F.translate(last4, DIGITS, "") == F.lit(""))
    return F.when(all_digits, last4.cast("int"))


def _vote_pair(helpful: Column) -> Column:
    """'h,t' for a well-formed '[h, t]'; any other text comes back unchanged.

    One regular-expression pass per row serves both numbers: a well-formed
    text always changes (it loses its brackets), so a changed text is a match.
    """
    return F.regexp_replace(helpful, HELPFUL_PATTERN, "$1,$2")


def _vote_numbers(helpful: Column) -> tuple[Column, Column]:
    pair = _vote_pair(helpful)
    return (F.substring_index(pair, ",", 1).try_cast("bigint"),
            F.substring_index(pair, ",", -1).try_cast("bigint"))


def helpful_valid(helpful: Column) -> Column:
    """True for '[h, t]' with both numbers non-negative integers that fit in 64 bits."""
    h, t = _vote_numbers(helpful)
    return F.coalesce((_vote_pair(helpful) != helpful) & h.isNotNull() & t.isNotNull(), F.lit(False))


def helpful_votes(helpful: Column) -> Column:
    """h of a well-formed '[h, t]', else NULL (both numbers are NULL together)."""
    return F.when(helpful_valid(helpful), _vote_numbers(helpful)[0])


def total_votes(helpful: Column) -> Column:
    """t of a well-formed '[h, t]', else NULL (both numbers are NULL together)."""
    return F.when(helpful_valid(helpful), _vote_numbers(helpful)[1])


def title_tokens(title: Column) -> Column:
    """Lower-case, then split at every single space; empty tokens are kept."""
    return F.split(F.lower(title), " ", -1)
