"""Decode the catalog's Python-literal text columns.

``salesRank`` holds a dict literal (category to rank), ``categories`` a list of
category paths and ``related`` a dict from relation to a list of product ids.
Strings may be single- or double-quoted.  ``from_json`` reads single-quoted
strings, but it also accepts a valid prefix followed by junk, so every text is
first matched against a regular expression for the whole shape.  The
expressions use possessive quantifiers, which the JVM matches iteratively, so
long lists cannot exhaust the stack.  Trailing commas, ``u`` before strings and
``\\x`` escapes, which JSON lacks, are rewritten first.  Texts that fail either
step decode to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfscope.sources.schemas import CATEGORIES_TYPE, RELATED_TYPE, SALES_RANK_TYPE

_WS = r"\s*+"
_STR = r"""(?:'[^'\\\n\r]*+(?:\\.[^'\\\n\r]*+)*+'|"[^"\\\n\r]*+(?:\\.[^"\\\n\r]*+)*+")"""
_INT = r"-?\d++"
_LIST = rf"\[{_WS}(?:{_STR}{_WS}(?:,{_WS}{_STR}{_WS})*+)?+\]"

SALES_RANK_SHAPE = rf"^{_WS}\{{{_WS}(?:{_STR}{_WS}:{_WS}{_INT}{_WS}(?:,{_WS}{_STR}{_WS}:{_WS}{_INT}{_WS})*+)?+\}}{_WS}\z"
CATEGORIES_SHAPE = rf"^{_WS}\[{_WS}(?:{_LIST}{_WS}(?:,{_WS}{_LIST}{_WS})*+)?+\]{_WS}\z"
RELATED_SHAPE = rf"^{_WS}\{{{_WS}(?:{_STR}{_WS}:{_WS}{_LIST}{_WS}(?:,{_WS}{_STR}{_WS}:{_WS}{_LIST}{_WS})*+)?+\}}{_WS}\z"

# Product ids referenced in related text: a run of capitals and digits
# enclosed directly in single quotes.
REFERENCED_ID_PATTERN = r"'([A-Z0-9]+)'"


# Texts that may hold forms unknown to JSON.
_MAYBE_NOT_JSON = rf"""\\x|,{_WS}[\]}}]|[uU]['"]"""
# The end of an element, with its prefix and trailing comma if any; strings are matched whole, so their insides stay.
_ELEMENT = rf"""(?:[uU](?=['"]))?+({_STR}|[\]\d])(?:{_WS},(?={_WS}[\]}}]))?+"""
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})"


def _as_json(text: Column) -> Column:
    plain = F.regexp_replace(text, _ELEMENT, "$1")
    return F.when(F.regexp_like(text, F.lit(_MAYBE_NOT_JSON)), F.regexp_replace(plain, _HEX_ESCAPE, r"$1\\u00$2")).otherwise(text)


def _decode(text: Column, shape: str, data_type) -> Column:
    json = _as_json(text)
    return F.when(F.regexp_like(json, F.lit(shape)), F.from_json(json, data_type, {"allowUnquotedControlChars": "true"}))


def decode_sales_rank(text: Column) -> Column:
    """map<string,int> in text order; NULL when null or undecodable."""
    return _decode(text, SALES_RANK_SHAPE, SALES_RANK_TYPE)


def decode_categories(text: Column) -> Column:
    """array<array<string>> of root-first paths; NULL when null or undecodable."""
    return _decode(text, CATEGORIES_SHAPE, CATEGORIES_TYPE)


def decode_related(text: Column) -> Column:
    """map<string,array<string>> from relation to ids, order and repeats kept."""
    return _decode(text, RELATED_SHAPE, RELATED_TYPE)


_DECODERS = {"salesRank": decode_sales_rank, "categories": decode_categories, "related": decode_related}
LITERAL_COLUMNS = tuple(_DECODERS)
# Column of imported catalogs: the texts that didn't decode, by column name; NULL where all did.
UNDECODED = "undecoded"


def is_typed(products: DataFrame, name: str) -> bool:
    """Whether a literal column was decoded when the catalog was imported."""
    return not isinstance(products.schema[name].dataType, StringType)


def decoded(products: DataFrame, name: str) -> Column:
    """The typed value of a literal column, from an imported catalog as it is, from a raw one by decoding its text."""
    return F.col(name) if is_typed(products, name) else _DECODERS[name](F.col(name))


def undecoded_text(name: str) -> Column:
    """The text of a literal column that didn't decode on import."""
    return F.try_element_at(F.col(UNDECODED), F.lit(name))


def undecodable(products: DataFrame, name: str) -> Column:
    """True where a literal column has a text that doesn't decode."""
    if is_typed(products, name):
        return undecoded_text(name).isNotNull()
    return decode_failed(F.col(name), decoded(products, name))


def root_category(categories: Column) -> Column:
    """First string of the first path of decoded categories; NULL when absent or empty."""
    return F.nullif(F.get(F.get(categories, 0), 0), F.lit(""))


def first_entry(decoded_map: Column) -> Column:
    """First (key, value) entry of a decoded map in text order, as a struct."""
    return F.get(F.map_entries(decoded_map), 0)


def referenced_ids(related_text: Column) -> Column:
    """All single-quoted id runs in raw related text, in text order."""
    return F.regexp_extract_all(related_text, F.lit(REFERENCED_ID_PATTERN), 1)


def related_ids(products: DataFrame) -> Column:
    """``referenced_ids`` of a raw catalog; in an imported one, the listed ids of the same form."""
    if not is_typed(products, "related"):
        return referenced_ids(F.col("related"))
    listed = F.filter(F.flatten(F.map_values("related")), lambda i: i.rlike(r"^[A-Z0-9]+\z"))
    return F.coalesce(listed, referenced_ids(undecoded_text("related")))


def decode_failed(text: Column, decoded: Column) -> Column:
    """True where a non-null text did not decode."""
    return text.isNotNull() & decoded.isNull()
