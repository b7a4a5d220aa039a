"""HTML as a browser reads it, expressed with Spark string functions.

Portal captures are stored as rendered HTML text.  One pass from left to right
removes comments, scripts and styles (a browser builds no elements from those),
so that a comment mark inside a script, or in an attribute, hides nothing.
Attributes are read in order, and character references are decoded as a browser
does.  Repetitions are possessive: they need no stack, however long a tag is.
"""

from __future__ import annotations

import html
import re
from html.entities import html5

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)"""
_NAME, _EQUALS = r"[^\s/>=][^\s/>=]*+", r"\s*+=\s*+"
#: An attribute: its name, and its value if it has one.
ATTRIBUTE = f"({_NAME})(?:{_EQUALS}({_VALUE})?+)?+"
_ATTRS = rf"(?:[\s/=]++|{_NAME}(?:{_EQUALS}(?:{_VALUE})?+)?+)*+"
ANCHOR_PATTERN = r"(?is)<a(?=[\s>/])(" + _ATTRS + r")>(.*?)(?=</a\s*>|<a[\s>/]|\z)"
#: Comments, scripts and styles; or any other tag, as group 2, which stays.
_HIDDEN_OR_TAG = (r"(?is)<!--(?:-?>|.*?(?:--!?>|\z))|<(script|style)(?=[\s>/])" + _ATTRS + r">.*?(?:</\1\s*>|\z)"
                  r"|(</?[a-z]" + _ATTRS + r">)")
#: A reference by name or number, and the equals sign after it.
_REFERENCE = re.compile(r"&(?:#(?:[0-9]+|[xX][0-9a-fA-F]+);?|([A-Za-z][A-Za-z0-9]*)(;?)(=?))")
WHITESPACE = r"(?U)\s+"


def visible_html(html_col: Column) -> Column:
    """The text with comments, scripts and styles removed."""
    return F.regexp_replace(html_col, _HIDDEN_OR_TAG, "$2")


def _attribute_reference(found: re.Match) -> str:
    """In an attribute, a name without a semicolon counts only if nothing that
    could belong to it follows: ``?a=1&copy=2`` has no copyright sign."""
    name, closed, equals = found.groups()
    if name is None:
        return html.unescape(found[0])
    if closed:
        return html5.get(name + ";", f"&{name};") + equals
    return found[0] if equals else html5.get(name, found[0])


@F.pandas_udf(StringType())
def decode_text(text: pd.Series) -> pd.Series:
    """Text with character references replaced by what they stand for."""
    return text.map(html.unescape, na_action="ignore")


@F.pandas_udf(StringType())
def decode_attribute(value: pd.Series) -> pd.Series:
    """The same for the value of an attribute."""
    return value.map(lambda v: _REFERENCE.sub(_attribute_reference, v), na_action="ignore")


def collapse_whitespace(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, WHITESPACE, " "), r"^ | $", "")


def anchors(html_col: Column) -> Column:
    """Array of ``struct(attrs, inner)`` for each anchor start tag, in document order."""
    visible = visible_html(html_col)
    attrs = F.regexp_extract_all(visible, F.lit(ANCHOR_PATTERN), 1)
    inner = F.regexp_extract_all(visible, F.lit(ANCHOR_PATTERN), 2)
    return F.arrays_zip(attrs.alias("attrs"), inner.alias("inner"))


def href_of(attrs: Column) -> Column:
    """The value of the first href attribute as it is written, or NULL when the tag has none."""
    names = F.transform(F.regexp_extract_all(attrs, F.lit(ATTRIBUTE), 1), F.lower)
    values = F.regexp_extract_all(attrs, F.lit(ATTRIBUTE), 2)
    at = F.array_position(names, "href").cast("int")
    return F.when(at > 0, F.regexp_replace(F.get(values, at - 1), r"""(?s)^(["'])(.*)\1$""", "$2"))


def anchor_text(inner: Column) -> Column:
    """Inner text: tags removed, references decoded, white space collapsed."""
    return collapse_whitespace(decode_text(F.regexp_replace(inner, r"(?s)<[^>]*>", "")))


def element_text_by_id(html_col: Column, element_id: str) -> Column:
    """Text of the first element whose id attribute equals ``element_id`` (inner
    tags removed, references decoded), or NULL when there is none."""
    quoted = "|".join([f'"{element_id}"', f"'{element_id}'", f"{element_id}(?=[\\s/>])"])
    pattern = (r"(?is)<([a-z][a-z0-9]*)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*?[\s/]id\s*=\s*(?:" + quoted + r")"
               r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>(.*?)(?:</\1\s*>|\z)")
    visible = visible_html(html_col)
    inner = F.regexp_replace(F.regexp_extract(visible, pattern, 2), r"(?s)<[^>]*>", "")
    return F.when(visible.rlike(pattern), decode_text(inner))
