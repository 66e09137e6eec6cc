"""Column functions that turn wiki storage markup into one line of text.

Cleaning is split into its three passes so that each can be checked on its
own: markup stripping and whitespace folding are JVM regular expressions that
stay inside whole-stage code generation; entity decoding is the one step Spark
has no built-in for, so it runs the standard library's HTML5 decoder in
Arrow batches.
"""

from __future__ import annotations

import html

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Characters that count as whitespace, as a regex class: the characters for
# which Python's str.isspace() is true, written so that Java and RE2 read it
# the same way. Java's own \s knows only six of them.
WS = (r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
      r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

# Block and line-break tags that end a run of text (closing tags of these
# elements, and <br>), the list-item opener, and any other tag.
_BREAK_TAGS = (r"(?i)<br" + WS + r"*/?>"
               r"|</(?:p|div|h[1-6]|li|tr|table|blockquote|td|th)>")
_LIST_ITEM = r"(?i)<li[^>]*>"
_ANY_TAG = r"<[^>]+>"

# Words are maximal runs of characters other than space, tab, CR and LF.
WORD = r"[^ \t\r\n]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_markup(c) -> Column:
    """Replace tags with spaces and list-item openers with ``- ``.

    Text between tags, including script and style bodies and entity
    references, is kept as it is. Null stays null.
    """
    out = F.regexp_replace(_col(c), _BREAK_TAGS, " ")
    out = F.regexp_replace(out, _LIST_ITEM, "- ")
    return F.regexp_replace(out, _ANY_TAG, " ")


def _unescape_batch(texts: pa.Array) -> pa.Array:
    # Only texts with an ampersand become Python strings.
    found = pc.fill_null(pc.match_substring(texts, "&"), False)
    decoded = pa.array([html.unescape(t.as_py()) for t in texts.filter(found)], texts.type)
    return pc.replace_with_mask(texts, found, decoded)


_UDFS: dict = {}


def _unescape_udf():
    if "unescape" not in _UDFS:
        _UDFS["unescape"] = arrow_udf(_unescape_batch, "string")
    return _UDFS["unescape"]


def decode_entities(c) -> Column:
    """Decode HTML character references once, by the HTML5 rules for text.

    Named references (including legacy names valid without ``;``), decimal
    and hexadecimal references are decoded; the result is not decoded again.
    Null stays null.
    """
    return _unescape_udf()(_col(c))


def normalize_whitespace(c) -> Column:
    """Fold whitespace runs, tabs, LFs and no-break spaces to one space, then
    drop one whitespace character at each end. Null stays null."""
    out = F.regexp_replace(_col(c), WS + r"{2,}|[\t\n\x{a0}]", " ")
    return F.regexp_replace(out, "^" + WS + "|" + WS + r"\z", "")


def storage_to_text(c) -> Column:
    """Storage-format XHTML to one line of plain text; null or empty gives ''."""
    src = _col(c)
    text = normalize_whitespace(decode_entities(strip_markup(src)))
    return F.when(src.isNull() | (src == ""), F.lit("")).otherwise(text)


def strip_ws(c) -> Column:
    """Remove all leading and trailing whitespace characters."""
    return F.regexp_replace(_col(c), "^" + WS + "+|" + WS + r"+\z", "")


def words(c) -> Column:
    """The words of a text as an array; null text has none."""
    return F.coalesce(F.regexp_extract_all(_col(c), F.lit(WORD), 0),
                      F.array().cast("array<string>"))
