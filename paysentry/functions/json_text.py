"""Reading text that must be exactly one JSON object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}


def has_trailing_text(text: Column) -> Column:
    """Whether more than whitespace follows the JSON object that ``text`` starts with.

    Spark's reader stops where the object ends. If the first closing brace is
    also the last character, nothing can follow. Any other text is counted as
    the elements of an array, with and without one more at its end: only a text
    that is one whole element gives two and one.
    """
    ends_at_first_brace = F.instr(text, "}") == F.length(F.rtrim(text, F.lit(" \t\r\n")))
    # The count knows no bare NaN or infinity, so these become 0, once strings are blank.
    bare = F.regexp_replace(text, r"\\.", "x")
    bare = F.regexp_replace(bare, '"[^"]*"', '""')
    bare = F.regexp_replace(bare, "[-+]?(NaN|INF|Infinity)", "0")
    one = F.json_array_length(F.concat(F.lit("["), bare, F.lit("]"))) == 1
    and_one_more = F.json_array_length(F.concat(F.lit("["), bare, F.lit(",0]"))) == 2
    return F.when(ends_at_first_brace, F.lit(False)).otherwise(~F.coalesce(one & and_one_more, F.lit(False)))
