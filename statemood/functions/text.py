"""Text normalisation and tokenisation as Column expressions.

Unicode NFKC has no Spark SQL built-in, so texts with characters beyond ASCII go
through an Arrow-batched pandas UDF; ASCII texts only need ``lower``.  Everything after it --
splitting, stripping punctuation, lexicon lookups -- stays JVM-side in
higher-order array functions so it is code-generated with the rest of the
stage.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _unicode_nfkc_lower(text: pd.Series) -> pd.Series:
    return text.astype("object").str.normalize("NFKC").str.lower() if text.notna().any() else text


def nfkc_lower(text: Column) -> Column:
    """NFKC-normalise, then lower-case (Python's full Unicode case mapping)."""
    beyond_ascii = F.octet_length(text) > F.char_length(text)
    return F.coalesce(_unicode_nfkc_lower(F.when(beyond_ascii, text)), F.lower(text))


# Characters kept at the ends of a token: letters, digits and the apostrophe.
EDGE_JUNK = r"^[^\p{L}\p{N}']+|[^\p{L}\p{N}']+$"
# White space as Python's str.split() sees it (Unicode spaces and separators).
WHITESPACE = r"[\x1c-\x1f\p{IsWhite_Space}]+"


def split_pieces(normalised: Column) -> Column:
    """Split on white space, dropping the empty pieces of leading/trailing runs."""
    return F.filter(F.split(normalised, WHITESPACE), lambda p: p != F.lit(""))


def strip_edges(piece: Column) -> Column:
    """Remove leading and trailing characters other than letters, digits, apostrophes."""
    return F.regexp_replace(piece, EDGE_JUNK, "")


def whole_json(line: Column) -> Column:
    """The line as a VARIANT under the name ``r``, or null unless all of it is one JSON value.

    The parser stops at the end of a value and does not look at what follows.  More text
    could only go unnoticed behind a bracket that closes what the line is put in,
    and no bracket closes both an array and an object.
    """
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    return F.when(alone, F.try_parse_json(F.concat(F.lit('{"r":'), line, F.lit("}"))))
