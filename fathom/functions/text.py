"""Text expressions: trimming, cleansing, segment splitting and word tokens.

Everything is built from native Spark expressions (``split``, ``regexp_*``,
higher-order array functions), so text work runs in the JVM with no Python
round trip per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters U+0000 to U+0020 that a classic string trim strips from
#: both ends (space and every control character below it).
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

#: Paragraph separator between review segments.
SEGMENT_SEPARATOR = "<br /><br />"

#: Symbols the alternative review cleanser masks: these single characters,
#: plus the whole range from '.' (U+002E) to '^' (U+005E), which takes in
#: '/', the digits and the capitals A-Z.
MASK_SYMBOLS = "$&+,:;=?@#|'<>*()%!"
MASK_RANGE = (".", "^")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends; other Unicode spaces stay."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def letters_only(c: Column | str) -> Column:
    """Delete every character other than ASCII a-z and A-Z, spaces included."""
    return F.regexp_replace(_col(c), r"[^a-zA-Z]", "")


def mask_symbols(c: Column | str) -> Column:
    """Replace each maximal run of masked symbols with a single ``_``."""
    chars = "".join("\\" + ch for ch in MASK_SYMBOLS)
    lo, hi = MASK_RANGE
    pattern = f"[{chars}\\{lo}-\\{hi}]+"
    return F.regexp_replace(_col(c), pattern, "_")


def split_keep_leading(c: Column | str, separator: str) -> Column:
    """Split on a literal separator, dropping trailing empty pieces.

    An empty text gives one empty piece, and a text made only of separators
    gives none.  Leading and inner empty pieces are kept.
    """
    c = _col(c)
    pieces = F.split(c, "\\Q" + separator + "\\E", -1)
    last = F.array_max(F.transform(pieces, lambda x, i: F.when(x != "", i).otherwise(-1)))
    return (F.when(c == "", F.array(F.lit("")))
            .when(last < 0, F.array().cast("array<string>"))
            .otherwise(F.slice(pieces, 1, last + 1)))


def explode_segments(df: DataFrame, id_col: str = "line_id", value_col: str = "value",
                     separator: str = SEGMENT_SEPARATOR) -> DataFrame:
    """One row per trimmed segment: ``id_col``, ``pos`` (0-based) and ``segment``."""
    pieces = split_keep_leading(value_col, separator)
    return (df.select(F.col(id_col), F.posexplode(pieces).alias("pos", "piece"))
              .select(id_col, F.col("pos").cast("int").alias("pos"),
                      trim_control("piece").alias("segment")))


def keyword_text(c: Column | str) -> Column:
    """Keep ASCII letters and the white space characters, then lower-case."""
    return F.lower(F.regexp_replace(_col(c), "[^a-zA-Z \\t\\n\\x0B\\f\\r]", ""))


def explode_keywords(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalized words of each line, one row per word occurrence.

    Lines are normalized with :func:`keyword_text`; lines left blank are
    dropped; each line is cut at every single space and pieces without a
    letter are dropped.  Other pieces stay as they are (a tab inside a piece
    is kept).
    """
    # Explode, then filter rows: a row filter runs in generated code, where a
    # lambda over the array would be interpreted.
    pieces = df.select(*keep, F.explode(F.split(keyword_text(value_col), " ", -1)).alias("word"))
    return pieces.where(F.col("word").rlike("[a-z]"))
