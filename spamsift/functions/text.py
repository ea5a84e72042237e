"""Column expressions for the message text rules.

All rules are built-in Spark SQL expressions, so they run inside whole-stage
code generation with no Python in the row path.

Rules, in the order a landed line goes through them:

1. The line is split at its *first* tab; later tabs stay in the message.
   A line without a tab cannot be used.
2. Label and message are trimmed of every character U+0000..U+0020 at both
   ends (the JVM ``String.trim`` rule, wider than SQL ``trim``).
3. The label maps case-sensitively: ``ham`` 0, ``spam`` 1, anything else -1.
4. The message is lower-cased, split at every single space (empty pieces
   kept), and each piece loses every character that is not an ASCII letter or
   digit.  Punctuation is deleted, not treated as a separator, so
   ``well...done`` becomes ``welldone``; pieces that become empty stay as
   empty-string tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters trimmed from both ends of labels and messages: U+0000..U+0020.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

#: ASCII characters that cleaning deletes, apart from the space.
ASCII_JUNK = "".join(chr(code) for code in range(0x80) if not chr(code).isalnum() and chr(code) != " ")

HAM, SPAM, UNKNOWN = 0, 1, -1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tab_position(value) -> Column:
    """1-based position of the first tab, 0 when there is none."""
    return F.instr(_col(value), "\t")


def has_tab(value) -> Column:
    return tab_position(value) > 0


def label_part(value) -> Column:
    """Untouched text before the first tab; null when the line has no tab."""
    v = _col(value)
    return F.when(has_tab(v), F.substring_index(v, "\t", 1))


def text_part(value) -> Column:
    """Untouched text after the first tab (later tabs kept); null without a tab."""
    v = _col(value)
    return F.when(has_tab(v), F.substr(v, tab_position(v) + F.lit(1)))


def trim_control(text) -> Column:
    """Remove characters U+0000..U+0020 from both ends."""
    return F.btrim(_col(text), F.lit(CONTROL_AND_SPACE))


def label_name(value) -> Column:
    return trim_control(label_part(value))


def encode_label(name) -> Column:
    """``ham`` 0, ``spam`` 1, anything else (including null) -1; case matters."""
    n = _col(name)
    return (F.when(n == F.lit("ham"), F.lit(HAM))
            .when(n == F.lit("spam"), F.lit(SPAM))
            .otherwise(F.lit(UNKNOWN))).cast("int")


def normalize_text(text) -> Column:
    """Trim control characters and spaces at both ends, then lower-case."""
    return F.lower(trim_control(text))


def split_pieces(normalized) -> Column:
    """Split at every single space, keeping empty pieces (``''`` gives ``['']``)."""
    return F.split(_col(normalized), " ", -1)


def _delete_junk(text, junk: str) -> Column:
    """Delete these ASCII characters and all others outside ASCII.

    One pattern for both takes several times as long as a table of the ASCII characters and a single range.
    """
    return F.regexp_replace(F.translate(_col(text), junk, ""), r"[^\x00-\x7F]+", "")


def clean_piece(piece) -> Column:
    """Delete every character that is not an ASCII letter or digit."""
    return _delete_junk(piece, ASCII_JUNK + " ")


def clean_tokens(normalized) -> Column:
    """Tokens of a normalized message.

    Deleting everything except ASCII letters, digits and the space first and
    splitting afterwards gives exactly the per-piece cleaning, without a lambda
    per piece.
    """
    return F.split(_delete_junk(normalized, ASCII_JUNK), " ", -1)


def message_tokens(raw_text) -> Column:
    """Raw message text to cleaned tokens; null text gives no tokens."""
    return F.coalesce(clean_tokens(normalize_text(raw_text)), F.array().cast("array<string>"))


def hour_start(ts) -> Column:
    """Start of the UTC hour of a timestamp, independent of the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
