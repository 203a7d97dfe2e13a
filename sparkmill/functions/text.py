"""Word tokens of free text.

A token is a maximal run of Unicode letters, Unicode numbers and '_'.
Everything else separates tokens.  Case, accents and code points are kept
exactly (no folding, no normalisation), so 'x²' stays one token, 'it's'
gives 'it' and 's', and a combining mark splits a word.  The JVM's ``\\W``
is ASCII-only, so the class is spelled out with Unicode properties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between tokens: one or more characters that are not a Unicode
# letter, a Unicode number or an underscore.
TOKEN_BREAK = r"[^\p{L}\p{N}_]+"


def tokens(text: Column) -> Column:
    """Array of the non-empty tokens of ``text``, in order."""
    return F.filter(F.split(text, TOKEN_BREAK, -1), lambda t: t != F.lit(""))
