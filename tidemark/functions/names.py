"""Name handling for sign-ups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it: ASCII controls \t \n \v \f \r,
# the separators \x1c-\x1f, space, NEL, no-break space, Ogham space, the en/em space block,
# line and paragraph separators, narrow no-break space, math space, ideographic space.
WHITE_SPACE_CLASS = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
TOKEN_PATTERN = "[^" + WHITE_SPACE_CLASS + "]+"


def name_tokens(full_name: Column) -> Column:
    """Maximal runs of non-white-space characters, in order."""
    return F.regexp_extract_all(full_name, F.lit(TOKEN_PATTERN), 0)


def split_full_name(full_name: Column) -> tuple[Column, Column]:
    """First and second tokens; a missing token is null, as is everything for a blank name."""
    tokens = name_tokens(full_name)
    return F.get(tokens, 0), F.get(tokens, 1)
