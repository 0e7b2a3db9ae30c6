"""Text cleaning and anonymization helpers."""

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, nullif, sha2, trim

# The characters with the Unicode property White_Space, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
EMPTY_EMAIL_HASH = hashlib.sha256(b"").hexdigest()


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return trim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def clean_cell(text: Column | str) -> Column:
    """Trim a spreadsheet cell, returning null if it is blank."""
    return null_if_empty(strip(text))


def email_hash(email: Column | str) -> Column:
    """Return the SHA-256 hash of a trimmed, lowercased email address."""
    return sha2(lower(strip(email)), 256)


def identifies_buyer(hash_col: str = "customer_email_hash") -> Column:
    """Check that an email hash comes from a non-null, non-blank address."""
    return col(hash_col) != EMPTY_EMAIL_HASH


def contains_any(text: Column, substrings: tuple[str, ...]) -> Column:
    """Check whether `text` contains any of the substrings, ignoring word boundaries."""
    has_match = text.contains(substrings[0])
    for substring in substrings[1:]:
        has_match |= text.contains(substring)
    return has_match
