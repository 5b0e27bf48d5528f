"""String column helpers: white space, secrets in messages, object names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Java and RE2 regular expressions both define \s, minus vertical tab.
_WS = "[ \\t\\n\\r\\f]"

# A password in a connection string or message: the text after "password=" up to the
# next ';', white space or the end of the text.
PASSWORD_VALUE = "(?i)(password=)[^;\\s]*"

PASSWORD_TEXT = "(?i)password=([^;\\s]+)"

MASK = "***"
MESSAGE_LIMIT = 500


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")


def collapse_ws(c: Column) -> Column:
    """Strip, then turn every inner run of white space into one space."""
    return F.regexp_replace(strip_ws(c), f"{_WS}+", " ")


def blank_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def scrub_secrets(c: Column, secrets: list[str] | None = None) -> Column:
    """Mask password values and any of the given secret strings, wherever they stand.

    A value found after ``password=`` is a secret in the rest of the text too.
    """
    # Known secrets first: one that holds a ';' would otherwise be masked in part only.
    for s in sorted(secrets or [], key=len, reverse=True):
        if s:
            c = F.replace(c, F.lit(s), F.lit(MASK))
    # The longest first, as one value may be part of another.
    values = F.sort_array(F.transform(F.regexp_extract_all(c, F.lit(PASSWORD_TEXT), F.lit(1)), lambda v: F.struct(
        F.length(v).alias("length"), v.alias("value"))), asc=False)
    c = F.aggregate(F.filter(values, lambda v: v["value"] != MASK), c, lambda text, v: F.replace(
        text, v["value"], F.lit(MASK)))
    return F.regexp_replace(c, PASSWORD_VALUE, f"$1{MASK}")


def scrub_message(c: Column, secrets: list[str] | None = None) -> Column:
    """Scrub secrets, then keep the first 500 characters."""
    return F.substring(scrub_secrets(c, secrets), 1, MESSAGE_LIMIT)


def scrub_message_text(text: str | None, secrets: list[str] | None = None) -> str | None:
    """The same rule for one message held on the driver (run records)."""
    import re
    if text is None:
        return None
    for s in sorted(secrets or [], key=len, reverse=True):
        if s:
            text = text.replace(s, MASK)
    for s in sorted(set(re.findall(PASSWORD_TEXT, text)) - {MASK}, key=len, reverse=True):
        text = text.replace(s, MASK)
    return re.sub(r"(?i)(password=)[^;\s]*", lambda m: m.group(1) + MASK, text)[:MESSAGE_LIMIT]


def base_name(key: Column) -> Column:
    """Text after the last '/' of an object key."""
    return F.substring_index(key, "/", -1)


def stem(name: Column) -> Column:
    """A file name up to its first '.', or all of it when it has none."""
    return F.substring_index(name, ".", 1)


def parent_folder(key: Column) -> Column:
    """An object key up to its last '/'."""
    return F.regexp_extract(key, "^(.*)/[^/]*$", 1)


def host_of(host_port: Column) -> Column:
    """``host:port`` up to its first ':'; null stays null."""
    return F.substring_index(host_port, ":", 1)
