"""Column expressions for cleaning, tokenizing and parsing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitide.functions import ColumnOrName, column

# Punctuation preserved by clean_text, in addition to letters, numbers and the ASCII space.
ALLOWED_PUNCTUATION = "./[]:(),;{}-_=+$%*"

_DISALLOWED_CHARS_PATTERN = (
    r"[^\p{L}\p{N} " + "".join("\\" + char for char in ALLOWED_PUNCTUATION) + "]+"
)
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def is_non_empty(text: ColumnOrName) -> Column:
    """Return whether the text is neither null nor empty. The result is never null."""
    return column(text).isNotNull() & (column(text) != "")


def clean_text(text: ColumnOrName, fix_newlines: bool = False) -> Column:
    """Normalize free text to letters, numbers, single spaces and :data:`ALLOWED_PUNCTUATION`.

    The catalogue's established rule replaces the literal sequences ``/n`` and ``/r`` with a space
    and removes actual line breaks, concatenating the adjacent words. ``fix_newlines`` replaces
    actual line breaks with a space instead and leaves those sequences unchanged.
    """
    spaced = F.regexp_replace(text, r"[\n\r]" if fix_newlines else "/[nr]", " ")
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(spaced, _DISALLOWED_CHARS_PATTERN, ""), " {2,}", " "
        )
    )


def slug(text: ColumnOrName) -> Column:
    """Clean and lowercase the text, replacing spaces with hyphens."""
    return F.translate(F.lower(clean_text(text)), " ", "-")


def says_true(text: ColumnOrName, strip: bool = False) -> Column:
    """Return whether the text is ``true``, ignoring case and optionally stripping whitespace."""
    if strip:
        text = F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")
    return F.lower(text).eqNullSafe("true")


def words(text: ColumnOrName) -> Column:
    """Split the text into lowercase alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def plain_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal like ``-79.38`` as a double. Exponents, spaces, commas, etc. yield null."""
    text = column(text)
    return F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into any number of fields, unquoting but not trimming them."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(
            field
        )

    terminated = F.concat(line, F.lit(","))
    return F.transform(
        F.regexp_extract_all(terminated, F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*),")),
        unquote,
    )
