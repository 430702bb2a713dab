"""RFC 4180 CSV helpers for record validation and field quoting."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, when

# Reader and writer options for RFC 4180: quotes are escaped by doubling and whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    # Defaults to the NUL character, which the parser would then drop from the data.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches a quoted or unquoted field. Possessive quantifiers keep matching linear in the field length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'


def has_field_count(line: Column, count: int) -> Column:
    """Check that ``line`` has exactly ``count`` well-formed fields. Spark's parser accepts malformed quoting."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{count - 1}}}\z")


def quote_field(text: Column) -> Column:
    """Format ``text`` as a CSV field, quoting it only if it contains a comma, a quote or a line break."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    needs_quotes = (
        text.contains(",")
        | text.contains('"')
        | text.contains("\r")
        | text.contains("\n")
    )
    return when(needs_quotes, quoted).otherwise(text)
