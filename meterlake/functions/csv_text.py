"""Parse individual CSV lines with strict RFC 4180 quoting.

`from_csv` needs the column count up front and silently repairs malformed quoting. Each delivered
file has its own header, and its malformed lines must be detected and quarantined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.cells import is_full_match

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_FIELD_PATTERN = r'[^",]*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|{_UNQUOTED_FIELD_PATTERN})'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_FIELD_AFTER_COMMA_PATTERN = (
    rf',"?+((?<="){_QUOTED_CONTENT_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"?+'
)


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes. Return null if quoting is malformed.

    Quotes within a field remain doubled: call `unescape` on the fields you use.
    """
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA_PATTERN), 1
    )
    # Many exports quote every field. Skip the regex unless a field contains a quote or a comma.
    unquoted = F.replace(line, F.lit('"'))
    all_quoted = F.concat(
        F.lit('"'), F.replace(unquoted, F.lit(","), F.lit('","')), F.lit('"')
    )
    return (
        F.when(~line.contains('"'), F.split(line, ","))
        .when(line == all_quoted, F.split(unquoted, ","))
        .when(is_full_match(line, _RECORD_PATTERN), quoted_fields)
    )


def unescape(field: Column) -> Column:
    return F.replace(field, F.lit('""'), F.lit('"'))


def parse_header_names(line: Column) -> Column:
    """Return a header's trimmed, lowercased column names, or null if its quoting is malformed."""
    fields = split_fields(F.regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", ""))
    return F.transform(
        fields,
        lambda field: F.lower(
            F.regexp_replace(unescape(field), r"(?U)\A\s+|\s+\z", "")
        ),
    )
