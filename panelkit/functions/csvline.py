"""Split one CSV record into its fields inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field with its leading comma: a double-quoted run (quotes doubled inside) or an
# unquoted run without commas. Possessive, so that long fields need no stack.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def csv_fields(line) -> Column:
    """array<string> of the fields of a CSV line.

    Quoted fields lose their quotes and doubled quotes become one; commas inside
    quotes stay in the field. Empty fields are null, as CSV readers load them.
    """
    line = F.col(line) if isinstance(line, str) else line
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))

    def clean(tok: Column) -> Column:
        unquoted = F.regexp_replace(F.regexp_replace(tok, r'^"|"$', ""), '""', '"')
        value = F.when(F.startswith(tok, F.lit('"')), unquoted).otherwise(tok)
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)

    return F.transform(tokens, clean)
