"""Warehouse normalisation rules for symbols, stored text, line-item names and quarter labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column

_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def normalize_symbol(text: ColumnOrName) -> Column:
    """Uppercase a symbol and trim surrounding spaces for matching. Tabs are not trimmed."""
    return F.upper(F.trim(text))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or only spaces. The result is never null."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase text for storage and convert empty strings to null, without trimming."""
    return F.lower(F.nullif(as_column(text), F.lit("")))


def to_metric_name(line_item: ColumnOrName, upper_case: bool = False) -> Column:
    """Convert a line item to a column name: normalise case and replace spaces with underscores."""
    cased = F.upper(line_item) if upper_case else F.lower(line_item)
    return F.replace(cased, F.lit(" "), F.lit("_"))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is malformed or invalid."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
