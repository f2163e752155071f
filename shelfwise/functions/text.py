"""String expressions for custom fields, report headers and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, nullif, trim, upper, when

# Templates for the report's five-line column headers: document number, order date, ETA, ETD and
# container size. Quote headers have no colon before the container size.
ORDER_CAPTION = "{}\n Ordr Dt:{}\n ETA:{}\n ETD:{}\n Cont. Size:{}"
QUOTE_CAPTION = "{}\n Ordr Dt:{}\n ETA:{}\n ETD:{}\n Cont. Size{}"


def as_text(value: Column) -> Column:
    """Cast to string, rendering null as ``None``."""
    return coalesce(value.cast("string"), lit("None"))


def custom_value(wrapper: Column, default: str = "") -> Column:
    """Return a custom field's value, or ``default`` if the field is absent. Nulls are preserved."""
    return when(wrapper.isNull(), default).otherwise(wrapper["value"])


def has_letters(text: Column) -> Column:
    """Return whether the text contains an ASCII letter."""
    return text.rlike("[A-Za-z]")


def folded(text: Column) -> Column:
    """Trim and uppercase the text so that inconsistently formatted values match."""
    return upper(trim(text))


def normalize_container_size(ship_via: Column) -> Column:
    """Normalize a free-text shipping method, returning ``UNKNOWN`` if it is null or blank."""
    return coalesce(nullif(folded(ship_via), lit("")), lit("UNKNOWN"))


def order_label(
    number: Column, comment: Column, promised: Column, memo: Column, ship_via: Column
) -> Column:
    """Build a purchase order's column header, rendering null fields as ``None``."""
    return _fill_template(
        ORDER_CAPTION, *map(as_text, (number, comment, promised, memo, ship_via))
    )


def quote_label(
    invoice_no: Column,
    comment: Column,
    promised: Column,
    memo: Column,
    ship_via: Column,
) -> Column:
    """Build a quote's column header, which also serves as its key. Null if any field is null."""
    return _fill_template(QUOTE_CAPTION, invoice_no, comment, promised, memo, ship_via)


def _fill_template(template: str, *values: Column) -> Column:
    prefix, *literals = template.split("{}")
    parts = [lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [value, lit(literal)]
    return concat(*parts)
