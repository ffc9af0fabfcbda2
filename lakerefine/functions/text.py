"""Scalar text functions, each a single Spark built-in that stays inside codegen."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_col(c: ColumnOrName) -> Column:
    """A column from a column or a column name."""
    return F.col(c) if isinstance(c, str) else c


def str_prefix(c: ColumnOrName, n: int) -> Column:
    """First ``n`` characters (code points)."""
    return F.substring(as_col(c), 1, n)


def regex_group(c: ColumnOrName, pattern: str, i: int) -> Column:
    """Group ``i`` of the first match of ``pattern``; '' when nothing matches, NULL on NULL."""
    return F.regexp_extract(as_col(c), pattern, i)


def str_concat(*cols: ColumnOrName) -> Column:
    """Concatenation that is NULL as soon as one part is NULL."""
    return F.concat(*[as_col(c) for c in cols])


def str_split(c: ColumnOrName, pattern: str) -> Column:
    """Split on a regular expression, keeping empty trailing parts."""
    return F.split(as_col(c), pattern, -1)


def str_lower(c: ColumnOrName) -> Column:
    """Unicode lower-casing."""
    return F.lower(as_col(c))


def array_item(c: ColumnOrName, i: int) -> Column:
    """Zero-based array element, NULL when out of range (never an error)."""
    return F.get(as_col(c), i)


def map_values(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace whole values through ``mapping``; an unmatched value stays as it is."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    col = as_col(c)
    return F.coalesce(F.try_element_at(lookup, col), col)


def null_test(c: ColumnOrName) -> Column:
    """True only for NULL; an empty string is a value."""
    return as_col(c).isNull()


def flag_is_false(c: ColumnOrName) -> Column:
    """True where a boolean flag is false; NULL stays NULL."""
    return ~as_col(c)


def case_when(cond: Column, then: ColumnOrName, otherwise: ColumnOrName | None = None) -> Column:
    """Conditional value; NULL where ``cond`` is not true and no ``otherwise`` is given."""
    expr = F.when(cond, as_col(then) if isinstance(then, Column) else F.lit(then))
    if otherwise is None:
        return expr
    return expr.otherwise(as_col(otherwise) if isinstance(otherwise, Column) else F.lit(otherwise))


def parse_double(c: ColumnOrName) -> Column:
    """Text to double; NULL unless it is a decimal number: a cast alone also takes ``NaN``, ``Inf`` and ``5f``."""
    number = as_col(c)
    return F.when(number.rlike(r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"), number.try_cast("double"))


def squeeze_spaces(c: ColumnOrName) -> Column:
    """Collapse each run of Unicode white space (no-break space included) into one space
    and trim the ends."""
    return F.trim(F.regexp_replace(as_col(c), r"(?U)\s+", " "))
