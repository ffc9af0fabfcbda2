"""Bronze-to-silver cleaning of wish-list snapshots.

Each cleaner is ``DataFrame -> DataFrame``, keeps every row and needs no shuffle, so the
whole chain compiles into the scan's codegen stage. Malformed text never raises: it gives
NULL, or the ``-1.0`` marker for ratings. Columns the cleaners do not know pass through in
place, as the landing tool may add new ones.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.functions.months import PT_MONTHS
from lakerefine.functions.text import (
    ColumnOrName,
    array_item,
    as_col,
    map_values,
    null_test,
    parse_double,
    regex_group,
    str_lower,
    str_split,
)
from lakerefine.functions.time import parse_seconds, parse_ymd

# "<DD> de <month> de <year>": two-digit day, month text up to the next " de ", the rest.
LONG_DATE_PATTERN = r"(\d{2}) de (.*?) de (.*)"
# Restock date: the text between the first " em " and the last full stop.
RESTOCK_TEXT_PATTERN = r" em (.*)\."
# Rating: exactly the first three characters.
RATING_PATTERN = r"^(.{3})"
MISSING_RATING = -1.0

SILVER_APPENDED = ["reference_date", "is_available", "availability_date", "has_sellers", "has_delivery_tax"]


# --- column expressions -------------------------------------------------------------
# Each returns one Column for use anywhere (quarantine flags, parity checks). The
# DataFrame operators below compute the same values through temporary columns so that
# every regular expression runs once per row.

def reference_time(created_at: ColumnOrName, hour_clock: int = 24) -> Column:
    """Capture time from the crawler's text, whole seconds, no zone."""
    return parse_seconds(created_at, hour_clock)


def long_date_parts(text: ColumnOrName) -> Column:
    """``[DD, month text, year text]`` of the first ``DD de <month> de <year>`` match.

    One match of the whole pattern, then a three-way split on " de ": the month is the
    text up to the next " de " and the year is the rest, as the lazy pattern reads them.
    """
    return F.split(F.regexp_extract(as_col(text), LONG_DATE_PATTERN, 0), " de ", 3)


def date_from_parts(parts: Column, day: int, month: int, year: int,
                    months: Mapping[str, str], lower_month: bool) -> Column:
    """A date from ``[day, month, year]``-style parts at the given positions; month names go
    through ``months`` (lower-cased first when ``lower_month``)."""
    m = array_item(parts, month)
    if lower_month:
        m = str_lower(m)
    return parse_ymd(array_item(parts, year), map_values(m, months), array_item(parts, day))


def long_date(text: ColumnOrName, months: Mapping[str, str] = PT_MONTHS) -> Column:
    """Date from free text holding ``DD de <month> de YYYY``; the month must be a
    lower-case name or a number, and the year must end the text."""
    return date_from_parts(long_date_parts(text), 0, 1, 2, months, lower_month=False)


def restock_parts(text: ColumnOrName) -> Column:
    """``[day, month, year, ...]`` from the text between the first " em " and the last
    full stop, split on '/'."""
    return str_split(regex_group(text, RESTOCK_TEXT_PATTERN, 1), "/")


def restock_date(text: ColumnOrName, months: Mapping[str, str] = PT_MONTHS) -> Column:
    """Date from an availability message such as ``Disponível em 20/Novembro/2021.``;
    the month may be in any case, or numeric."""
    return date_from_parts(restock_parts(text), 0, 1, 2, months, lower_month=True)


def rating(text: ColumnOrName, missing: float = MISSING_RATING) -> Column:
    """The first three characters read as a number; otherwise the ``missing`` marker."""
    value = parse_double(regex_group(text, RATING_PATTERN, 1))
    return F.coalesce(value, F.lit(float(missing)))


# --- operators ----------------------------------------------------------------------

def drop_matching(df: DataFrame, fragment: str) -> DataFrame:
    """Drop every column whose name contains ``fragment`` (case-sensitive)."""
    return df.drop(*[c for c in df.columns if fragment in c])


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop by name, ignoring names that are absent."""
    return df.drop(*names)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Append new columns, or replace existing ones in place, from column expressions."""
    return df.withColumns(dict(exprs))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename in place, ignoring names that are absent."""
    return df.withColumnsRenamed(dict(mapping))


def strip_ingest_metadata(df: DataFrame, fragment: str = "_airbyte", id_col: str = "_id") -> DataFrame:
    """Drop the staging document id and the landing tool's metadata columns."""
    return drop_columns(drop_matching(df, fragment), id_col)


def clean_event_time(df: DataFrame, src: str = "createdAt", dst: str = "reference_date",
                     hour_clock: int = 24) -> DataFrame:
    """Append the parsed capture time and drop the source text."""
    return df.withColumn(dst, reference_time(src, hour_clock)).drop(src)


def clean_long_date(df: DataFrame, col: str = "added_date",
                    months: Mapping[str, str] = PT_MONTHS) -> DataFrame:
    """Replace the "added on" text with its date, in place."""
    tmp = f"_{col}_parts"
    return (df.withColumn(tmp, long_date_parts(col))
            .withColumn(col, date_from_parts(F.col(tmp), 0, 1, 2, months, lower_month=False))
            .drop(tmp))


def flag_available(df: DataFrame, src: str = "availability", dst: str = "is_available") -> DataFrame:
    """In stock exactly when there is no availability message."""
    return derive_columns(df, {dst: null_test(src)})


def clean_availability_date(df: DataFrame, src: str = "availability", dst: str = "availability_date",
                            months: Mapping[str, str] = PT_MONTHS) -> DataFrame:
    """Append the announced restock date (NULL when in stock) and drop the message."""
    tmp = f"_{dst}_parts"
    return (df.withColumn(tmp, restock_parts(src))
            .withColumn(dst, date_from_parts(F.col(tmp), 0, 1, 2, months, lower_month=True))
            .drop(tmp, src))


def clean_rating(df: DataFrame, col: str = "review_stars", missing: float = MISSING_RATING) -> DataFrame:
    """Replace the rating text with a double, in place; unknown ratings get ``missing``."""
    return df.withColumn(col, rating(col, missing))


def flag_sellers(df: DataFrame, src: str = "sellers_price", dst: str = "has_sellers") -> DataFrame:
    """True when another seller's price is present (the price is not parsed)."""
    return derive_columns(df, {dst: ~null_test(src)})


def clean_delivery_fee(df: DataFrame, src: str = "delivery_price", flag: str = "has_delivery_tax",
                       dst: str = "delivery_tax_price") -> DataFrame:
    """Flag a shown delivery fee (zero included) and rename the fee in place."""
    return rename_columns(derive_columns(df, {flag: ~null_test(src)}), {src: dst})


def bronze_to_silver(df: DataFrame, hour_clock: int = 24,
                     months: Mapping[str, str] = PT_MONTHS) -> DataFrame:
    """The whole cleaning: one row out per row in, repeats kept.

    Silver keeps bronze's column order with ``added_date`` and ``review_stars`` typed in
    place and ``delivery_price`` renamed ``delivery_tax_price``; it appends
    ``reference_date, is_available, availability_date, has_sellers, has_delivery_tax``.
    """
    return (
        df.transform(strip_ingest_metadata)
        .transform(clean_event_time, hour_clock=hour_clock)
        .transform(clean_long_date, months=months)
        .transform(flag_available)
        .transform(clean_availability_date, months=months)
        .transform(clean_rating)
        .transform(flag_sellers)
        .transform(clean_delivery_fee)
    )


def quarantine_flags(df: DataFrame, keep: tuple[str, ...] = ("_id", "_airbyte_ab_id"),
                     months: Mapping[str, str] = PT_MONTHS) -> DataFrame:
    """Bronze rows whose raw text was present but did not clean, one flag per field.

    Uses the same expressions as :func:`bronze_to_silver`, so a row is flagged exactly
    when silver holds NULL (or the rating marker) for text that was there.
    """
    flags = {
        "bad_created_at": F.col("createdAt").isNotNull() & reference_time("createdAt").isNull(),
        "bad_added_date": F.col("added_date").isNotNull() & long_date("added_date", months).isNull(),
        "bad_availability": F.col("availability").contains(" em ")
        & restock_date("availability", months).isNull(),
        "bad_review_stars": F.col("review_stars").isNotNull()
        & (rating("review_stars") == F.lit(MISSING_RATING)),
    }
    flagged = df.select(*keep, *[F.coalesce(v, F.lit(False)).alias(k) for k, v in flags.items()])
    return flagged.where(" OR ".join(flags))
