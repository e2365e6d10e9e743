"""Parsing of payload text: durations, counts, timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 duration: optional sign, 'P', optional days, then an optional 'T'
# part with hours, minutes and seconds (seconds may carry a fraction).
ISO_DURATION_PATTERN = r"^([+-]?)P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:\.(\d+))?S)?)?\z"
# A plain optionally signed decimal integer, nothing else (no spaces).
PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Photo-platform publish time: local time with milliseconds and a literal Z.
POST_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
# Crawl and publish texts: local time, optional fraction, optional literal Z.
ISO_LOCAL_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?Z?\z"


def _blank(text: Column) -> Column:
    return text.isNull() | text.rlike(r"^\s*$")


def is_blank(text: Column) -> Column:
    """Null, empty or white space only."""
    return _blank(text)


def iso_duration_seconds(text: Column) -> Column:
    """Whole seconds of an ISO-8601 duration text (a day is 86400 s).

    Fractions are dropped toward zero.  Null, blank, a bare 'P' or 'PT', a
    dangling 'T', lower-case letters or any other text give null; so does a
    value that does not fit an int.
    """
    ok = (text.rlike(ISO_DURATION_PATTERN) & ~text.rlike(r"T\z") & ~text.rlike(r"^[+-]?P\z"))

    def part(i: int) -> Column:
        digits = F.regexp_extract(text, ISO_DURATION_PATTERN, i)
        return F.when(digits == F.lit(""), F.lit(0).cast("decimal(38,0)")).otherwise(
            digits.try_cast("decimal(38,0)"))

    total = part(2) * 86400 + part(3) * 3600 + part(4) * 60 + part(5)
    signed = F.when(F.regexp_extract(text, ISO_DURATION_PATTERN, 1) == F.lit("-"), -total).otherwise(total)
    return F.when(ok, signed.try_cast("int"))


def safe_count(text: Column) -> Column:
    """A count text as a long: only an optional sign and digits that fit; else 0."""
    return F.when(text.rlike(PLAIN_INTEGER_PATTERN),
                  F.coalesce(text.try_cast("bigint"), F.lit(0).cast("bigint"))).otherwise(
        F.lit(0).cast("bigint"))


def local_timestamp(text: Column, pattern: str = ISO_LOCAL_PATTERN) -> Column:
    """ISO local time text (optional .SSS, optional Z) as a timestamp without zone."""
    body = F.regexp_replace(text, r"Z\z", "")
    return F.when(text.rlike(pattern), body.try_cast("timestamp_ntz"))


def post_timestamp(text: Column) -> Column:
    """Publish time only in the form yyyy-MM-ddTHH:mm:ss.SSSZ, as local time."""
    return local_timestamp(text, r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z")


def round_half_up_int(x: Column) -> Column:
    """Round half up to a whole number (null stays null)."""
    return F.floor(x + F.lit(0.5)).cast("int")
