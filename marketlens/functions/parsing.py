"""Parsers for the text fields of raw exports, payloads and appended CSV lines.

Each returns NULL instead of failing, so a bad value never stops a job; callers
decide whether to drop, quarantine or keep such rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.util import as_col

# Strict decimal-number text: integers, decimals and scientific notation.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Timestamp text as written by the comment collector: a space or 'T' between
# date and time, optional fraction of a second.
LOAD_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"

# Date layouts seen in appended comment files, tried in this order.
COMMENT_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "yyyy/MM/dd", "yyyyMMdd")


def file_stem_symbol(file_name) -> Column:
    """Symbol of a quote export: the file name without its final '.csv', lower-cased."""
    return F.lower(F.regexp_replace(as_col(file_name), r"\.csv$", ""))


def parse_dashed_date(text) -> Column:
    """Export dates such as '2024- 12- 31': all spaces removed, then yyyy-MM-dd."""
    return F.try_to_date(F.regexp_replace(as_col(text), " ", ""), "yyyy-MM-dd")


def parse_number(text) -> Column:
    """Export prices such as '2,655.28' as double; '-', 'NaN', '12d' and other junk become NULL."""
    return _plain_number(F.regexp_replace(as_col(text), ",", ""))


def parse_percent(text, drop_commas: bool = True) -> Column:
    """Percent text such as '-1.81%' as the number -1.81."""
    c = F.regexp_replace(as_col(text), "%", "")
    if drop_commas:
        c = F.regexp_replace(c, ",", "")
    return _plain_number(c)


# What the letter behind a traded volume stands for.
VOLUME_UNITS = {"K": 1e3, "M": 1e6, "B": 1e9}


def parse_volume(text) -> Column:
    """Traded volume such as '460.09M' or '12,500' as a number; '-' and other text become NULL."""
    plain = F.trim(F.regexp_replace(as_col(text), ",", ""))
    unit = F.substring(plain, -1, 1)
    scaled = F.coalesce(*[F.when(unit == letter, _plain_number(F.regexp_replace(plain, ".$", "")) * size) for letter, size in VOLUME_UNITS.items()])
    return F.when(unit.isin(list(VOLUME_UNITS)), scaled).otherwise(_plain_number(plain))


def lower_each(text) -> Column:
    """Lower case, one character for one: a capital I with a dot becomes 'i', and every capital sigma a plain one."""
    # Texts without these two are searched as bytes; translate would look up every character.
    return F.lower(F.replace(F.replace(as_col(text), F.lit("\u0130"), F.lit("i")), F.lit("\u03a3"), F.lit("\u03c3")))


def _plain_number(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_amount(text) -> Column:
    """Statement amounts (text) as double.

    Integers, decimals and scientific notation such as '1.9511E+11' are read;
    'None', '-' and any other text become NULL.
    """
    return _plain_number(as_col(text))


def parse_first_date(text, formats=COMMENT_DATE_FORMATS) -> Column:
    """The first of ``formats`` that reads ``text`` as a real date, else NULL."""
    c = as_col(text)
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def parse_first_timestamp(text, formats=COMMENT_DATE_FORMATS) -> Column:
    """Date and time of day, without a time zone; the date is in the first of ``formats`` that fits.

    A blank or a 'T' stands between the two; seconds and their fraction may be missing,
    and so may the whole time of day, which then is midnight.
    """
    parts = F.split(F.trim(F.regexp_replace(as_col(text), r"^(\S*[0-9])T([0-9])", "$1 $2")), " +", 2)
    day, time = parse_first_date(parts[0], formats), F.coalesce(F.get(parts, F.lit(1)), F.lit("00:00:00"))
    complete = F.when(time.rlike(r"^[0-9]{1,2}:[0-9]{2}$"), F.concat(time, F.lit(":00"))).when(time.rlike(r"^[0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"), time)
    return F.concat(day.cast("string"), F.lit(" "), complete).try_cast("timestamp_ntz")


def parse_load_timestamp(text) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.ffffff]' or with 'T', as a timestamp without time zone."""
    c = as_col(text)
    return F.when(c.rlike(LOAD_TS_PATTERN), c.try_cast("timestamp_ntz"))


def utc_date_of_epoch(seconds) -> Column:
    """Calendar date in UTC of epoch seconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(as_col(seconds) / F.lit(86400)).cast("int"))
