"""Text rendering used by the loaders and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def location_slug(location: Column) -> Column:
    """Lower-case a place name and turn every space and hyphen into '_'.

    Accents and other punctuation stay, nothing is trimmed or collapsed. Each character is lowered by itself: as part
    of a word, a capital sigma at the end would take its final form.
    """
    each = F.array_join(F.transform(F.split(location, ""), F.lower), "")
    return F.translate(F.when(location.contains("\u03a3"), each).otherwise(F.lower(location)), " -", "__")


def format_lap_time(micros: Column) -> Column:
    """Microseconds as 'H:MM:SS', plus '.ffffff' unless the seconds are whole."""
    us = micros.cast("long")
    whole = F.format_string(
        "%d:%02d:%02d",
        F.floor(us / F.lit(3_600_000_000)),
        F.pmod(F.floor(us / F.lit(60_000_000)), F.lit(60)),
        F.pmod(F.floor(us / F.lit(1_000_000)), F.lit(60)),
    )
    frac = F.pmod(us, F.lit(1_000_000))
    text = F.when(frac == 0, whole).otherwise(F.concat(whole, F.format_string(".%06d", frac)))
    return F.when(us.isNull(), F.lit(None).cast("string")).otherwise(text)


def format_percent(probability: Column) -> Column:
    """Two decimals and a percent sign: 12.5 -> '12.50%'."""
    return F.when(probability.isNull(), F.lit(None).cast("string")).otherwise(
        F.format_string("%.2f%%", probability.cast("double"))
    )


def full_name(given: Column, family: Column) -> Column:
    """Given name, a space, family name; a null part is left out with its space."""
    return F.concat_ws(" ", given, family)


def driver_placeholder(driver_id: Column) -> Column:
    """Given name written for a driver known only by car number."""
    return F.concat(F.lit("Driver_"), driver_id)


def is_missing(value: Column) -> Column:
    """True for null and for NaN."""
    return value.isNull() | F.isnan(value)


def nan_to_null(value: Column) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def whole_number_int(value: Column) -> Column:
    """Text holding a whole number as INT, else null."""
    return F.when(value.rlike(r"^[+-]?[0-9]+$"), value.try_cast("int"))


def iso_date(value: Column) -> Column:
    """'YYYY-MM-DD' text as DATE, null for anything else."""
    return F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(value, "yyyy-MM-dd"))
