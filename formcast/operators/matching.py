"""Propose stored ids for drivers of live feeds that the crosswalk lacks, by name within a series."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Unicode white space.
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_name(name: str) -> str:
    """A name without case, accents and stray spaces. Letters are lower-cased one by one, so none depends on its neighbours."""
    letters = unicodedata.normalize("NFD", "".join(letter.lower() for letter in name))
    return _SPACES.sub(" ", "".join(c for c in letters if unicodedata.category(c) != "Mn")).strip(" ")


@F.pandas_udf(T.StringType())
def name_key(given: pd.Series, family: pd.Series) -> pd.Series:
    """Key of a full name; null where a part is missing."""
    return pd.Series([None if a is None or b is None else plain_name(f"{a} {b}") for a, b in zip(given, family)], dtype=object)


def match_drivers(entries: DataFrame, lookup: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """external_id, status, stored_id and candidates of every driver in flattened standings ``entries``.

    A driver of the crosswalk is 'mapped'. For the others, candidates are stored drivers outside the crosswalk that share a series and a name
    with one of their entries. A single candidate that no other driver has is 'proposed'; without any the driver is 'unmatched', else 'ambiguous'. So no
    stored id is given twice.
    """
    drivers = entries.where("driver_ext_id is not null").select(F.col("driver_ext_id").alias("external_id"), "series_id", "given_name", "family_name").distinct()
    mapped = crosswalk.select("external_id", "stored_id")
    missing = drivers.join(mapped, "external_id", "left_anti").select("external_id", "series_id", name_key("given_name", "family_name").alias("name"))
    free = lookup.select(F.col("DriverId").alias("candidate"), "series_id", "GivenName", "FamilyName").distinct()
    free = free.join(mapped.select(F.col("stored_id").alias("candidate")), "candidate", "left_anti")
    free = free.select("candidate", "series_id", name_key("GivenName", "FamilyName").alias("name"))
    pairs = missing.join(free, ["series_id", "name"]).select("external_id", "candidate").distinct()
    rivals = pairs.groupBy("candidate").agg(F.count(F.lit(1)).alias("rivals"))
    found = pairs.join(rivals, "candidate").groupBy("external_id").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("candidate").alias("candidate"), F.max("rivals").alias("rivals"))
    alone = (F.col("candidates") == 1) & (F.col("rivals") == 1)
    status = F.when(F.col("stored_id").isNotNull(), "mapped").when(F.col("candidates").isNull(), "unmatched").when(alone, "proposed").otherwise("ambiguous")
    return (drivers.select("external_id").distinct().join(mapped, "external_id", "left").join(found, "external_id", "left")
            .select("external_id", status.alias("status"), F.coalesce("stored_id", F.when(alone, F.col("candidate"))).alias("stored_id"),
                    F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates")))
