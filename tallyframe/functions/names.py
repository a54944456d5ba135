"""Counterparty and item name expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions import policy


def entity_name(vendor_name: Column, client_name: Column) -> Column:
    """First of vendor and client name that is neither null nor empty, else ``Unknown Entity``.

    Names are kept exactly as extracted: no trimming, case folding or normalisation.
    """
    return F.coalesce(F.nullif(vendor_name, F.lit("")), F.nullif(client_name, F.lit("")),
                      F.lit(policy.UNKNOWN_ENTITY))


def _fold(name: str | None) -> str | None:
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", name).split()).lower()


@F.pandas_udf(T.StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """NFKC form with outer white space removed, inner runs made one space, lower-cased.

    Spark has no Unicode normalisation built-in, so this runs as an Arrow-batched
    pandas UDF; callers apply it to distinct names only.
    """
    return names.map(_fold)


def _printed(name: str | None) -> str | None:
    if name is None:
        return None
    plain = unicodedata.normalize("NFKD", name.translate({ord("ø"): "o", ord("Ø"): "O"})).upper()
    return "".join(c for c in plain if "A" <= c <= "Z" or "0" <= c <= "9")


@F.pandas_udf(T.StringType())
def printed_name(names: pd.Series) -> pd.Series:
    """The letters A-Z and digits of a name as print in capitals shows them, without accents and all else."""
    return names.map(_printed)
