"""Why legs were flown, from the reasons stated on them."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legstats import schema as S


def canonical_reasons(text: str) -> list[str]:
    """The different reasons in a text, separated by ``;``: in lower case, without white
    space around them, with accents composed."""
    found = (unicodedata.normalize("NFC", part.strip().lower()) for part in text.split(";"))
    return sorted({reason for reason in found if reason})


def _reasons(texts: pd.Series) -> pd.Series:
    return texts.map(canonical_reasons)


def leg_reasons_by_code(legs: DataFrame) -> DataFrame:
    """``(leg_code, reason, legs)``: the records of each leg-type code, as written, that
    state each reason.  A reason counts once for a record, however it is spelt or repeated.

    Spark has no function that composes accents, so Python does it, once for every
    different text and code instead of once for every leg.
    """
    stated = legs.where(F.col(S.REASON).isNotNull()).select(S.ID, S.LEG_CODE, S.REASON).distinct()
    texts = stated.groupBy(F.col(S.LEG_CODE).alias("leg_code"), S.REASON).agg(F.count(F.lit(1)).alias("legs"))
    separate = F.pandas_udf(_reasons, "array<string>")
    reasons = texts.select("leg_code", F.explode(separate(S.REASON)).alias("reason"), "legs")
    return reasons.groupBy("leg_code", "reason").agg(F.sum("legs").alias("legs"))


LEG_REASONS_BY_CODE_SQL = r"""WITH parts AS (
    SELECT id_basica, cd_di AS leg_code, unnest(string_split(ds_justificativa, ';')) AS part FROM flight_legs),
reasons AS (
    SELECT DISTINCT id_basica, leg_code, nfc_normalize(lower(regexp_replace(part, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS reason
    FROM parts)
SELECT leg_code, reason, count(*) AS legs FROM reasons WHERE reason <> '' GROUP BY 1, 2"""
