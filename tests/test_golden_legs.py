"""Hand-written legs with known answers, read through the CSV tree reader.

The rows are made up for the test.  They cover a tie, a reversed route, a
same-airport leg, a cargo-only carrier, a null in every nullable role but
destination, month 13, both edges of the year range, eleven carriers and
three rejected leg-type codes.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import types as T

from legstats import schema as S
from legstats.operators.cleaning import clean_legs, stage_counts
from legstats.plans import traffic

GOLDEN_CSV = """sg_empresa_icao,cd_di,sg_icao_origem,sg_icao_destino,nr_passag_pagos,kg_carga_paga,nr_ano_referencia,nr_mes_referencia,ds_natureza_etapa
AAA,0,SBGR,SBRJ,100,1000,2018,1,Doméstica
AAA,2,SBRJ,SBGR,80,,2019,7,Doméstica
BBB,0,SBGR,SBRJ,120,500,2020,4,Doméstica
BBB,0,SBGR,KMIA,60,2500,2024,12,Internacional
CCC,0,SBBR,SBBR,50,0,2017,1,Doméstica
DDD,0,SBKP,KMIA,,1500000,2025,7,Internacional
,0,SBGR,SBSP,40,10,2020,4,Doméstica
EEE,2,,SBSP,30,20,2021,,Doméstica
FFF,0,SBSP,SBCF,20,30,,3,
GGG,0,SBCF,SBPA,10,40,2022,13,Doméstica
HHH,0,SBPA,SBSV,5,50,2023,2,Doméstica
III,0,SBSV,SBRF,3,60,2023,2,Doméstica
JJJ,0,SBRF,SBFZ,2,70,2023,2,Doméstica
AAA,1,SBGR,SBRJ,999,999,2019,1,Doméstica
AAA,D,SBGR,SBRJ,999,999,2019,1,Doméstica
AAA,,SBGR,SBRJ,999,999,2019,1,Doméstica
"""

GOLDEN_SCHEMA = T.StructType(
    [
        T.StructField(S.CARRIER, T.StringType()),
        T.StructField(S.LEG_CODE, T.StringType()),
        T.StructField(S.ORIGIN, T.StringType()),
        T.StructField(S.DESTINATION, T.StringType()),
        T.StructField(S.PASSENGERS, T.LongType()),
        T.StructField(S.CARGO, T.DoubleType()),
        T.StructField(S.YEAR, T.IntegerType()),
        T.StructField(S.MONTH, T.IntegerType()),
        T.StructField(S.NATURE, T.StringType()),
    ]
)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_bundles_keep_each_result_in_order(spark, sf001):
    from legstats import jobs

    bundle = jobs.eda_report(spark, sf001)
    names = [r.analysis for r in bundle.select("analysis").distinct().collect()]
    assert sorted(names) == sorted(traffic.report(jobs.cleaned_legs(spark, sf001)))
    got = [r.row for r in bundle.where("analysis = 'passengers_by_airline'").orderBy("position").collect()]
    expected = [row.asDict() for row in traffic.carrier_ranking(jobs.cleaned_legs(spark, sf001)).collect()]
    assert list(map(json.loads, got)) == expected
