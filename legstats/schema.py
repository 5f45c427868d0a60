"""Column names and schemas of the leg tables.

The regulator publishes its legs with Portuguese field names; the library keeps
them as delivered so that stored tables stay recognisable, and names result
columns in English.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Leg record columns, as delivered.
ID = "id_basica"
CARRIER = "sg_empresa_icao"
CARRIER_NAME = "nm_empresa"
FLIGHT_NUMBER = "nr_voo"
LEG_CODE = "cd_di"
YEAR = "nr_ano_referencia"
MONTH = "nr_mes_referencia"
ORIGIN = "sg_icao_origem"
DESTINATION = "sg_icao_destino"
NATURE = "ds_natureza_etapa"
PASSENGERS = "nr_passag_pagos"
FREE_PASSENGERS = "nr_passag_gratis"
CARGO = "kg_carga_paga"
MAIL = "kg_correio"
BAGGAGE = "kg_bagagem_livre"
SEATS = "nr_assentos_ofertados"
DISTANCE = "km_distancia"
DEPARTED = "dt_partida_real"
ARRIVED = "dt_chegada_real"
REASON = "ds_justificativa"
FILE_NAME = "nm_arquivo"
LOADED = "dt_carga"

LEG_SCHEMA = T.StructType(
    [
        T.StructField(ID, T.LongType()),
        T.StructField(CARRIER, T.StringType()),
        T.StructField(CARRIER_NAME, T.StringType()),
        T.StructField(FLIGHT_NUMBER, T.StringType()),
        T.StructField(LEG_CODE, T.StringType()),
        T.StructField(YEAR, T.IntegerType()),
        T.StructField(MONTH, T.IntegerType()),
        T.StructField(ORIGIN, T.StringType()),
        T.StructField(DESTINATION, T.StringType()),
        T.StructField(NATURE, T.StringType()),
        T.StructField(PASSENGERS, T.LongType()),
        T.StructField(FREE_PASSENGERS, T.LongType()),
        T.StructField(CARGO, T.DoubleType()),
        T.StructField(MAIL, T.DoubleType()),
        T.StructField(BAGGAGE, T.DoubleType()),
        T.StructField(SEATS, T.IntegerType()),
        T.StructField(DISTANCE, T.DoubleType()),
        T.StructField(DEPARTED, T.TimestampType()),
        T.StructField(ARRIVED, T.TimestampType()),
        T.StructField(REASON, T.StringType()),
        T.StructField(FILE_NAME, T.StringType()),
        T.StructField(LOADED, T.TimestampType()),
    ]
)
LEG_COLUMNS = [f.name for f in LEG_SCHEMA.fields]

# Revision columns: a revision replaces the three revisable fields of a leg
# ('U') or withdraws it ('D').
REVISION_ID = "id_revisao"
OPERATION = "tp_operacao"
PUBLISHED = "dt_publicacao"
REVISED_FIELDS = [LEG_CODE, PASSENGERS, CARGO]
UPDATE = "U"
DELETE = "D"

REVISION_SCHEMA = T.StructType(
    [
        T.StructField(REVISION_ID, T.LongType()),
        T.StructField(ID, T.LongType()),
        T.StructField(OPERATION, T.StringType()),
        T.StructField(LEG_CODE, T.StringType()),
        T.StructField(PASSENGERS, T.LongType()),
        T.StructField(CARGO, T.DoubleType()),
        T.StructField(PUBLISHED, T.TimestampType()),
    ]
)

# Timetable columns.
FLIGHT_ID = "id_programacao"
PLANNED_DEPARTURE = "dt_partida_prevista"
AIRCRAFT_TYPE = "sg_equipamento"

FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField(FLIGHT_ID, T.LongType()),
        T.StructField(CARRIER, T.StringType()),
        T.StructField(FLIGHT_NUMBER, T.StringType()),
        T.StructField(ORIGIN, T.StringType()),
        T.StructField(DESTINATION, T.StringType()),
        T.StructField(PLANNED_DEPARTURE, T.TimestampType()),
        T.StructField("dt_chegada_prevista", T.TimestampType()),
        T.StructField(AIRCRAFT_TYPE, T.StringType()),
    ]
)

# Reference lists.
AERODROME = "sg_icao"
AERODROME_COUNTRY = "nm_pais"
AERODROME_STATE = "sg_uf"
NATIONALITY = "ds_nacionalidade"

CARRIER_SCHEMA = T.StructType(
    [
        T.StructField(CARRIER, T.StringType()),
        T.StructField(CARRIER_NAME, T.StringType()),
        T.StructField("nm_pais_sede", T.StringType()),
        T.StructField(NATIONALITY, T.StringType()),
        T.StructField("dt_inicio_operacao", T.DateType()),
    ]
)

AERODROME_SCHEMA = T.StructType(
    [
        T.StructField(AERODROME, T.StringType()),
        T.StructField("nm_aerodromo", T.StringType()),
        T.StructField("nm_municipio", T.StringType()),
        T.StructField(AERODROME_STATE, T.StringType()),
        T.StructField(AERODROME_COUNTRY, T.StringType()),
        T.StructField("nm_continente", T.StringType()),
        T.StructField("nr_latitude", T.DoubleType()),
        T.StructField("nr_longitude", T.DoubleType()),
    ]
)

# Table names as stored under a tables root folder.
LEGS_TABLE = "flight_legs"
REVISIONS_TABLE = "leg_revisions"
FLIGHTS_TABLE = "planned_flights"
CARRIERS_TABLE = "carriers"
AERODROMES_TABLE = "aerodromes"

# Leg-type codes kept by cleaning: regular (0) and extra (2) legs.
KEPT_CODES = ("0", "2")
# Measures whose missing values count as zero.
FILLED_MEASURES = (PASSENGERS, CARGO)
# Reference years the data covers; other values are invalid.
FIRST_VALID_YEAR = 2000
LAST_VALID_YEAR = 2025
# Nature values as the regulator writes them.
DOMESTIC = "Doméstica"
INTERNATIONAL = "Internacional"
HOME_COUNTRY = "BRASIL"
# Stands where an airport has no code.
UNKNOWN_AIRPORT = "ZZZZ"
