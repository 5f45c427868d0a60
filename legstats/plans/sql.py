"""Building blocks shared by the analyses' SQL statements."""

# Cleaned legs: regular and extra legs only, missing passengers and cargo as 0.
CLEAN_LEGS_CTE = """clean AS (
    SELECT * REPLACE (
        coalesce(nr_passag_pagos, 0) AS nr_passag_pagos,
        CASE WHEN kg_carga_paga IS NULL OR isnan(kg_carga_paga) THEN 0.0
             ELSE kg_carga_paga END AS kg_carga_paga)
    FROM flight_legs
    WHERE cd_di IN ('0', '2'))"""


def percent_sql(part: str, total: str, digits: int = 2) -> str:
    """SQL for 100 * part / total rounded half away from zero, exactly, for
    integral part and total; null when the total is 0."""
    scale = 10**digits
    p = f"CAST(({part}) AS HUGEINT)"
    t = f"CAST(({total}) AS HUGEINT)"
    return (
        f"(CASE WHEN {t} <> 0 THEN CAST(sign({p}) * sign({t}) AS DOUBLE) * "
        f"CAST((abs({p} * {200 * scale}) + abs({t})) // (2 * abs({t})) AS DOUBLE) / {float(scale)} END)"
    )
