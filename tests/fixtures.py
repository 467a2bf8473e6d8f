"""Small raw export tables written to a fresh folder, for end-to-end tests.

All names, IDs and stores are made up for the tests. The golden report
covers: the last valid budget row winning, an out-of-range FTE, a lower-case
code, an en dash, an office code, a store with no staff, store labels in
several spellings, a group factor winning over the title factor, a title
factor as fallback, an unmapped title, leaves of exactly 15 and 16 days, an
expired leave, an override beating a long leave, an open-ended leave, a
longer vacation hiding a medical leave, a person missing from the HR master
with two hire records, and a person with no store.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

SCHEMAS = {
    "staff_roster": "source_row long, identificador string, nombre string, grupo string, cargo string, "
                    "tipo string, turno string",
    "hr_master": "source_row long, rut string, nombre string, cargo string, fte_inclusion string, jornada string, "
                 "estado string, sueldo_bruto string",
    "hire_records": "chile_run string, hire_date string, estado string",
    "termination_records": "chile_run string, termination_date string, motivo string",
    "leave_records": "source_row long, rut string, tipo_permiso string, fecha_inicio string, fecha_fin string, "
                     "observacion string, registrado_en timestamp_ntz",
    "budget_monthly": "source_row long, sheet_name string, ceco string, nombre_maestra string, fte_aut string, "
                      "zona string",
    "title_map": "source_row long, cargo string, agrupa_cargo_2 string, fte_teorico string, observaciones string",
    "fte_composition": "source_row long, factor string, cargo_grupo string",
}

REG = dt.datetime(2026, 1, 10, 9, 0)

GOLDEN = {
    "staff_roster": [
        (0, "1.001-1", "Persona Uno", "Oxxo Ñuñoa", None, "INDEFINIDO", "MAÑANA"),
        (1, "1.002-k", "Persona Dos", "NUNOA", None, "INDEFINIDO", "TARDE"),
        (2, "1.003-3", "Persona Tres", "tienda ñuñoa", None, "PLAZO FIJO", "NOCHE"),
        (3, "1.004-4", "Persona Cuatro", "ÑUÑOA", None, "INDEFINIDO", "MAÑANA"),
        (4, "1.005-5", "Persona Cinco", "ÑUÑOA", None, "INDEFINIDO", "MAÑANA"),
        (5, "1.006-6", "Persona Seis", "Plaza Italia", None, "INDEFINIDO", "TARDE"),
        (6, "1.007-7", "Persona Siete", "OKM PLAZA-ITALIA", None, "INDEFINIDO", "TARDE"),
        (7, "1.008-8", "Persona Ocho", "Local Plaza Italia", None, "INDEFINIDO", "NOCHE"),
        (8, "1.009-9", "Persona Nueve", "Oficina Central", None, "INDEFINIDO", "MAÑANA"),
    ],
    "hr_master": [
        (0, "1001-1", "Persona Uno", "Jefe de Tienda", None, "45", "ACTIVO", "1"),
        (1, "1002-K", "Persona Dos", "Vendedor PT30", None, "30", "ACTIVO", "1"),
        (2, "1003-3", "Persona Tres", "Vendedor", None, "45", "ACTIVO", "1"),
        (3, "1004-4", "Persona Cuatro", "Vendedor PT20", None, "20", "ACTIVO", "1"),
        (4, "1005-5", "Persona Cinco", "Vendedor", "0.5", "45", "ACTIVO", "1"),
        (5, "1006-6", "Persona Seis", "Practicante", None, "45", "ACTIVO", "1"),
        (6, "1007-7", "Persona Siete", "Vendedor", None, "45", "ACTIVO", "1"),
        (7, "1009-9", "Persona Nueve", "Vendedor", None, "45", "ACTIVO", "1"),
    ],
    "hire_records": [("1008-8", "2023-03-01", "Activo"), ("1008-8", "2025-06-01", "Activo")],
    "termination_records": [("1008-8", "2024-01-31", "Renuncia")],
    "leave_records": [
        (0, "1002-K", "Licencia", "22/01/2026", "05/02/2026", None, REG),
        (1, "1003-3", "Licencia", "05/02/2026", "20/02/2026", None, REG),
        (2, "1004-4", "Licencia", "01/01/2026", "04/02/2026", None, REG),
        (3, "1005-5", "Licencia", "01/02/2026", "02/03/2026", None, REG),
        (4, "1006-6", "Licencia", "01/12/2025", None, None, REG),
        (5, "1007-7", "Licencia", "01/02/2026", "20/02/2026", None, REG),
        (6, "1007-7", "Vacaciones", "25/01/2026", "23/02/2026", None, REG),
    ],
    "budget_monthly": [
        (0, "DICIEMBRE_25", "50A01", "OXXO Ñuñoa", "3", None),
        (1, "FEBRERO_26", "50A01", "OXXO Ñuñoa", "4", None),
        (2, "FEBRERO_26", "50A01", "OXXO Ñuñoa", "5", None),
        (3, "FEBRERO_26", "50A01", "OXXO Ñuñoa", "999", None),
        (4, "FEBRERO_26", "50b02", "OKM Plaza–Italia", "3.5", None),
        (5, "FEBRERO_26", "50C03", "Tienda Maipú", "2", None),
        (6, "FEBRERO_26", "60001", "Oficina Central", "10", None),
        (7, "ENERO_26", "50A01", "OXXO Ñuñoa", "7", None),
    ],
    "title_map": [
        (0, "Jefe de Tienda", "JEFE", "1", None),
        (1, "Vendedor", "FULL", "1", None),
        (2, "Vendedor PT30", "PT 30", "0,68", None),
        (3, "Vendedor PT20", "PT 20", "0,45", None),
        (4, "Practicante", "OTRO", "1,5", None),
    ],
    "fte_composition": [(0, "1", "JEFE"), (1, "1", "FULL"), (2, "0.7", "PT 30"), (3, "8.5", "FTE AUTORIZADO")],
}


def write_tables(spark: SparkSession, tables: dict[str, list[tuple]]) -> str:
    """Write each table as ``<folder>/<name>.parquet`` in a new folder."""
    folder = tempfile.mkdtemp(prefix="staffgap-tables-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
