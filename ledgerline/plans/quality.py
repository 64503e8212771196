"""Data-quality and loading jobs: rule reports, unique-key checks, census,
de-duplicated appends and table reloads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.functions import revenue
from ledgerline.operators.aggregates import duplicated_keys
from ledgerline.operators.quality import iso_date, max_length, one_of, required, validate, whole_number
from ledgerline.plans.gym import MEAL_SLOTS, WEEK_DAYS
from ledgerline.session import work_folder
from ledgerline.sources.files import store_report
from ledgerline.sources.loading import load_tables, read_unique, unique_append

# Allowed values of the member enumerations, exactly as the schema states them.
MEMBER_SEXES = ("M", "F", "Otro")
MEMBER_STATES = ("Activo", "Inactivo")
MEMBER_PLANS = ("Basica", "Premium", "VIP")


def validate_members(spark: SparkSession, root: str) -> DataFrame:
    """Member rows breaking the schema rules, one row per (member, rule)."""
    rules = [
        required("peso_requerido", "peso"),
        required("altura_requerida", "altura"),
        one_of("sexo_enum", "sexo", MEMBER_SEXES),
        one_of("estado_enum", "estado", MEMBER_STATES),
        one_of("membresia_enum", "tipo_membresia", MEMBER_PLANS),
    ]
    return validate(tables.load(spark, root, "miembros"), "id_miembro", rules).drop("columna")


VALIDATE_MEMBERS_SQL = """
SELECT id_miembro, 'peso_requerido' AS regla, CAST(NULL AS VARCHAR) AS valor FROM miembros WHERE peso IS NULL
UNION ALL SELECT id_miembro, 'altura_requerida', NULL FROM miembros WHERE altura IS NULL
UNION ALL SELECT id_miembro, 'sexo_enum', sexo FROM miembros
  WHERE sexo IS NOT NULL AND sexo NOT IN ('M', 'F', 'Otro')
UNION ALL SELECT id_miembro, 'estado_enum', estado FROM miembros
  WHERE estado IS NOT NULL AND estado NOT IN ('Activo', 'Inactivo')
UNION ALL SELECT id_miembro, 'membresia_enum', tipo_membresia FROM miembros
  WHERE tipo_membresia IS NOT NULL AND tipo_membresia NOT IN ('Basica', 'Premium', 'VIP')
"""


def customer_email_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Email values held by more than one customer (exact comparison)."""
    return duplicated_keys(tables.load(spark, root, "clientes"), "email")


CUSTOMER_EMAIL_DUPLICATES_SQL = """
SELECT email, count(*) AS veces FROM clientes GROUP BY email HAVING count(*) > 1
"""

#: Tables counted by the census, and the money column summed for some of them.
CENSUS_TABLES = ("ventas", "productos", "clientes", "comentarios", "miembros", "pagos",
                 "asistencias", "tickets", "ticket_lines", "lecturas", "accesos")


def table_census(spark: SparkSession, root: str) -> DataFrame:
    """Rows per table and the money totals of sales and payments (one aggregate per table)."""
    amounts = {"ventas": F.sum(revenue()), "pagos": F.sum("monto")}
    parts = []
    for name in CENSUS_TABLES:
        amount = amounts.get(name, F.lit(None).cast("double"))
        parts.append(tables.load(spark, root, name).agg(
            F.lit(name).alias("tabla"), F.count(F.lit(1)).alias("filas"), amount.alias("importe")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tabla, count(*) AS filas, "
    + ("sum(cantidad * precio_unitario)" if t == "ventas" else "sum(monto)" if t == "pagos"
       else "CAST(NULL AS DOUBLE)")
    + f" AS importe FROM {t}" for t in CENSUS_TABLES)


def payments_unique_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load payments into a table unique on (member, concept); return what it holds.

    Among payments sharing a key the earliest (null dates last, then the
    smallest id) is admitted; keys already stored are rejected, so a rerun
    adds nothing.
    """
    pagos = tables.load(spark, root, "pagos")
    path = store or work_folder(spark, "pagos_unicos")
    order = [F.col("fecha_pago").isNull(), F.col("fecha_pago"), F.col("pago_id")]
    admitted, rejected = unique_append(spark, pagos, path, ["id_miembro", "concepto"], order)
    store_report(spark, path, admitidos=admitted, rechazados=rejected)
    return read_unique(spark, path, pagos)


PAYMENTS_UNIQUE_LOAD_SQL = """
SELECT pago_id, id_miembro, monto, metodo_pago, concepto, fecha_pago FROM (
  SELECT *, row_number() OVER (PARTITION BY id_miembro, concepto
                               ORDER BY fecha_pago ASC NULLS LAST, pago_id ASC) AS rn
  FROM pagos) WHERE rn = 1
"""


def reload_gym_tables(spark: SparkSession, root: str, store: str | None = None,
                      mode: str = "reset") -> DataFrame:
    """Reset (or append to) the stored gym data tables from their sources.

    The product catalog is stored only when absent and never rewritten.
    Returns one row per data table with the number of rows now stored.
    """
    path = store or work_folder(spark, "gimnasio")
    sources = {name: tables.load(spark, root, name) for name in tables.GYM_DATA_TABLES}
    catalog = {"productos": tables.load(spark, root, "productos")}
    return load_tables(spark, sources, path, mode=mode, catalogs=catalog)


def double_charges(spark: SparkSession, root: str) -> DataFrame:
    """Payments charged more than once for the same member, concept and day.

    ``cargos`` is the number of charges, ``importe_total`` their sum and
    ``importe_duplicado`` what was charged beyond the smallest single charge.
    """
    p = tables.load(spark, root, "pagos").where(F.col("id_miembro").isNotNull() & F.col("fecha_pago").isNotNull())
    groups = p.groupBy("id_miembro", "concepto", F.to_date("fecha_pago").alias("dia")).agg(
        F.count(F.lit(1)).alias("cargos"), F.sum("monto").alias("importe_total"),
        (F.sum("monto") - F.min("monto")).alias("importe_duplicado"))
    return groups.where(F.col("cargos") > 1)


DOUBLE_CHARGES_SQL = """
SELECT id_miembro, concepto, CAST(fecha_pago AS DATE) AS dia, count(*) AS cargos,
       sum(monto) AS importe_total, sum(monto) - min(monto) AS importe_duplicado
FROM pagos WHERE id_miembro IS NOT NULL AND fecha_pago IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def schema_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values of the stored tables that break a type, length, required or allowed-values rule."""
    rules = {
        "clientes": [iso_date("tipo", "registro")],
        "productos": [whole_number("tipo", "inventario")],
        "miembros": [max_length("longitud", "email", 100)],
        "recetas": [max_length("longitud", "dieta", 50), required("requerido", "dieta"),
                    required("requerido", "nombre"), required("requerido", "tipo_comida"),
                    one_of("enum", "tipo_comida", MEAL_SLOTS)],
        "plantillas": [required("requerido", "ejercicio"), one_of("enum", "dia_semana", WEEK_DAYS)],
        "pagos": [one_of("enum", "metodo_pago", ("Efectivo", "Tarjeta", "Transferencia", "Simulado"))],
    }
    found = []
    for name, checks in rules.items():
        table = tables.load(spark, root, name)
        found.append(validate(table, table.columns[0], checks).select(
            F.lit(name).alias("tabla"), F.col(table.columns[0]).alias("clave"), "columna", "regla", "valor"))
    return reduce(DataFrame.unionAll, found)


SCHEMA_VIOLATIONS_SQL = """
SELECT 'clientes' AS tabla, cliente_id AS clave, 'registro' AS columna, 'tipo' AS regla, registro AS valor FROM clientes
  WHERE NOT regexp_full_match(registro, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(registro AS DATE) IS NULL
UNION ALL SELECT 'productos', producto_id, 'inventario', 'tipo', CAST(inventario AS VARCHAR) FROM productos
  WHERE inventario <> floor(inventario)
UNION ALL SELECT 'miembros', id_miembro, 'email', 'longitud', email FROM miembros WHERE length(email) > 100
UNION ALL SELECT 'recetas', receta_id, 'dieta', 'longitud', dieta FROM recetas WHERE length(dieta) > 50
UNION ALL SELECT 'recetas', receta_id, 'dieta', 'requerido', NULL FROM recetas WHERE dieta IS NULL
UNION ALL SELECT 'recetas', receta_id, 'nombre', 'requerido', NULL FROM recetas WHERE nombre IS NULL
UNION ALL SELECT 'recetas', receta_id, 'tipo_comida', 'requerido', NULL FROM recetas WHERE tipo_comida IS NULL
UNION ALL SELECT 'recetas', receta_id, 'tipo_comida', 'enum', tipo_comida FROM recetas
  WHERE tipo_comida NOT IN ('Desayuno', 'Media Mañana', 'Almuerzo', 'Merienda', 'Cena', 'Post-Entreno')
UNION ALL SELECT 'plantillas', ejercicio_id, 'ejercicio', 'requerido', NULL FROM plantillas WHERE ejercicio IS NULL
UNION ALL SELECT 'plantillas', ejercicio_id, 'dia_semana', 'enum', dia_semana FROM plantillas
  WHERE dia_semana NOT IN ('Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo')
UNION ALL SELECT 'pagos', pago_id, 'metodo_pago', 'enum', metodo_pago FROM pagos
  WHERE metodo_pago NOT IN ('Efectivo', 'Tarjeta', 'Transferencia', 'Simulado')
"""
