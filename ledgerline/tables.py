"""Declared schemas of the domain tables and a loader for a folder of them.

Every table is one Parquet file (or folder) named ``<table>.parquet`` inside a
data folder. Column names are the domain's own (Spanish). Instants carry no
zone, so they are ``timestamp_ntz``; money is ``double``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _D, _S, _I = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType()
_TS, _DT, _B = T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


VENTAS = _schema(
    ("venta_id", _L, False), ("fecha", _TS, True), ("ingesta", _TS, False),
    ("cliente_id", _L, True), ("producto", _S, True), ("categoria", _S, True),
    ("cantidad", _D, True), ("precio_unitario", _D, True), ("descuento", _D, False))

PRODUCTOS = _schema(
    ("producto_id", _L, False), ("nombre", _S, False), ("categoria", _S, False),
    ("precio", _D, True), ("inventario", _D, True), ("proveedor", _S, False),
    ("fecha_alta", _DT, False))

CLIENTES = _schema(
    ("cliente_id", _L, False), ("nombre", _S, True), ("email", _S, False),
    ("ciudad", _S, False), ("edad", _L, True), ("genero", _S, True),
    ("registro", _S, False))

COMENTARIOS = _schema(
    ("comentario_id", _L, False), ("cliente_id", _L, True), ("nombre", _S, True),
    ("sentimiento", _S, True), ("texto", _S, False))

MIEMBROS = _schema(
    ("id_miembro", _L, False), ("email", _S, True), ("sexo", _S, True),
    ("edad", _I, True), ("peso", _D, True), ("altura", _D, True),
    ("tipo_membresia", _S, True), ("precio_mensual", _D, True),
    ("meses_inscrito", _I, False), ("fecha_inicio", _DT, False),
    ("fecha_fin", _DT, False), ("dieta", _S, True), ("estado", _S, True),
    ("asiste_regularmente", _B, False))

PAGOS = _schema(
    ("pago_id", _L, False), ("id_miembro", _L, True), ("monto", _D, True),
    ("metodo_pago", _S, True), ("concepto", _S, False), ("fecha_pago", _TS, True))

ASISTENCIAS = _schema(
    ("asistencia_id", _L, False), ("id_miembro", _L, True), ("fecha", _TS, True),
    ("hora_entrada", _S, False), ("hora_salida", _S, True))

TICKETS = _schema(("ticket_id", _L, False), ("fecha", _TS, False), ("id_miembro", _L, True))

TICKET_LINES = _schema(
    ("linea_id", _L, False), ("ticket_id", _L, False), ("renglon", _I, False),
    ("producto_id", _L, True), ("cantidad", _I, True))

LECTURAS = _schema(
    ("lectura_id", _L, False), ("sensor", _S, False), ("ts", _TS, False),
    ("llegada", _TS, False), ("temperatura", _L, True), ("humedad", _L, True),
    ("consumo_kwh", _D, True))

ACCESOS = _schema(
    ("acceso_id", _L, False), ("ts", _TS, False), ("ip", _S, True),
    ("usuario", _S, True), ("estatus", _S, True), ("intentos", _L, True))

SCHEMAS: dict[str, T.StructType] = {
    "ventas": VENTAS, "productos": PRODUCTOS, "clientes": CLIENTES,
    "comentarios": COMENTARIOS, "miembros": MIEMBROS, "pagos": PAGOS,
    "asistencias": ASISTENCIAS, "tickets": TICKETS, "ticket_lines": TICKET_LINES,
    "lecturas": LECTURAS, "accesos": ACCESOS,
}

#: Tables of the gym that a reload replaces; ``productos`` is a catalog and is kept.
GYM_DATA_TABLES = ("miembros", "pagos", "asistencias", "tickets", "ticket_lines")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of a data folder.

    Parquet carries its own schema; column pruning and filter pushdown reach
    the scan because every job selects and filters declaratively afterwards.
    """
    return spark.read.parquet(table_path(root, name))
