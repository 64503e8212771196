"""Built-in column expressions used across the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def revenue(quantity: str | Column = "cantidad", price: str | Column = "precio_unitario") -> Column:
    """quantity x unit price; null when either factor is null."""
    return _c(quantity) * _c(price)


def net_total(quantity: str | Column = "cantidad", price: str | Column = "precio_unitario",
              discount: str | Column = "descuento") -> Column:
    """quantity x price x (1 - discount); null when any factor is null."""
    return _c(quantity) * _c(price) * (F.lit(1.0) - _c(discount))


def stock_value(price: str | Column = "precio", stock: str | Column = "inventario") -> Column:
    """price x stock units."""
    return _c(price) * _c(stock)


def over_threshold_label(value: str | Column, threshold: float = 50000.0) -> Column:
    """1 when the value is strictly above the threshold, else 0 (null gives 0)."""
    return F.when(_c(value) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def calendar_day(col: str | Column, fmt: str | None = None) -> Column:
    """Calendar day of an instant, or of text in ``fmt``; unparsable text is null."""
    if fmt is None:
        return F.to_date(_c(col))
    return F.try_to_date(_c(col), F.lit(fmt))


def round_half_up(col: str | Column, digits: int = 2) -> Column:
    """Half-up rounding (Spark's ``round``), as used by every report."""
    return F.round(_c(col), digits)


def is_failure(status: str | Column = "estatus", failed: str = "FAIL") -> Column:
    """A login row failed when its status, trimmed and without case, is FAIL.

    Null statuses are not failures (the comparison is null, which filters out).
    """
    return F.upper(F.trim(_c(status))) == F.lit(failed.upper())


def clock_seconds(clock: str | Column) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` text; null when unparsable."""
    parts = F.split(_c(clock), ":")
    h = F.try_element_at(parts, F.lit(1)).try_cast("int")
    m = F.try_element_at(parts, F.lit(2)).try_cast("int")
    s = F.try_element_at(parts, F.lit(3)).try_cast("int")
    valid = (F.regexp_like(_c(clock), F.lit(r"^\d{2}:\d{2}:\d{2}$"))
             & (h < 24) & (m < 60) & (s < 60))
    return F.when(valid, h * 3600 + m * 60 + s)


def visit_minutes(entry: str | Column = "hora_entrada", exit_: str | Column = "hora_salida") -> Column:
    """Whole minutes from entry to exit clock times; an earlier exit is next day."""
    diff = clock_seconds(exit_) - clock_seconds(entry)
    wrapped = F.when(diff < 0, diff + 86400).otherwise(diff)
    return F.floor(wrapped / 60).cast("int")


def body_mass_index(weight: str | Column = "peso", height: str | Column = "altura") -> Column:
    """weight / height^2 rounded half up to 2; null on null or zero height."""
    return F.round(F.try_divide(_c(weight), _c(height) * _c(height)), 2)


# Daily nutrition factors per kg of body weight, by diet name:
# (kcal, protein g, carbohydrate g, fat g). Other diets, null included, use DEFAULT.
NUTRITION_FACTORS = {
    "Hipercalórica": (45.0, 2.2, 5.5, 1.0),
    "Déficit Calórico": (25.0, 2.0, 2.0, 0.8),
    "Keto": (25.0, 2.0, 2.0, 0.8),
}
NUTRITION_DEFAULT = (32.0, 1.8, 3.5, 0.9)


def nutrition_targets(weight: str | Column = "peso", diet: str | Column = "dieta") -> dict[str, Column]:
    """Calorie (truncated) and macro-nutrient (rounded) targets from weight and diet."""
    factors = []
    for i in range(4):
        expr = None
        for name, values in NUTRITION_FACTORS.items():
            cond = _c(diet) == F.lit(name)
            expr = F.when(cond, F.lit(values[i])) if expr is None else expr.when(cond, F.lit(values[i]))
        factors.append(expr.otherwise(F.lit(NUTRITION_DEFAULT[i])))
    w = _c(weight)
    return {
        "kcal": F.floor(w * factors[0]).cast("int"),
        "proteina_g": F.round(w * factors[1], 2),
        "carbohidratos_g": F.round(w * factors[2], 2),
        "grasa_g": F.round(w * factors[3], 2),
    }


def offer_for_plan(plan: str | Column = "tipo_membresia") -> Column:
    """Sales offer by a case-insensitive rule on the plan name.

    Starts with 'vip' or contains 'premium' -> 'upsell'; else contains 'bas' or
    'eco' -> 'promociones'; else (null included) 'ofertas mixtas'.
    """
    t = F.lower(_c(plan))
    return (F.when(t.startswith("vip") | t.contains("premium"), F.lit("upsell"))
            .when(t.contains("bas") | t.contains("eco"), F.lit("promociones"))
            .otherwise(F.lit("ofertas mixtas")))


def decode_labels(col: str | Column, mapping: Mapping[int, str]) -> Column:
    """Class id to text through a literal map; unknown ids give null."""
    pairs = []
    for key, text in mapping.items():
        pairs += [F.lit(key), F.lit(text)]
    return F.try_element_at(F.create_map(*pairs), _c(col).cast("int"))


def shift_days(col: str | Column, days: int | str | Column) -> Column:
    """A date moved by a fixed or per-row number of days (negative moves back)."""
    n = F.col(days) if isinstance(days, str) else days if isinstance(days, Column) else F.lit(days)
    return F.date_add(_c(col), n)


def visit_times(entry: str | Column, minutes: str | Column) -> dict[str, Column]:
    """Entry and exit clock texts (HH:mm:ss) of a visit from its entry instant and length."""
    start = _c(entry)
    length = F.col(minutes) if isinstance(minutes, str) else minutes
    end = F.timestamp_add("MINUTE", length, start)
    return {"hora_entrada": F.date_format(start, "HH:mm:ss"), "hora_salida": F.date_format(end, "HH:mm:ss")}


def first_word(col: str | Column) -> Column:
    """The text before the first blank."""
    return F.split_part(_c(col), F.lit(" "), F.lit(1))


def email_from_name(first: str | Column, last: str | Column, number: str | Column, domain: str) -> Column:
    """Lower-case ``first.last<number>@domain`` from name parts."""
    return F.lower(F.concat(_c(first), F.lit("."), _c(last), _c(number).cast("string"), F.lit("@" + domain)))


def padded_code(prefix: str, number: str | Column, width: int) -> Column:
    """``prefix`` followed by the number zero-padded to ``width`` digits."""
    return F.concat(F.lit(prefix), F.lpad(_c(number).cast("string"), width, "0"))


def body_metrics(weight: str = "peso", height: str = "altura", fat: str = "grasa_corporal",
                 muscle: str = "masa_muscular", waist: str = "cintura", thigh: str = "muslo") -> dict[str, Column]:
    """Derived body measures, rounded half up to 2: BMI, water share (100 - fat - muscle),
    hip (1.2 x waist) and calf (0.65 x thigh)."""
    return {
        "bmi": body_mass_index(weight, height),
        "agua": F.round(F.lit(100.0) - F.col(fat) - F.col(muscle), 2),
        "cadera": F.round(F.col(waist) * F.lit(1.2), 2),
        "pantorrilla": F.round(F.col(thigh) * F.lit(0.65), 2),
    }
