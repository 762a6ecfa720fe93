"""The verdict columns built from the three rule flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsentry.config import FREQUENT, HIGH_VALUE, LOCATION_CHANGE


def high_value(value: Column, limit: Column) -> Column:
    """Rule 1: the amount is strictly above the limit; NaN never fires."""
    return F.coalesce((value > limit) & ~F.isnan(value) & ~F.isnan(limit), F.lit(False))


def detected_types(hv: Column, fr: Column, lc: Column) -> Column:
    """Fired rules joined by ',' in rule order; '' when none fired."""
    return F.concat_ws(
        ",",
        F.when(hv, F.lit(HIGH_VALUE)),
        F.when(fr, F.lit(FREQUENT)),
        F.when(lc, F.lit(LOCATION_CHANGE)),
    )


def anomaly_type(hv: Column, fr: Column, lc: Column) -> Column:
    """The first fired rule, or null."""
    return F.when(hv, F.lit(HIGH_VALUE)).when(fr, F.lit(FREQUENT)).when(lc, F.lit(LOCATION_CHANGE))


def verdict_columns(hv: Column, fr: Column, lc: Column) -> dict[str, Column]:
    types = detected_types(hv, fr, lc)
    return {
        "anomaly": types != "",
        "anomaly_type": anomaly_type(hv, fr, lc),
        "detected_types": types,
    }
