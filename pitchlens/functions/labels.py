"""Outcome labels, game-type filters and modelling periods as column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.config import (
    CONTACT_OUTCOMES, MIN_SPLIT_DAYS, NON_DECISION_OUTCOMES, TAKE_OUTCOMES, TRAIN_END,
    VAL_END, WHIFF_OUTCOMES,
)
from pitchlens.sources.tables import DOUBLE_PITCH_COLUMNS


def y_swing(description: Column | str = "description") -> Column:
    """1 for a swing, 0 for a take, null for anything else (no `otherwise`)."""
    d = F.col(description) if isinstance(description, str) else description
    return (F.when(d.isin(*WHIFF_OUTCOMES, *CONTACT_OUTCOMES), F.lit(1))
            .when(d.isin(*TAKE_OUTCOMES), F.lit(0))).cast("tinyint")


def y_whiff(description: Column | str = "description") -> Column:
    """1 for a swing and miss, 0 for contact, null for takes and anything else."""
    d = F.col(description) if isinstance(description, str) else description
    return (F.when(d.isin(*WHIFF_OUTCOMES), F.lit(1))
            .when(d.isin(*CONTACT_OUTCOMES), F.lit(0))).cast("tinyint")


def is_decision(description: Column | str = "description") -> Column:
    """False only for the non-decision outcomes; a null description is kept."""
    d = F.col(description) if isinstance(description, str) else description
    return ~F.coalesce(d.isin(*NON_DECISION_OUTCOMES), F.lit(False))


def drop_non_decisions(df: DataFrame) -> DataFrame:
    return df.filter(is_decision())


def label_outcomes(df: DataFrame) -> DataFrame:
    """Adds `target_raw` (the description), `y_swing` and `y_whiff`."""
    return df.withColumns({
        "target_raw": F.col("description"),
        "y_swing": y_swing(),
        "y_whiff": y_whiff(),
    })


def check_split_dates(start: dt.date, train_end: dt.date = TRAIN_END,
                      val_end: dt.date = VAL_END, end: dt.date | None = None) -> None:
    """Raise unless start < train_end < val_end <= end with long enough periods."""
    if not start < train_end < val_end:
        raise ValueError(f"split dates out of order: {start} < {train_end} < {val_end} fails")
    if end is not None and val_end > end:
        raise ValueError(f"validation end {val_end} is after the data end {end}")
    spans = {"train": (train_end - start).days, "val": (val_end - train_end).days}
    if end is not None:
        spans["test"] = (end - val_end).days + 1
    for name, days in spans.items():
        if days < MIN_SPLIT_DAYS[name]:
            raise ValueError(f"{name} period is {days} days, needs {MIN_SPLIT_DAYS[name]}")


def split_of(game_date: Column | str = "game_date", train_end: dt.date = TRAIN_END,
             val_end: dt.date = VAL_END) -> Column:
    d = F.col(game_date) if isinstance(game_date, str) else game_date
    return (F.when(d < F.lit(train_end), F.lit("train"))
            .when(d < F.lit(val_end), F.lit("val"))
            .otherwise(F.lit("test")))


def temporal_split(df: DataFrame, train_end: dt.date = TRAIN_END, val_end: dt.date = VAL_END) -> DataFrame:
    return df.withColumn("split", split_of("game_date", train_end, val_end))


def filter_game_types(df: DataFrame, game_types, since: dt.date | None = None) -> DataFrame:
    """Keep the given game types (null is dropped), optionally from a date on."""
    if "game_type" not in df.columns:
        cond = F.lit(True)
    else:
        cond = F.col("game_type").isin(*game_types)
    if since is not None:
        cond = cond & (F.col("game_date") >= F.lit(since))
    return df.filter(cond)


def nan_to_null(df: DataFrame, columns=DOUBLE_PITCH_COLUMNS) -> DataFrame:
    """NaN measurements become SQL null, once, on entry to the feature path."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in present})


def has_all(columns) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond
