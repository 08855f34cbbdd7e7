"""Player dimensions: latest attribute per key, teams and display names.

"Latest" means the greatest (game_date, game_pk, at_bat_number, pitch_number,
loaded_at, extract_id) among rows whose value is present, so a trade mid-season
gives the new team and a null value never hides an older known one. The
aggregate is `max_by` in a `groupBy`, which combines map-side before the shuffle,
so a pitcher with a third of all rows sends one partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.functions.features import pitching_team_expr

PITCH_ORDER = ("game_date", "game_pk", "at_bat_number", "pitch_number", "loaded_at", "extract_id")


def _order_struct(cols) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def latest_attribute(df: DataFrame, key: str, value: Column | str, out: str,
                     order=PITCH_ORDER, date_out: str | None = None) -> DataFrame:
    """Per key, the value on the latest row where it is not null."""
    v = F.col(value) if isinstance(value, str) else value
    present = [c for c in order if c in df.columns]
    rows = df.select(F.col(key), v.alias("_v"), _order_struct(present).alias("_o")).filter(
        F.col("_v").isNotNull())
    aggs = [F.max_by("_v", "_o").alias(out)]
    if date_out is not None:
        aggs.append(F.max("_o").getField("game_date").alias(date_out))
    return rows.groupBy(key).agg(*aggs)


def latest_team_agg(out: str = "team") -> Column:
    """Aggregate: the pitching team on the latest pitch of the group (for a shared groupBy)."""
    return F.max_by(pitching_team_expr(), F.struct(*[F.col(c) for c in PITCH_ORDER])).alias(out)


def latest_team(df: DataFrame, key: str = "pitcher", out: str = "team",
                date_out: str | None = None) -> DataFrame:
    """Each pitcher's pitching team on their latest pitch with a team."""
    return latest_attribute(df, key, pitching_team_expr(), out, date_out=date_out)


def listed_to_display(raw: Column) -> Column:
    """`Last, First` becomes `First Last` only when ', ' splits it in exactly two."""
    t = F.trim(raw)
    parts = F.split(t, ", ")
    return F.when(F.size(parts) == 2,
                  F.concat(F.get(parts, 1), F.lit(" "), F.get(parts, 0))).otherwise(t)


def blank_to_null(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t == "", F.lit(None)).otherwise(t)


def attach_names(df: DataFrame, cache: DataFrame, events: DataFrame, id_col: str = "pitcher_id",
                 name_col: str = "name", source_col: str | None = None) -> DataFrame:
    """`df` with a display name per id, keeping its rows (one name per id).

    Precedence: the cached full name (trimmed, if not blank), then the latest listed
    name on the pitch rows reordered to First Last, then `Pitcher <id>`. Only pitch rows of ids
    without a cached name are aggregated; `df` should be a written table, as it is read for those ids too.
    """
    cached = cache.select(F.col("player_id").alias(id_col),
                          blank_to_null(F.col("full_name")).alias("_cached"))
    unnamed = df.select(id_col).join(cached.filter(F.col("_cached").isNotNull()), id_col, "left_anti")
    listed_rows = events.withColumnRenamed("pitcher", id_col).join(unnamed, id_col, "left_semi")
    listed = latest_attribute(listed_rows.withColumn("_listed", blank_to_null(F.col("player_name"))), id_col,
                              "_listed", "_latest")
    out = df.join(cached, id_col, "left").join(listed, id_col, "left")
    name = F.coalesce(F.col("_cached"), listed_to_display(F.col("_latest")),
                      F.concat(F.lit("Pitcher "), F.col(id_col).cast("string")))
    cols = {name_col: name}
    if source_col is not None:
        cols[source_col] = (F.when(F.col("_cached").isNotNull(), F.lit("cache"))
                            .when(F.col("_latest").isNotNull(), F.lit("listed")).otherwise(F.lit("fallback")))
    return out.withColumns(cols).drop("_cached", "_latest")


def resolve_names(pitchers: DataFrame, cache: DataFrame, events: DataFrame,
                  id_col: str = "pitcher_id") -> DataFrame:
    """Display name and its source for each distinct id in `pitchers`."""
    ids = pitchers.select(id_col).distinct()
    return attach_names(ids, cache, events, id_col, "name", "source").select(id_col, "name", "source")


def extend_name_cache(cache: DataFrame, resolved: DataFrame, id_col: str = "pitcher_id",
                      cached_at: Column | None = None) -> DataFrame:
    """The cache plus every id it lacked, with the name it resolved to."""
    new = resolved.join(cache.select(F.col("player_id").alias(id_col)), id_col, "left_anti")
    stamp = cached_at if cached_at is not None else F.current_timestamp()
    added = new.select(F.col(id_col).alias("player_id"), F.col("name").alias("full_name"),
                       F.lit(None).cast("string").alias("throws"), stamp.alias("cached_at"))
    return cache.select("player_id", "full_name", "throws", "cached_at").unionByName(added)
