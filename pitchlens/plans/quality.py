"""Data-quality jobs: label alignment, nulls, unknown outcomes, funnels and splits.

Each returns a small report DataFrame from one or a few aggregates; wide counts
are computed in a single pass and then stacked into rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlens.config import KNOWN_OUTCOMES, SPLITS
from pitchlens.functions import labels as L
from pitchlens.plans import features, inputs
from pitchlens.sources import tables
from pitchlens.sources.stages import write_observed
from pitchlens.sources.tables import PITCH_EVENTS_SCHEMA


def _stack(wide: DataFrame, entries) -> DataFrame:
    """Turn one wide row into rows of the given (name -> struct field columns)."""
    return wide.select(F.explode(F.array(*entries)).alias("_s")).select("_s.*")


def alignment(base: DataFrame) -> DataFrame:
    """Violations of the label alignment on the gated modelling rows."""
    out = base.agg(
        F.count_if(F.col("in_step1")).alias("step1_rows"),
        F.count_if(F.col("in_step1") & (F.col("y_swing") == 1)).alias("step1_swings"),
        F.count_if(F.col("in_step2")).alias("step2_rows"),
        F.count_if(F.col("y_whiff").isNotNull() & ~F.coalesce(F.col("y_swing") == 1, F.lit(False))).alias(
            "whiff_on_non_swing"),
        F.count_if((F.col("y_swing") == 1) & F.col("y_whiff").isNull()).alias("swing_without_whiff"))
    aligned = ((F.col("whiff_on_non_swing") == 0) & (F.col("swing_without_whiff") == 0)
               & (F.col("step2_rows") == F.col("step1_swings")))
    return out.withColumn("aligned", aligned)


def label_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiff labels exist exactly on swings; the whiff dataset matches the swing count."""
    return alignment(inputs.model_rows(spark, tables_dir))


def missing_counts(df: DataFrame) -> dict[str, Column]:
    """Per column, an aggregate that counts its nulls (NaN included for doubles)."""
    return {c: F.count_if(F.col(c).isNull() | F.isnan(F.col(c)) if kind == "double" else F.col(c).isNull()) for c, kind in df.dtypes}


def null_counts(df: DataFrame) -> DataFrame:
    """Null count (NaN included for doubles) and share of every column that has any."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[n.alias(f"_n_{c}") for c, n in missing_counts(df).items()])
    rows = _stack(wide, [F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").alias("n_null"),
                                  (F.col(f"_n_{c}") / F.col("_rows")).alias("share")) for c in df.columns])
    return rows.filter(F.col("n_null") > 0).orderBy(F.col("n_null").desc(), "column_name")


def null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and share of every pitch column with missing values, largest first."""
    ev = tables.pitch_events(spark, tables_dir)
    return null_counts(ev.select(*[f.name for f in PITCH_EVENTS_SCHEMA.fields]))


def null_increase(before: DataFrame, derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write `before` and what `derive` makes of it, and return the columns that have more nulls after.

    Nulls are counted while each stage is written, so neither is read for it. A column that the
    first stage lacks counts from 0.
    """
    stored, n_before = write_observed(before, "stage_before", missing_counts(before))
    derived = derive(stored)
    _, n_after = write_observed(derived, "stage_after", {"rows in all": F.count(F.lit(1)), **missing_counts(derived)})
    rows = n_after.pop("rows in all")
    found = [(c, n_before.get(c, 0), n, n - n_before.get(c, 0)) for c, n in n_after.items() if n > n_before.get(c, 0)]
    return (before.sparkSession.createDataFrame(found, "column_name string, n_before long, n_after long, increase long")
            .withColumn("share", F.col("increase") / F.lit(rows)))


def null_increase_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values that feature derivation introduces, per pitch or feature column."""
    columns = [f.name for f in PITCH_EVENTS_SCHEMA.fields]

    def derive(labeled: DataFrame) -> DataFrame:
        rows = features.derive_features(inputs.geometry_gate(labeled))
        return rows.select(*columns, *features.FEATURE_COLUMNS)

    return null_increase(inputs.labeled_season(spark, tables_dir).select(*columns), derive)


def unknown_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pitch outcomes outside the known vocabulary, missing ones included."""
    p = inputs.pitches(spark, tables_dir).select("description")
    total = p.agg(F.count(F.lit(1)).alias("_all"))
    unknown = p.filter(~F.coalesce(F.col("description").isin(*KNOWN_OUTCOMES), F.lit(False)))
    counts = unknown.groupBy("description").agg(F.count(F.lit(1)).alias("n"))
    out = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k")
    return out.select("description", "n", (F.col("n") / F.col("_all")).alias("share"))


def retention_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept at each stage from raw rows to the whiff dataset, with share of raw."""
    raw = tables.pitch_events(spark, tables_dir)
    deduped = inputs.pitches(spark, tables_dir)
    n_raw = raw.agg(F.count(F.lit(1)).alias("n"))
    rs_flag = F.coalesce(F.col("game_type") == "R", F.lit(False))
    decision = rs_flag & L.is_decision()
    nn = L.nan_to_null(deduped)
    geometry = decision & L.has_all(inputs.GEOMETRY_COLUMNS)
    gate = (decision & L.has_all(inputs.MODEL_GATE_COLUMNS) & F.col("stand").isin("L", "R")
            & F.col("p_throws").isin("L", "R") & (F.col("sz_top") > F.col("sz_bot")))
    gate = F.coalesce(gate, F.lit(False))
    swings = gate & L.y_whiff().isNotNull()
    counts = nn.agg(
        F.count(F.lit(1)).alias("pitches"), F.count_if(rs_flag).alias("regular_season"),
        F.count_if(decision).alias("decisions"), F.count_if(F.coalesce(geometry, F.lit(False))).alias("geometry"),
        F.count_if(gate).alias("model_gate"), F.count_if(swings).alias("swings"))
    wide = counts.withColumn("_k", F.lit(1)).join(n_raw.withColumnRenamed("n", "raw").withColumn("_k", F.lit(1)), "_k")
    stages = ["raw", "pitches", "regular_season", "decisions", "geometry", "model_gate", "swings"]
    rows = _stack(wide, [F.struct(F.lit(i + 1).alias("stage_no"), F.lit(s).alias("stage"),
                                  F.col(s).cast("long").alias("rows"),
                                  (F.col(s) / F.col("raw")).alias("share")) for i, s in enumerate(stages)])
    return rows


def value_distribution(df: DataFrame, dimensions) -> DataFrame:
    """Counts and shares of each value of each dimension column, null as its own value."""
    parts = []
    for dim in dimensions:
        counts = df.groupBy(F.col(dim).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counts.withColumn("dimension", F.lit(dim)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    total = Window.partitionBy("dimension")
    return out.select("dimension", "value", "n", (F.col("n") / F.sum("n").over(total)).alias("share"))


def outcome_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and shares of outcomes, game types and modelling periods."""
    p = inputs.pitches(spark, tables_dir)
    base = value_distribution(p, ["description", "game_type"])
    split = value_distribution(inputs.label_season_rows(p), ["split"])
    return base.unionByName(split)


def distinct_pitch_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct recorded pitch types with their pitch counts."""
    p = inputs.pitches(spark, tables_dir).filter(F.col("pitch_type").isNotNull())
    return p.groupBy("pitch_type").agg(F.count(F.lit(1)).alias("n")).orderBy("pitch_type")


def audit_splits(labeled: DataFrame) -> DataFrame:
    """Rows, share and dates per modelling period, with empty and overlap flags."""
    spark = labeled.sparkSession
    names = spark.createDataFrame([(i, s) for i, s in enumerate(SPLITS)], "_ord int, split string")
    stats = labeled.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.min("game_date").alias("min_date"),
                                         F.max("game_date").alias("max_date"))
    out = names.join(stats, "split", "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
    w = Window.orderBy("_ord")
    nxt = F.lead("min_date").over(w)
    out = out.withColumns({
        "share": F.try_divide(F.col("rows").cast("double"), F.sum("rows").over(Window.partitionBy(F.lit(1)))),
        "empty": F.col("rows") == 0,
        "overlaps_next": F.coalesce(F.col("max_date") >= nxt, F.lit(False)),
    })
    return out.orderBy("_ord").select("split", "rows", "share", "min_date", "max_date", "empty", "overlaps_next")


def split_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, share and date range of each modelling period."""
    return audit_splits(inputs.labeled_season(spark, tables_dir))


# Reference SQL (DuckDB) of the quality reports.
LABEL_ALIGNMENT_SQL = "WITH " + inputs.LABELED_SQL + f""",
base AS (SELECT * FROM labeled WHERE {inputs.MODEL_GATE_SQL}),
c AS (
  SELECT count(*) FILTER (WHERE y_swing IS NOT NULL) AS step1_rows,
         count(*) FILTER (WHERE y_swing = 1) AS step1_swings,
         count(*) FILTER (WHERE y_whiff IS NOT NULL) AS step2_rows,
         count(*) FILTER (WHERE y_whiff IS NOT NULL AND coalesce(y_swing <> 1, true)) AS whiff_on_non_swing,
         count(*) FILTER (WHERE y_swing = 1 AND y_whiff IS NULL) AS swing_without_whiff
  FROM base)
SELECT *, whiff_on_non_swing = 0 AND swing_without_whiff = 0 AND step2_rows = step1_swings AS aligned FROM c"""

NULL_AUDIT_SQL = "WITH n AS (" + "\n  UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR isnan({f.name})" if f.dataType.typeName() == "double" else "")
    + ") AS n_null, count(*) AS rows FROM pitch_events" for f in PITCH_EVENTS_SCHEMA.fields) + """)
SELECT column_name, n_null, n_null / rows AS share FROM n WHERE n_null > 0"""

UNKNOWN_OUTCOMES_SQL = "WITH " + inputs.FIRST_COPIES_SQL + f"""
SELECT description, count(*) AS n, count(*) / (SELECT count(*) FROM pitches) AS share
FROM pitches WHERE NOT coalesce(description IN ({inputs._sql_list(KNOWN_OUTCOMES)}), false) GROUP BY 1"""

RETENTION_FUNNEL_SQL = "WITH " + inputs.FIRST_COPIES_SQL + f""",
rs AS (SELECT * FROM pitches WHERE game_type = 'R'),
dec AS (SELECT * FROM rs WHERE {inputs.DECISION_SQL}),
geo AS (SELECT * FROM dec WHERE {inputs.GEOMETRY_SQL}),
gate AS (SELECT * FROM dec WHERE {inputs.MODEL_GATE_SQL}),
s AS (
  SELECT 1 AS stage_no, 'raw' AS stage, (SELECT count(*) FROM pitch_events) AS rows
  UNION ALL SELECT 2, 'pitches', (SELECT count(*) FROM pitches)
  UNION ALL SELECT 3, 'regular_season', (SELECT count(*) FROM rs)
  UNION ALL SELECT 4, 'decisions', (SELECT count(*) FROM dec)
  UNION ALL SELECT 5, 'geometry', (SELECT count(*) FROM geo)
  UNION ALL SELECT 6, 'model_gate', (SELECT count(*) FROM gate)
  UNION ALL SELECT 7, 'swings', (SELECT count(*) FROM gate
    WHERE description IN ({inputs._sql_list(("swinging_strike", "swinging_strike_blocked", "missed_bunt", "hit_into_play", "foul", "foul_tip", "bunt_foul_tip", "foul_bunt"))})))
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, rows, rows / (SELECT count(*) FROM pitch_events) AS share
FROM s"""

OUTCOME_DISTRIBUTION_SQL = "WITH " + inputs.LABELED_SQL + """,
d AS (
  SELECT 'description' AS dimension, description AS value, count(*) AS n FROM pitches GROUP BY 2
  UNION ALL SELECT 'game_type', game_type, count(*) FROM pitches GROUP BY 2
  UNION ALL SELECT 'split', split, count(*) FROM labeled GROUP BY 2)
SELECT dimension, value, n, n / sum(n) OVER (PARTITION BY dimension) AS share FROM d"""

DISTINCT_PITCH_TYPES_SQL = "WITH " + inputs.FIRST_COPIES_SQL + """
SELECT pitch_type, count(*) AS n FROM pitches WHERE pitch_type IS NOT NULL GROUP BY 1"""

SPLIT_AUDIT_SQL = "WITH " + inputs.LABELED_SQL + """,
names AS (SELECT * FROM (VALUES (0, 'train'), (1, 'val'), (2, 'test')) t(ord, split)),
s AS (
  SELECT n.ord, n.split, count(l.split) AS rows, min(l.game_date) AS min_date, max(l.game_date) AS max_date
  FROM names n LEFT JOIN labeled l USING (split) GROUP BY ALL)
SELECT split, rows, rows / sum(rows) OVER () AS share, min_date, max_date, rows = 0 AS empty,
       coalesce(max_date >= lead(min_date) OVER (ORDER BY ord), false) AS overlaps_next
FROM s"""
