"""Publishing jobs: leaderboard, pitch-type and zone documents, pitcher pages, manifests.

Documents are written from tables already aggregated to one row per pitcher, with one line of JSON
per pitcher, and what a job returns is read back from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.config import PITCH_KEY, PITCH_TYPE_NAMES, ZONE_ORDER
from pitchlens.operators import documents
from pitchlens.plans import clusters, inputs, modelling, playoffs, season
from pitchlens.sources.stages import write_stage


MEASURES = "n_pitches: long, n_swings: long, whiff_rate: double, expected: double, skill: double"
BOARD_ENTRY = ("position int, pitcher_id long, n_pitches long, n_swings long, actual_whiff_rate double, "
               "expected_whiff_rate double, whiff_skill double")
COMPARISON_ENTRY = "rank int, pitcher_id long, po_pitches long, skill_delta double"


def _places(board: DataFrame) -> DataFrame:
    return board.select(F.col("pitcher_id").alias("pitcher"), F.col("position").alias("place"))


def type_document(spark: SparkSession, tables_dir: str, board: DataFrame) -> documents.Document:
    stats = write_stage(season.pitch_type_breakdown(spark, tables_dir, board), "pitch_type_breakdown")
    return documents.by_pitch_type("pitchers_by_type", {"season": 2024}, stats, _places(board))


def zone_document(spark: SparkSession, tables_dir: str, board: DataFrame) -> documents.Document:
    cells = write_stage(season.zone_breakdown(spark, tables_dir, board), "zone_breakdown")
    return documents.by_zone("pitchers_by_zone", {"season": 2024}, cells, _places(board))


def publish_leaderboard_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the season, playoff and comparison leaderboards; returns (name, entry) as written."""
    rs, po = playoffs.boards(spark, tables_dir)
    comparison = write_stage(playoffs.compare(rs, po), "playoff_comparison")
    published = [season.season_document(rs), playoffs.playoff_document(po), playoffs.comparison_document(comparison)]
    documents.publish(spark, published)
    parts = [documents.entry_texts(spark, d.name).select(F.lit(d.name).alias("name"), "entry") for d in published]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def read_types(spark: SparkSession) -> DataFrame:
    """(pitcher, types) of the published pitch-type document."""
    return documents.read_map(spark, "pitchers_by_type", f"map<string, struct<{MEASURES}>>").withColumnRenamed("value", "types")


def read_zones(spark: SparkSession) -> DataFrame:
    """(pitcher, zones) of the published zone document."""
    return documents.read_map(spark, "pitchers_by_zone", "array<array<double>>").withColumnRenamed("value", "zones")


def publish_type_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pitcher: map pitch type -> counts and rates, as read back from the published document."""
    board = write_stage(season.compute_season_leaderboard(spark, tables_dir), "season_leaderboard")
    documents.publish(spark, [type_document(spark, tables_dir, board)])
    return read_types(spark)


def publish_zone_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pitcher: nine [n, swings, rate, expected, skill] in zone order, as read back from the published document."""
    board = write_stage(season.compute_season_leaderboard(spark, tables_dir), "season_leaderboard")
    documents.publish(spark, [zone_document(spark, tables_dir, board)])
    return read_zones(spark)


def publish_site_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every document of the season at once; returns their entries as read back.

    The documents are the season and playoff leaderboards, their comparison, the pitch types and the
    zones of each pitcher, and the headline totals. Measures that a document lacks are null.
    """
    rs, po = playoffs.boards(spark, tables_dir)
    comparison = write_stage(playoffs.compare(rs, po), "playoff_comparison")
    totals = playoffs.headline_totals(spark, tables_dir, rs, po, comparison)
    boards = {"overall": season.season_document(rs), "playoffs": playoffs.playoff_document(po)}
    compared = playoffs.comparison_document(comparison)
    documents.publish(spark, [*boards.values(), compared, type_document(spark, tables_dir, rs),
                              zone_document(spark, tables_dir, rs), documents.summary("metadata", totals)])

    def entries(document: str, rows: DataFrame, *columns) -> DataFrame:
        names = ("pitcher_id", "item", "place", "n_pitches", "n_swings", "whiff_rate", "expected", "skill")
        kinds = ("long", "string", "int", "long", "long", "double", "double", "double")
        return rows.select(F.lit(document).alias("document"), *[(F.lit(None) if c is None else c).cast(kind).alias(name)
                                                                for c, name, kind in zip(columns, names, kinds)])

    col, every = F.col, F.lit("all")
    parts = [entries(name, documents.read_list(spark, d.name, BOARD_ENTRY), col("pitcher_id"), every, col("position"), col("n_pitches"),
                     col("n_swings"), col("actual_whiff_rate"), col("expected_whiff_rate"), col("whiff_skill"))
             for name, d in boards.items()]
    parts.append(entries("comparison", documents.read_list(spark, compared.name, COMPARISON_ENTRY), col("pitcher_id"), every,
                         col("rank"), col("po_pitches"), None, None, None, col("skill_delta")))
    types = read_types(spark).select("pitcher", F.explode("types").alias("item", "m"))
    parts.append(entries("pitch_type", types, col("pitcher"), col("item"), None, *[col(f"m.{c}") for c in (
        "n_pitches", "n_swings", "whiff_rate", "expected", "skill")]))
    zones = read_zones(spark).select("pitcher", F.posexplode("zones").alias("number", "m"))
    zone_id = F.get(F.array(*[F.lit(z) for z in ZONE_ORDER]), col("number"))
    parts.append(entries("zone", zones, col("pitcher"), zone_id, None, *[col("m")[i] for i in range(5)]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def pitch_type_names() -> F.Column:
    return F.create_map(*[x for code, name in PITCH_TYPE_NAMES.items() for x in (F.lit(code), F.lit(name))])


def profiles(board: DataFrame, types: DataFrame, zones: DataFrame) -> DataFrame:
    """One page per pitcher: leaderboard row, types by descending skill, nine zone records."""
    t = types.withColumn("display_name", F.coalesce(F.try_element_at(pitch_type_names(), F.col("pitch_type")),
                                                   F.col("pitch_type")))
    t = t.groupBy("pitcher").agg(F.collect_list(F.struct(
        (-F.col("skill")).alias("_o"), "pitch_type", "display_name", "n_pitches", "n_swings", "whiff_rate",
        "expected", "skill")).alias("_t"))
    t = t.select("pitcher", F.transform(F.array_sort("_t"), lambda s: s.dropFields("_o")).alias("pitch_types"))
    order = F.array_position(F.array(*[F.lit(z) for z in ZONE_ORDER]), F.col("zone_id"))
    z = zones.groupBy("pitcher").agg(F.sort_array(F.collect_list(F.struct(
        order.alias("_o"), "zone_id", "n_pitches", "n_swings", "whiff_rate", "expected", "skill"))).alias("_z"))
    z = z.select("pitcher", F.transform("_z", lambda s: s.dropFields("_o")).alias("zones"))
    overall = board.select(F.col("pitcher_id").alias("pitcher"), F.struct(*board.columns).alias("overall"))
    return overall.join(t, "pitcher", "left").join(z, "pitcher", "left").select(
        F.col("pitcher").alias("pitcher_id"), "overall",
        F.coalesce("pitch_types", F.array()).alias("pitch_types"), "zones")


def pitcher_profile(spark: SparkSession, tables_dir: str, pitcher_id: int | None = None) -> DataFrame:
    """The pitcher page of one pitcher, or of every season pitcher when no id is given."""
    board = write_stage(season.compute_season_leaderboard(spark, tables_dir), "season_leaderboard")
    if pitcher_id is not None:
        board = board.filter(F.col("pitcher_id") == pitcher_id)
    types = season.pitch_type_breakdown(spark, tables_dir, board)
    zones = season.zone_breakdown(spark, tables_dir, board)
    return profiles(board, types, zones)


def _manifest_row(df: DataFrame, stage: str, roles: dict) -> DataFrame:
    cols = df.columns
    present = {role: [c for c in names if c in cols] for role, names in roles.items()}
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs.append(F.count_if(F.col("y_swing") == 1).alias("n_swing") if "y_swing" in cols else F.lit(None).cast("long").alias("n_swing"))
    aggs.append(F.count_if(F.col("y_swing") == 0).alias("n_take") if "y_swing" in cols else F.lit(None).cast("long").alias("n_take"))
    aggs.append(F.count_if(F.col("y_whiff") == 1).alias("n_whiff") if "y_whiff" in cols else F.lit(None).cast("long").alias("n_whiff"))
    aggs.append(F.count_if(F.col("y_whiff") == 0).alias("n_contact") if "y_whiff" in cols else F.lit(None).cast("long").alias("n_contact"))
    null_cells = None
    dtypes = dict(df.dtypes)
    for c in cols:
        miss = F.col(c).isNull() | (F.isnan(F.col(c)) if dtypes[c] == "double" else F.lit(False))
        term = F.count_if(miss)
        null_cells = term if null_cells is None else null_cells + term
    aggs.append(null_cells.alias("null_cells"))
    if "split" in cols:
        aggs.append(F.map_from_entries(F.array(*[F.struct(F.lit(s), F.count_if(F.col("split") == s))
                                                 for s in ("train", "val", "test")])).alias("split_rows"))
    else:
        aggs.append(F.lit(None).cast("map<string,bigint>").alias("split_rows"))
    out = df.agg(*aggs)
    role_map = F.create_map(*[x for role, names in present.items() for x in (F.lit(role), F.lit(len(names)))])
    return out.select(F.lit(stage).alias("stage"), "rows", F.lit(len(cols)).alias("n_columns"),
                      role_map.alias("column_roles"), "n_swing", "n_take", "n_whiff", "n_contact",
                      "null_cells", "split_rows")


def stage_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage: shape, column roles, label, null and split counts, pitchers clustered or skipped."""
    from pitchlens.operators import models as M
    roles = {"id": [*PITCH_KEY, "pitcher", "batter", "game_date"], "target": ["target_raw", "y_swing", "y_whiff"],
             "split": ["split"], "numeric_feature": list(M.NUMERIC_FEATURES),
             "categorical_feature": list(M.CATEGORICAL_FEATURES), "cluster": ["pitch_cluster_id", "pitch_cluster_name"]}
    labeled = write_stage(inputs.labeled_season(spark, tables_dir), "labeled_season")
    clustered, fits = clusters.clustered_pitches(spark, tables_dir, labeled)
    table = modelling.training_table(spark, tables_dir, labeled)
    stages = [("labeled", labeled), ("clustered", clustered), ("features", table),
              ("step1", table.filter("in_step1")), ("step2", table.filter("in_step2"))]
    out = None
    for name, df in stages:
        row = _manifest_row(df, name, roles)
        out = row if out is None else out.unionByName(row)
    fitted = fits.agg(F.count(F.lit(1)).alias("pitchers_clustered"))
    all_p = labeled.select("pitcher").distinct().agg(F.count(F.lit(1)).alias("pitchers_total"))
    counts = fitted.withColumn("_k", F.lit(1)).join(all_p.withColumn("_k", F.lit(1)), "_k")
    counts = counts.select("_k", "pitchers_clustered",
                           (F.col("pitchers_total") - F.col("pitchers_clustered")).alias("pitchers_skipped"))
    out = out.withColumn("_k", F.lit(1)).join(counts, "_k").drop("_k")
    return write_stage(out, "stage_manifest")
