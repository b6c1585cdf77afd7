"""Artist-name clustering: spellings linked by canonical form or a one-character edit.

Links are found without comparing all pairs of names:

* equal canonical form -> every name is linked to the least name of that form;
* one substitution      -> names of equal length that agree after deleting the
  same position are linked to the least of them;
* one insertion/deletion -> a name whose one-character deletion is itself a
  name is linked to it directly (an equi-join of deletions with names).

Clusters are the connected components of these links.  Only names are nodes: most
deletions belong to one name alone, and there are as many as a name has characters.
Only names of at least ``min_edit_length`` code points take part in the edit links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplog.functions.text import canonical_name
from snaplog.operators.changelog import change_log
from snaplog.operators.components import connected_components
from snaplog.plans import model
from snaplog.plans.incremental import STORED_DIMENSIONS, assign_new_ids, stored_rows
from snaplog.schemas import MEDIA_ITEM_METADATA_LOG
from snaplog.session import store, work_dir
from snaplog.sources.tables import read_snapshots, read_table
from snaplog.sources.warehouse import load_tables, newest_version, read_warehouse_table


def deletions(names: DataFrame, min_length: int) -> DataFrame:
    """``(name, pos, rest)``: each name with one code point removed at ``pos`` (0-based)."""
    eligible = names.where(F.length("name") >= min_length)
    return eligible.select("name", F.explode(F.sequence(F.lit(0), F.length("name") - 1)).alias("pos")).select(
        "name", "pos", F.concat(F.expr("substring(name, 1, pos)"), F.expr("substring(name, pos + 2)")).alias("rest"))


def name_links(names: DataFrame, min_edit_length: int = 8) -> DataFrame:
    """Edges ``(src, dst)`` between names; a name that is like no other has none."""
    dels = deletions(names, min_edit_length)
    canon = names.select("name", F.lit(None).cast("int").alias("pos"), canonical_name("name").alias("rest"))
    alike = Window.partitionBy("pos", "rest")
    grouped = canon.unionByName(dels).select(F.col("name").alias("src"), F.min("name").over(alike).alias("dst")).where("src != dst")
    shorter = names.where(F.length("name") >= min_edit_length).select(F.col("name").alias("rest"))
    indel = dels.join(shorter, "rest").select(F.col("name").alias("src"), F.col("rest").alias("dst"))
    return grouped.unionByName(indel)


def cluster_names(names: DataFrame, min_edit_length: int = 8) -> DataFrame:
    """``names(name)`` -> ``(artist_name, cluster, cluster_size)``.

    ``cluster`` is the least canonical form among the component's names.
    """
    names = store(names.select("name").where(F.col("name").isNotNull()).distinct())
    labels = connected_components(names.select(F.col("name").alias("node")), name_links(names, min_edit_length))
    named = labels.select(F.col("node").alias("artist_name"), "label", canonical_name("node").alias("_canon"))
    per = named.groupBy("label").agg(F.min("_canon").alias("cluster"), F.count(F.lit(1)).alias("cluster_size"))
    return named.join(per, "label").select("artist_name", "cluster", "cluster_size")


def artist_name_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of the feed's artist spellings (canonical form or edit distance 1, 8+ code points)."""
    feed = read_snapshots(spark, tables_dir)
    return cluster_names(feed.select(F.col("artist_name").alias("name")))


def merged_artists(artists: DataFrame) -> dict[str, DataFrame]:
    """Merge the spellings among stored artists ``(id, name)``; each group keeps its least id.

    ``artists`` has one row for each group, named as that id was; ``artist_spellings`` has every name
    with the id it now stands for.
    """
    groups = cluster_names(artists).select(F.col("artist_name").alias("name"), "cluster")
    grouped = store(artists.join(groups, "name"))
    kept = grouped.groupBy("cluster").agg(F.min("id").alias("id"), F.min_by("name", "id").alias("name"))
    spellings = grouped.select("name", "cluster").distinct().join(kept.select("cluster", F.col("id").alias("artist_id")), "cluster")
    return {"artists": kept.select("id", "name"), "artist_spellings": spellings.select("name", "artist_id")}


def merge_artist_spellings(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge the spellings of stored and new artists, and rebuild the video metadata log with the merged ids.

    Names are merged before days are compared, so a day on which only the artist's spelling changed is
    not logged.  The merged artists are committed to a warehouse at ``root``; a rerun there keeps them.
    """
    root, load_id = root or work_dir(spark, "merged-artists"), "merged-artists"
    feed, dim = read_snapshots(spark, tables_dir), STORED_DIMENSIONS[-1]
    if load_id not in newest_version(spark, root).loads:
        stored = read_table(spark, tables_dir, dim.table).select("id", "name")
        artists = stored.unionByName(stored_rows(assign_new_ids(feed, stored, dim), dim))
        load_tables(spark, root, load_id, merged_artists(artists), ["artists", "artist_spellings"])
    spellings = read_warehouse_table(spark, root, "artist_spellings").withColumnRenamed("artist_id", "merged_id")
    rows = model.usable_rows(feed).withColumnRenamed("artist_id", "name").join(spellings, "name", "left")
    spec = MEDIA_ITEM_METADATA_LOG
    log = change_log(rows.withColumnRenamed("merged_id", "artist_id"), spec.keys, spec.tracked)
    return log.withColumnRenamed("media_item_id", "video_id")
