"""CRM leads that were merged into others: who survives, and tables pointed at the survivors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import ancestor_tables, chain_depths
from strata.plans.business_map import LEAD_FULL_WIDTH_STAGING_SQL, stage_full_leads
from strata.plans.common import inputs, job_store


def merge_survivors(leads: DataFrame) -> DataFrame:
    """``lead_id, survivor_lead_id, outcome, merges`` for each of ``leads`` (``ID``, ``MASTERRECORDID``) that has a master.

    Only merged leads form the graph: a chain ends at the first master that was not merged itself. That
    master is the survivor if it is a lead (``found``), and a name without a lead otherwise (``outside``).
    Chains that run into a loop have neither a survivor nor a length. Long chains take a logarithmic
    number of joins.
    """
    merged = leads.where(F.col("MASTERRECORDID").isNotNull()).select(F.col("ID").alias("node"), F.col("MASTERRECORDID").alias("master"))
    again = merged.select(F.col("node").alias("parent"))
    parents = merged.join(again, merged["master"] == again["parent"], "left").select("node", "parent")
    ends = chain_depths(ancestor_tables(parents, merged.count()))
    last = merged.select(F.col("node").alias("root"), F.col("master").alias("survivor_lead_id"))
    known = leads.select(F.col("ID").alias("survivor_lead_id"), F.lit(True).alias("known"))
    return ends.join(last, "root", "left").join(known, "survivor_lead_id", "left").select(
        F.col("node").alias("lead_id"), "survivor_lead_id",
        F.when(F.col("in_loop"), "loop").when(F.col("known"), "found").otherwise("outside").alias("outcome"),
        F.when(~F.col("in_loop"), F.col("depth") + 1).alias("merges"))


def point_at_survivors(rows: DataFrame, column: str, survivors: DataFrame) -> DataFrame:
    """``rows`` with the merged leads named in ``column`` replaced by their survivors, if they have one."""
    moved = survivors.where("survivor_lead_id IS NOT NULL").select(
        F.col("lead_id").alias("__merged"), F.col("survivor_lead_id").alias("__survivor"))
    joined = rows.join(moved, rows[column] == moved["__merged"], "left")
    return joined.select(*[F.coalesce("__survivor", column).alias(c) if c == column else F.col(c) for c in rows.columns])


def lead_merge_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Stores prospects and web submissions pointed at surviving leads, and reports each merged lead with what named it."""
    landing, prospects, web = inputs(spark, root, "lead_landing_full", "prospect_landing", "web_form_submissions")
    store = job_store(spark, "lead_merges")
    leads = store.write("lead_masters", stage_full_leads(landing).where("ID IS NOT NULL").select("ID", "MASTERRECORDID"))
    survivors = store.write("merged_leads", merge_survivors(leads))
    out = survivors
    for table, rows, link, key, name in (("prospect_landing", prospects, "crm_lead_fid", "prospect_id", "prospects"),
                                         ("web_form_submissions", web, "lead_id", "submission_id", "submissions")):
        store.write(table, point_at_survivors(rows, link, survivors))
        named = rows.select(F.col(link).alias("lead_id"), key).join(survivors, "lead_id", "left_semi").groupBy("lead_id").agg(
            F.count_distinct(key).alias(name))
        out = out.join(named, "lead_id", "left")
    return out.select("lead_id", "survivor_lead_id", "outcome", "merges",
                      *[F.coalesce(n, F.lit(0)).alias(n) for n in ("prospects", "submissions")])


LEAD_MERGE_RESOLUTION_SQL = f"""
WITH RECURSIVE leads AS (SELECT ID, MASTERRECORDID AS master FROM ({LEAD_FULL_WIDTH_STAGING_SQL}) WHERE ID IS NOT NULL),
most AS (SELECT count(*) AS n FROM leads WHERE master IS NOT NULL),
walk AS (
  SELECT ID AS lead_id, master AS cur, CAST(1 AS BIGINT) AS merges FROM leads WHERE master IS NOT NULL
  UNION ALL
  SELECT w.lead_id, l.master, w.merges + 1 FROM walk w JOIN leads l ON l.ID = w.cur
  WHERE l.master IS NOT NULL AND w.merges <= (SELECT n FROM most)),
ends AS (SELECT lead_id, arg_max(cur, merges) AS last, max(merges) AS merges, max(merges) > (SELECT n FROM most) AS in_loop
         FROM walk GROUP BY lead_id)
SELECT lead_id, CASE WHEN NOT in_loop THEN last END AS survivor_lead_id,
       CASE WHEN in_loop THEN 'loop' WHEN last IN (SELECT ID FROM leads) THEN 'found' ELSE 'outside' END AS outcome,
       CASE WHEN NOT in_loop THEN merges END AS merges,
       (SELECT count(DISTINCT prospect_id) FROM prospect_landing p WHERE p.crm_lead_fid = e.lead_id) AS prospects,
       (SELECT count(DISTINCT submission_id) FROM web_form_submissions w WHERE w.lead_id = e.lead_id) AS submissions
FROM ends e"""
