"""People: management chains of CRM users and identity resolution across systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import email_key, nonblank_email_key
from strata.operators.graph import ancestor_tables, chain_depths, climb, connected_components
from strata.operators.survivorship import Tier, precedence
from strata.plans.common import inputs, job_store
from strata.plans.person_models import sanitized_leads
from strata.plans.staging import current_leads

MANAGER_LEVEL = 4


def hierarchy_levels(users: DataFrame) -> DataFrame:
    """Each user's level, top manager and level-4 manager, or ``in_loop`` when the chain loops.

    A manager_id matching no user makes the user a top (level 1). Levels,
    tops and loops come from binary-lifting tables; the level-4 member of a
    chain is the user's ancestor ``level - 4`` steps up.
    """
    ids = users.select(F.col("user_id").alias("__uid"))
    parents = users.join(ids, users["manager_id"] == ids["__uid"], "left").select(
        F.col("user_id").alias("node"), F.col("__uid").alias("parent"))
    n = users.count()
    tables = ancestor_tables(parents, n)
    depths = chain_depths(tables)
    levels = depths.select("node", (F.col("depth") + 1).cast("int").alias("level"), "root", "in_loop")
    start = levels.where(~F.col("in_loop") & (F.col("level") >= MANAGER_LEVEL)).select(
        "node", F.col("node").alias("cur"), (F.col("level") - MANAGER_LEVEL).alias("__up"))
    l4 = climb(start, tables, "__up").select(F.col("node").alias("__l4_node"), F.col("cur").alias("l4"))
    names = users.select(F.col("user_id").alias("__nid"), F.col("full_name").alias("__nname"))
    out = levels.join(l4, levels["node"] == l4["__l4_node"], "left").join(
        names, F.col("l4") == names["__nid"], "left")
    loop = F.col("in_loop")
    return out.select(
        F.col("node").alias("user_id"),
        F.when(~loop, F.col("level")).alias("level"),
        F.when(~loop, F.col("root")).alias("top_manager_id"),
        F.col("l4").alias("level_4_manager_id"),
        F.col("__nname").alias("level_4_manager_name"),
        loop.alias("in_loop"))


def owner_hierarchy_levels(spark: SparkSession, root: str) -> DataFrame:
    (users,) = inputs(spark, root, "crm_users")
    return hierarchy_levels(users)


OWNER_HIERARCHY_LEVELS_SQL = """
WITH RECURSIVE walk(user_id, cur, steps) AS (
  SELECT user_id, user_id, 0 FROM crm_users
  UNION ALL
  SELECT w.user_id, p.user_id, w.steps + 1
  FROM walk w JOIN crm_users c ON c.user_id = w.cur JOIN crm_users p ON p.user_id = c.manager_id
  WHERE w.steps < (SELECT count(*) FROM crm_users)),
ends AS (SELECT user_id, max(steps) AS depth, max(steps) >= (SELECT count(*) FROM crm_users) AS in_loop
         FROM walk GROUP BY user_id),
tops AS (SELECT e.user_id, e.in_loop, CASE WHEN NOT e.in_loop THEN e.depth + 1 END AS level,
                (SELECT w.cur FROM walk w WHERE w.user_id = e.user_id AND w.steps = e.depth) AS top
         FROM ends e),
l4 AS (SELECT t.user_id, w.cur AS l4 FROM tops t JOIN walk w ON w.user_id = t.user_id
       WHERE NOT t.in_loop AND t.level >= 4 AND w.steps = t.level - 4)
SELECT t.user_id, CAST(t.level AS INTEGER) AS level, CASE WHEN NOT t.in_loop THEN t.top END AS top_manager_id,
       l4.l4 AS level_4_manager_id, u.full_name AS level_4_manager_name, t.in_loop
FROM tops t LEFT JOIN l4 ON l4.user_id = t.user_id LEFT JOIN crm_users u ON u.user_id = l4.l4"""


def owner_l4_managers(leads: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Each lead's owner level and level-4 manager name from the owner's chain."""
    h = hierarchy.select(F.col("user_id").alias("__uid"), "level", "level_4_manager_name")
    joined = leads.join(h, leads["OWNERID"] == h["__uid"], "left")
    return joined.select(F.col("ID").alias("lead_id"), F.col("OWNERID").alias("owner_id"),
                         F.col("level").alias("owner_level"),
                         F.col("level_4_manager_name").alias("owner_l4_manager"))


def lead_owner_l4_manager(spark: SparkSession, root: str) -> DataFrame:
    landing, users = inputs(spark, root, "lead_landing", "crm_users")
    return owner_l4_managers(current_leads(landing), hierarchy_levels(users))


# --- identity graph -------------------------------------------------------------

def identity_graph(sanitized: DataFrame) -> DataFrame:
    """Connected components of records sharing an email or linked by an explicit CRM lead id.

    Every record is a node labelled by its record key; every non-empty
    normalized email is an unlabelled hub node linked to its records, so a
    shared email costs one edge per record instead of one per pair. Marketing
    and web records link to the CRM record whose id equals their
    ``crm_lead_id``; links to absent records are dropped by the join.
    """
    recs = sanitized.where(F.col("source_system_record_id").isNotNull()).select(
        F.concat_ws(":", "source_system_name", "source_system_record_id").alias("record_key"),
        "source_system_name", "source_system_record_id", "crm_lead_id",
        nonblank_email_key("email").alias("email_key"))
    record_nodes = recs.select(F.col("record_key").alias("node"), F.col("record_key").alias("label"))
    hub_nodes = recs.where("email_key IS NOT NULL").select(
        F.concat(F.lit("\u0000email:"), "email_key").alias("node")).distinct() \
        .select("node", F.lit(None).cast("string").alias("label"))
    email_edges = recs.where("email_key IS NOT NULL").select(
        F.col("record_key").alias("src"), F.concat(F.lit("\u0000email:"), "email_key").alias("dst"))
    sfdc = recs.where(F.col("source_system_name") == "sfdc").select(
        F.col("source_system_record_id").alias("__sfdc_id"), F.col("record_key").alias("dst"))
    linking = recs.where(F.col("source_system_name").isin("mkt", "web") & F.col("crm_lead_id").isNotNull())
    link_edges = linking.join(sfdc, linking["crm_lead_id"] == sfdc["__sfdc_id"], "inner").select(
        F.col("record_key").alias("src"), "dst")
    labels = connected_components(record_nodes.unionByName(hub_nodes), email_edges.unionByName(link_edges))
    clustered = recs.join(labels.select(F.col("node").alias("record_key"), F.col("label").alias("cluster_id")),
                          "record_key")
    sizes = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "cluster_id").select("record_key", "source_system_name", "cluster_id",
                                                      "cluster_size")


def _sanitized(spark: SparkSession, root: str) -> DataFrame:
    landing, prospects, web, users = inputs(spark, root, "lead_landing", "prospect_landing",
                                            "web_form_submissions", "crm_users")
    return sanitized_leads(landing, prospects, web, users)


def lead_identity_graph(spark: SparkSession, root: str) -> DataFrame:
    return identity_graph(_sanitized(spark, root))


def golden_records(sanitized: DataFrame, graph: DataFrame) -> DataFrame:
    """One record per identity cluster; each field by source precedence CRM, marketing, web."""
    keyed = sanitized.select(
        F.concat_ws(":", "source_system_name", "source_system_record_id").alias("record_key"),
        "source_system_name", "source_system_record_id", email_key("email").alias("email_key"),
        "first_name", "last_name", "company", "country")
    joined = keyed.join(graph.select("record_key", "cluster_id"), "record_key")
    tiers = [Tier(s, "source_system_name", "max", i) for i, s in enumerate(("sfdc", "mkt", "web"))]
    fields = ["email_key", "first_name", "last_name", "company", "country"]
    sfdc_id = F.when(F.col("source_system_name") == "sfdc", F.col("source_system_record_id"))
    return joined.groupBy("cluster_id").agg(
        *[precedence(f, tiers).alias(f) for f in fields],
        F.sort_array(F.collect_set(sfdc_id)).alias("sfdc_ids"),
        F.count(F.lit(1)).alias("records"))


def lead_golden_record(spark: SparkSession, root: str) -> DataFrame:
    """Writes the golden person record table, one row per identity cluster."""
    sanitized = _sanitized(spark, root)
    store = job_store(spark, "golden_record")
    stored = store.write("sanitized_lead", sanitized)
    graph = store.write("identity_graph", identity_graph(stored))
    return store.write("golden_record", golden_records(stored, graph))


LEAD_OWNER_L4_MANAGER_SQL = OWNER_HIERARCHY_LEVELS_SQL.rsplit("SELECT t.user_id", 1)[0] + """,
h AS (SELECT t.user_id, CAST(t.level AS INTEGER) AS level, u.full_name AS l4_name
      FROM tops t LEFT JOIN l4 ON l4.user_id = t.user_id LEFT JOIN crm_users u ON u.user_id = l4.l4),
leads AS (SELECT * FROM lead_landing WHERE ID IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY ID ORDER BY SFK_RECORD_UPDATE_DT DESC NULLS LAST,
                                     LOAD_DATETIME DESC NULLS LAST) = 1)
SELECT l.ID AS lead_id, l.OWNERID AS owner_id, h.level AS owner_level, h.l4_name AS owner_l4_manager
FROM leads l LEFT JOIN h ON h.user_id = l.OWNERID"""

_GRAPH_CTE = """,
recs AS (SELECT source_system_name || ':' || source_system_record_id AS record_key, *,
                lower(trim(email)) AS email_key
         FROM mapped WHERE source_system_record_id IS NOT NULL),
edges AS (
  SELECT a.record_key AS a, b.record_key AS b FROM recs a JOIN recs b ON a.email_key = b.email_key
  WHERE a.email_key <> ''
  UNION
  SELECT a.record_key, b.record_key FROM recs a JOIN recs b
    ON b.source_system_name = 'sfdc' AND b.source_system_record_id = a.crm_lead_id
  WHERE a.source_system_name IN ('mkt', 'web')),
und AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reach(a, b) AS (SELECT record_key, record_key FROM recs UNION SELECT r.a, u.b FROM reach r JOIN und u ON u.a = r.b),
cl AS (SELECT a AS record_key, min(b) AS cluster_id FROM reach GROUP BY a),
graph AS (SELECT r.record_key, r.source_system_name, c.cluster_id,
                 count(*) OVER (PARTITION BY c.cluster_id) AS cluster_size
          FROM recs r JOIN cl c USING (record_key))"""


def _graph_sql() -> str:
    from strata.plans.person_models import sanitized_rows_sql

    return "WITH RECURSIVE" + sanitized_rows_sql(None) + _GRAPH_CTE


LEAD_IDENTITY_GRAPH_SQL = _graph_sql() + "\nSELECT * FROM graph"


def _tier_sql(col: str) -> str:
    parts = [f"max({col}) FILTER (WHERE r.source_system_name = '{s}')" for s in ("sfdc", "mkt", "web")]
    return f"coalesce({', '.join(parts)}) AS {col}"


LEAD_GOLDEN_RECORD_SQL = _graph_sql() + """
SELECT g.cluster_id, """ + ", ".join(_tier_sql(c) for c in ["email_key", "first_name", "last_name", "company",
                                                            "country"]) + """,
       coalesce(list_sort(list(DISTINCT r.source_system_record_id) FILTER (WHERE r.source_system_name = 'sfdc')),
                []::VARCHAR[]) AS sfdc_ids,
       count(*) AS records
FROM recs r JOIN graph g USING (record_key) GROUP BY g.cluster_id"""
