"""Engagement analytics over the reaction feed.

Every job counts a reaction once per id (re-delivered copies are identical)
and keeps soft-deleted reactions unless it says otherwise. Reactions are
aggregated to one row per content item (and day) *before* they meet the
content tables, so a content item that takes a large share of all
reactions never lands whole in one join task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.casts import safe_ratio
from starmart.functions.dates import month_start, to_day, week_start
from starmart.operators.aggregates import once_per_id
from starmart.operators.windows import top_n_per_group
from starmart.plans.common import Tables, read_tables
from starmart.schemas import CONTENT_TABLES


def is_like() -> Column:
    return F.col("action") == "like"


def is_view() -> Column:
    return F.col("action") == "view"


def reactions_once(reactions: DataFrame, *cols: str) -> DataFrame:
    """Reactions reduced to ``cols`` (plus id), once per reaction id."""
    return once_per_id(reactions.select("id", *cols))


def content_items(tables: Tables, types: Mapping[str, str] = CONTENT_TABLES,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Every content item as ``content_type, content_id`` (+ extra columns)."""
    out = None
    for ctype, table in types.items():
        df = tables[table]
        cols = [F.lit(ctype).alias("content_type"), F.col("id").alias("content_id")]
        for e in extra:
            cols.append((F.col(e) if e in df.columns else F.lit(None)).alias(e))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


# ---------------------------------------------------------------------------


def build_engagement_daily_series(t: Tables) -> DataFrame:
    """Daily likes and views per content item, for items with activity that day."""
    r = reactions_once(t["reactions"], "content_type", "content_id", "action", "updated_at")
    r = r.where(F.col("content_id").isNotNull() & F.col("updated_at").isNotNull())
    return (r.groupBy("content_type", "content_id", to_day("updated_at").alias("day"))
            .agg(F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views")))


def engagement_daily_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_engagement_daily_series(read_tables(spark, source_dir, ["reactions"]))


ENGAGEMENT_DAILY_SERIES_SQL = """
WITH r AS (SELECT DISTINCT * FROM reactions)
SELECT content_type, content_id, CAST(updated_at AS DATE) AS day,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views
FROM r WHERE content_id IS NOT NULL AND updated_at IS NOT NULL
GROUP BY ALL
"""


def build_doctor_content_engagement_daily(t: Tables) -> DataFrame:
    """Per doctor and day, likes and views on the articles, stories and music they own."""
    owned = {"article": "articles", "story": "stories", "music": "musics"}
    r = reactions_once(t["reactions"], "content_type", "content_id", "action", "updated_at")
    r = r.where(F.col("updated_at").isNotNull() & F.col("content_id").isNotNull()
                & F.col("content_type").isin(list(owned)))
    per_item = (r.groupBy("content_type", "content_id", to_day("updated_at").alias("day"))
                .agg(F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views")))
    items = content_items(t, owned, extra=("doctor_id",)).where(F.col("doctor_id").isNotNull())
    joined = per_item.join(items, ["content_type", "content_id"], "inner")
    measures = []
    for ctype in ("article", "story", "music"):
        is_t = F.col("content_type") == ctype
        measures.append(F.sum(F.when(is_t, F.col("likes")).otherwise(0)).cast("bigint")
                        .alias(f"{ctype}_likes"))
        measures.append(F.sum(F.when(is_t, F.col("views")).otherwise(0)).cast("bigint")
                        .alias(f"{ctype}_views"))
    out = joined.groupBy("doctor_id", "day").agg(*measures)
    return out.select("doctor_id", "day", "article_likes", "article_views", "story_likes",
                      "story_views", "music_likes", "music_views")


def doctor_content_engagement_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_doctor_content_engagement_daily(
        read_tables(spark, source_dir, ["articles", "stories", "musics", "reactions"]))


DOCTOR_CONTENT_ENGAGEMENT_DAILY_SQL = """
WITH r AS (SELECT DISTINCT * FROM reactions
           WHERE updated_at IS NOT NULL AND content_id IS NOT NULL),
items AS (
  SELECT 'article' AS ct, id, doctor_id FROM articles
  UNION ALL SELECT 'story', id, doctor_id FROM stories
  UNION ALL SELECT 'music', id, doctor_id FROM musics
)
SELECT i.doctor_id, CAST(r.updated_at AS DATE) AS day,
  count(*) FILTER (WHERE r.content_type = 'article' AND action = 'like') AS article_likes,
  count(*) FILTER (WHERE r.content_type = 'article' AND action = 'view') AS article_views,
  count(*) FILTER (WHERE r.content_type = 'story' AND action = 'like') AS story_likes,
  count(*) FILTER (WHERE r.content_type = 'story' AND action = 'view') AS story_views,
  count(*) FILTER (WHERE r.content_type = 'music' AND action = 'like') AS music_likes,
  count(*) FILTER (WHERE r.content_type = 'music' AND action = 'view') AS music_views
FROM r JOIN items i ON r.content_type = i.ct AND r.content_id = i.id
WHERE i.doctor_id IS NOT NULL
GROUP BY 1, 2
"""



def build_specialist_engagement_monthly(t: Tables) -> DataFrame:
    """Per doctor specialty and month, likes, views and engaged items on doctors' content.

    Likes and views of articles, stories and music count once per reaction
    id, by the month of ``updated_at``. They are reduced to one row per item
    and month before meeting the content and doctor tables, so a hot item
    ships one row per task; the specialty then comes from the item's doctor.
    ``items`` counts the items with at least one like or view that month.
    Items without a doctor, or whose doctor is unknown, are left out.
    """
    owned = {"article": "articles", "story": "stories", "music": "musics"}
    r = reactions_once(t["reactions"], "content_type", "content_id", "action", "updated_at")
    r = r.where(F.col("updated_at").isNotNull() & F.col("content_id").isNotNull()
                & F.col("content_type").isin(list(owned)) & (is_like() | is_view()))
    per_item = (r.groupBy("content_type", "content_id", month_start("updated_at").alias("month"))
                .agg(F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views")))
    items = content_items(t, owned, extra=("doctor_id",)).where(F.col("doctor_id").isNotNull())
    doctors = t["doctors"].select(F.col("id").alias("doctor_id"), "specialist")
    joined = (per_item.join(items, ["content_type", "content_id"], "inner")
              .join(doctors, "doctor_id", "inner"))
    return joined.groupBy("specialist", "month").agg(
        F.sum("likes").cast("bigint").alias("likes"),
        F.sum("views").cast("bigint").alias("views"),
        F.count(F.lit(1)).cast("bigint").alias("items"))


def specialist_engagement_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_specialist_engagement_monthly(
        read_tables(spark, source_dir, ["articles", "stories", "musics", "doctors", "reactions"]))


SPECIALIST_ENGAGEMENT_MONTHLY_SQL = """
WITH r AS (SELECT DISTINCT id, content_type, content_id, action, updated_at FROM reactions
           WHERE updated_at IS NOT NULL AND content_id IS NOT NULL
             AND action IN ('like', 'view') AND content_type IN ('article', 'story', 'music')),
items AS (
  SELECT 'article' AS ct, id, doctor_id FROM articles
  UNION ALL SELECT 'story', id, doctor_id FROM stories
  UNION ALL SELECT 'music', id, doctor_id FROM musics
),
per_item AS (
  SELECT content_type, content_id, CAST(date_trunc('month', updated_at) AS DATE) AS month,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views
  FROM r GROUP BY ALL
)
SELECT d.specialist, p.month, sum(p.likes) AS likes, sum(p.views) AS views, count(*) AS items
FROM per_item p JOIN items i ON p.content_type = i.ct AND p.content_id = i.id
JOIN doctors d ON d.id = i.doctor_id
GROUP BY 1, 2
"""


TOP_N = 10


def build_top_content_daily(t: Tables, n: int = TOP_N) -> DataFrame:
    """For each day and content type, the ``n`` most viewed existing items."""
    r = reactions_once(t["reactions"], "content_type", "content_id", "action", "updated_at")
    r = r.where(is_view() & F.col("updated_at").isNotNull() & F.col("content_id").isNotNull())
    views = (r.groupBy(to_day("updated_at").alias("day"), "content_type", "content_id")
             .agg(F.count(F.lit(1)).alias("views")))
    # An inner join with the distinct item keys keeps the same rows as a semi
    # join, but the optimizer does not push it below the aggregation, so the
    # content tables meet one row per item and day, not every reaction.
    items = content_items(t).distinct()
    existing = views.join(items, ["content_type", "content_id"], "inner")
    ranked = top_n_per_group(existing, ["day", "content_type"],
                             [F.desc("views"), F.asc("content_id")], n)
    return ranked.select("day", "content_type", F.col("rank").cast("int").alias("rank"),
                         "content_id", "views")


def top_content_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_top_content_daily(
        read_tables(spark, source_dir, ["articles", "musics", "stories", "posts", "reactions"]))


TOP_CONTENT_DAILY_SQL = """
WITH r AS (SELECT DISTINCT * FROM reactions
           WHERE action = 'view' AND updated_at IS NOT NULL AND content_id IS NOT NULL),
items AS (
  SELECT 'article' AS ct, id FROM articles UNION ALL SELECT 'music', id FROM musics
  UNION ALL SELECT 'story', id FROM stories UNION ALL SELECT 'post', id FROM posts
),
v AS (
  SELECT CAST(updated_at AS DATE) AS day, content_type, content_id, count(*) AS views
  FROM r WHERE EXISTS (SELECT 1 FROM items WHERE ct = content_type AND id = content_id)
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day, content_type
                               ORDER BY views DESC, content_id ASC) AS rank FROM v
)
SELECT day, content_type, CAST(rank AS INTEGER) AS rank, content_id, views
FROM ranked WHERE rank <= 10
"""


def build_never_engaged_content(t: Tables) -> DataFrame:
    """Content items that never received any reaction."""
    touched = t["reactions"].select("content_type", "content_id").distinct()
    items = content_items(t, extra=("doctor_id", "created_at"))
    return (items.join(touched, ["content_type", "content_id"], "left_anti")
            .select("content_type", "content_id",
                    F.col("doctor_id").cast("bigint").alias("doctor_id"), "created_at"))


def never_engaged_content(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_never_engaged_content(
        read_tables(spark, source_dir, ["articles", "musics", "stories", "posts", "reactions"]))


NEVER_ENGAGED_CONTENT_SQL = """
WITH items AS (
  SELECT 'article' AS content_type, id AS content_id, doctor_id, created_at FROM articles
  UNION ALL SELECT 'music', id, doctor_id, created_at FROM musics
  UNION ALL SELECT 'story', id, doctor_id, created_at FROM stories
  UNION ALL SELECT 'post', id, CAST(NULL AS BIGINT), created_at FROM posts
)
SELECT * FROM items i WHERE NOT EXISTS (
  SELECT 1 FROM reactions r WHERE r.content_type = i.content_type AND r.content_id = i.content_id)
"""


def build_soft_deleted_likes_daily(t: Tables) -> DataFrame:
    """Per content type and day, likes and how many were later withdrawn."""
    r = reactions_once(t["reactions"], "content_type", "action", "updated_at", "deleted_at")
    r = r.where(is_like() & F.col("updated_at").isNotNull())
    out = (r.groupBy("content_type", to_day("updated_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("likes"),
                F.count(F.col("deleted_at")).alias("withdrawn")))
    return out.withColumn("withdrawn_share", safe_ratio("withdrawn", "likes"))


def soft_deleted_likes_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_soft_deleted_likes_daily(read_tables(spark, source_dir, ["reactions"]))


SOFT_DELETED_LIKES_DAILY_SQL = """
WITH r AS (SELECT DISTINCT * FROM reactions WHERE action = 'like' AND updated_at IS NOT NULL)
SELECT content_type, CAST(updated_at AS DATE) AS day, count(*) AS likes,
       count(deleted_at) AS withdrawn,
       CAST(count(deleted_at) AS DOUBLE) / count(*) AS withdrawn_share
FROM r GROUP BY ALL
"""


def build_user_engagement_summary(t: Tables) -> DataFrame:
    """Per user: likes, views, distinct items touched, first and last activity."""
    r = reactions_once(t["reactions"], "user_id", "content_type", "content_id", "action",
                       "updated_at")
    r = r.where(F.col("user_id").isNotNull())
    return r.groupBy("user_id").agg(
        F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views"),
        F.count_distinct("content_type", "content_id").alias("items"),
        F.min("updated_at").alias("first_at"), F.max("updated_at").alias("last_at"))


def user_engagement_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_user_engagement_summary(read_tables(spark, source_dir, ["reactions"]))


USER_ENGAGEMENT_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM reactions WHERE user_id IS NOT NULL)
SELECT user_id, count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(DISTINCT (content_type, content_id)) FILTER (WHERE content_id IS NOT NULL) AS items,
       min(updated_at) AS first_at, max(updated_at) AS last_at
FROM r GROUP BY user_id
"""


def build_engagement_weekly_rollup(t: Tables) -> DataFrame:
    """Weekly likes, views and distinct engaged items per content type (weeks start Monday)."""
    r = reactions_once(t["reactions"], "content_type", "content_id", "action", "updated_at")
    r = r.where(F.col("updated_at").isNotNull() & F.col("content_id").isNotNull())
    return (r.groupBy("content_type", week_start("updated_at").alias("week_start"))
            .agg(F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views"),
                 F.count_distinct("content_id").alias("engaged_items")))


def engagement_weekly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_engagement_weekly_rollup(read_tables(spark, source_dir, ["reactions"]))


ENGAGEMENT_WEEKLY_ROLLUP_SQL = """
WITH r AS (SELECT DISTINCT * FROM reactions
           WHERE updated_at IS NOT NULL AND content_id IS NOT NULL)
SELECT content_type, CAST(date_trunc('week', updated_at) AS DATE) AS week_start,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(DISTINCT content_id) AS engaged_items
FROM r GROUP BY ALL
"""


def build_reaction_hourly_profile(t: Tables) -> DataFrame:
    """Share of each (content type, action)'s reactions falling in each hour of day."""
    r = reactions_once(t["reactions"], "content_type", "action", "updated_at")
    r = r.where(F.col("updated_at").isNotNull())
    counts = (r.groupBy("content_type", "action", F.hour("updated_at").alias("hour"))
              .agg(F.count(F.lit(1)).alias("reactions")))
    total = F.sum("reactions").over(Window.partitionBy("content_type", "action"))
    return counts.withColumn("share", F.col("reactions").cast("double") / total) \
        .select("content_type", "action", F.col("hour").cast("int").alias("hour"),
                "reactions", "share")


def reaction_hourly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_reaction_hourly_profile(read_tables(spark, source_dir, ["reactions"]))


REACTION_HOURLY_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT * FROM reactions WHERE updated_at IS NOT NULL),
c AS (SELECT content_type, action, CAST(hour(updated_at) AS INTEGER) AS hour,
             count(*) AS reactions FROM r GROUP BY ALL)
SELECT content_type, action, hour, reactions,
       CAST(reactions AS DOUBLE) / sum(reactions) OVER (PARTITION BY content_type, action) AS share
FROM c
"""


def build_content_conversion(t: Tables) -> DataFrame:
    """Per article, music and story item: all-time views, likes and like-to-view ratio."""
    types = {k: v for k, v in CONTENT_TABLES.items() if k != "post"}
    r = reactions_once(t["reactions"], "content_type", "content_id", "action")
    r = r.where(F.col("content_type").isin(list(types)) & F.col("content_id").isNotNull())
    counts = (r.groupBy("content_type", "content_id")
              .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")))
    items = content_items(t, types).distinct()
    out = items.join(counts, ["content_type", "content_id"], "left")
    out = out.withColumns({"views": F.coalesce("views", F.lit(0)),
                           "likes": F.coalesce("likes", F.lit(0))})
    return out.select("content_type", "content_id", "views", "likes",
                      safe_ratio("likes", "views").alias("like_rate"))


def content_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_content_conversion(
        read_tables(spark, source_dir, ["articles", "musics", "stories", "reactions"]))


CONTENT_CONVERSION_SQL = """
WITH r AS (SELECT DISTINCT * FROM reactions),
items AS (
  SELECT DISTINCT * FROM (
    SELECT 'article' AS content_type, id AS content_id FROM articles
    UNION ALL SELECT 'music', id FROM musics UNION ALL SELECT 'story', id FROM stories)
),
c AS (SELECT content_type, content_id,
             count(*) FILTER (WHERE action = 'view') AS views,
             count(*) FILTER (WHERE action = 'like') AS likes
      FROM r GROUP BY ALL)
SELECT i.content_type, i.content_id, COALESCE(c.views, 0) AS views,
       COALESCE(c.likes, 0) AS likes,
       CASE WHEN COALESCE(c.views, 0) = 0 THEN NULL
            ELSE CAST(c.likes AS DOUBLE) / c.views END AS like_rate
FROM items i LEFT JOIN c USING (content_type, content_id)
"""


def build_daily_active_users(t: Tables) -> DataFrame:
    """Per day, distinct users active through reactions, posts, moods or consultations.

    Activity is first reduced to one row per (day, user) with a flag per
    source, then counted per day: two evenly spread aggregations.
    """
    r = t["reactions"].select("user_id", to_day("updated_at").alias("day"),
                              F.lit("r").alias("src"))
    p = t["posts"].select("user_id", to_day("created_at").alias("day"), F.lit("p").alias("src"))
    m = t["moods"].select("user_id", F.col("date").alias("day"), F.lit("m").alias("src"))
    c = t["consultations"].select("user_id", to_day("updated_at").alias("day"),
                                  F.lit("c").alias("src"))
    acts = r.unionByName(p).unionByName(m).unionByName(c).where(
        F.col("user_id").isNotNull() & F.col("day").isNotNull())
    per_user = acts.groupBy("day", "user_id").agg(
        *[F.max(F.col("src") == s).alias(s) for s in ("r", "p", "m", "c")])
    return per_user.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if("r").alias("reacting_users"), F.count_if("p").alias("posting_users"),
        F.count_if("m").alias("mood_users"), F.count_if("c").alias("consulting_users"))


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_daily_active_users(
        read_tables(spark, source_dir, ["reactions", "posts", "moods", "consultations"]))


DAILY_ACTIVE_USERS_SQL = """
WITH a AS (
  SELECT user_id, CAST(updated_at AS DATE) AS day, 'r' AS src FROM reactions
  UNION ALL SELECT user_id, CAST(created_at AS DATE), 'p' FROM posts
  UNION ALL SELECT user_id, date, 'm' FROM moods
  UNION ALL SELECT user_id, CAST(updated_at AS DATE), 'c' FROM consultations
)
SELECT day, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE src = 'r') AS reacting_users,
       count(DISTINCT user_id) FILTER (WHERE src = 'p') AS posting_users,
       count(DISTINCT user_id) FILTER (WHERE src = 'm') AS mood_users,
       count(DISTINCT user_id) FILTER (WHERE src = 'c') AS consulting_users
FROM a WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY day
"""


def build_forum_activity_daily(t: Tables) -> DataFrame:
    """Per forum and day: new posts and likes received by the forum's posts."""
    posts = t["posts"].where(F.col("forum_id").isNotNull())
    new_posts = (posts.where(F.col("created_at").isNotNull())
                 .groupBy("forum_id", to_day("created_at").alias("day"))
                 .agg(F.count(F.lit(1)).alias("new_posts")))
    r = reactions_once(t["reactions"], "content_type", "content_id", "action", "updated_at")
    r = r.where((F.col("content_type") == "post") & is_like() & F.col("updated_at").isNotNull()
                & F.col("content_id").isNotNull())
    per_post = (r.groupBy(F.col("content_id").alias("post_id"),
                          to_day("updated_at").alias("day"))
                .agg(F.count(F.lit(1)).alias("likes")))
    owners = posts.select(F.col("id").alias("post_id"), "forum_id").distinct()
    likes = (per_post.join(owners, "post_id", "inner")
             .groupBy("forum_id", "day").agg(F.sum("likes").cast("bigint").alias("post_likes")))
    out = new_posts.join(likes, ["forum_id", "day"], "full")
    out = out.select("forum_id", "day",
                     F.coalesce("new_posts", F.lit(0)).cast("bigint").alias("new_posts"),
                     F.coalesce("post_likes", F.lit(0)).cast("bigint").alias("post_likes"))
    return out.where((F.col("new_posts") > 0) | (F.col("post_likes") > 0))


def forum_activity_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_forum_activity_daily(read_tables(spark, source_dir, ["posts", "reactions"]))


FORUM_ACTIVITY_DAILY_SQL = """
WITH p AS (SELECT * FROM posts WHERE forum_id IS NOT NULL),
np AS (SELECT forum_id, CAST(created_at AS DATE) AS day, count(*) AS new_posts
       FROM p GROUP BY ALL),
r AS (SELECT DISTINCT * FROM reactions
      WHERE content_type = 'post' AND action = 'like' AND updated_at IS NOT NULL),
pl AS (SELECT p.forum_id, CAST(r.updated_at AS DATE) AS day, count(*) AS post_likes
       FROM r JOIN (SELECT DISTINCT id, forum_id FROM p) p ON r.content_id = p.id GROUP BY ALL)
SELECT COALESCE(np.forum_id, pl.forum_id) AS forum_id, COALESCE(np.day, pl.day) AS day,
       COALESCE(np.new_posts, 0) AS new_posts, COALESCE(pl.post_likes, 0) AS post_likes
FROM np FULL JOIN pl ON np.forum_id = pl.forum_id AND np.day = pl.day
"""


def build_user_signup_cohort_retention(t: Tables) -> DataFrame:
    """Per signup month, how many of its users reacted in each later month."""
    users = t["users"].select(F.col("id").alias("user_id"),
                              month_start("created_at").alias("cohort_month"))
    sizes = users.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    r = t["reactions"].where(F.col("user_id").isNotNull() & F.col("updated_at").isNotNull())
    active = r.select("user_id", month_start("updated_at").alias("activity_month")).distinct()
    joined = (active.join(users, "user_id", "inner")
              .where(F.col("activity_month") >= F.col("cohort_month")))
    counts = joined.groupBy("cohort_month", "activity_month").agg(
        F.count_distinct("user_id").alias("active_users"))
    out = counts.join(sizes, "cohort_month", "inner")
    return out.select(
        "cohort_month", "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_after"),
        "cohort_size", "active_users")


def user_signup_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_user_signup_cohort_retention(read_tables(spark, source_dir, ["users", "reactions"]))


USER_SIGNUP_COHORT_RETENTION_SQL = """
WITH u AS (SELECT id AS user_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month
           FROM users),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM u GROUP BY 1),
a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', updated_at) AS DATE) AS activity_month
      FROM reactions WHERE user_id IS NOT NULL AND updated_at IS NOT NULL),
c AS (SELECT u.cohort_month, a.activity_month, count(DISTINCT a.user_id) AS active_users
      FROM a JOIN u USING (user_id) WHERE a.activity_month >= u.cohort_month GROUP BY 1, 2)
SELECT c.cohort_month, c.activity_month,
       CAST(date_diff('month', c.cohort_month, c.activity_month) AS INTEGER) AS months_after,
       s.cohort_size, c.active_users
FROM c JOIN s USING (cohort_month)
"""
