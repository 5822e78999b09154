"""Which URLs to drop, from a few rules and the path templates of each host.

Rules settle the URLs they fit.  For the others, a tree of path templates is
built per host: at each level a segment that many pages share stays as it is,
and the varying ones (ids, titles) become ``*``.  The URLs that rules fit are
the labels: a template is rejected when the smoothed share of blocked ones
among them exceeds one half.  Templates with few labels or none take those of
similar ones, first on their host and then on others; what nothing speaks
against is allowed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from ..workspace import work_root
from .arrays import broadcast_if_small

#: Verdict, and the host and path prefix it holds for; the longest that fits decides.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
#: Path segments that are told apart; all further ones are one wildcard.
DEPTH = 6
#: A segment stays as it is when it holds at least this share of its branch.
COMMON = 0.05
LEAST_PAGES = 3
#: Labels, half of them blocked, that are added to those of each template.
PRIOR_LABELS = 4.0
#: Share of the labelled templates of a family that lean the same way if it
#: speaks for the others.
AGREED = 0.8


def host_of(url: Column) -> Column:
    """What follows the first ``://``, lower-cased in A-Z; empty if there is none."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule whose host is the URL's or above it and whose path
    begins the URL's; null if there is none."""
    out = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        own, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{own}") & path.startswith(slash + start)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def with_templates(urls: DataFrame) -> DataFrame:
    """Add ``template``, the place of each URL's path in its host's tree.

    The tree grows by one level at a time.  Only the segments that stay as they
    are get stored, so the plan has one join per level."""
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    urls = urls.withColumn("parts", parts).withColumn("template", F.lit(""))
    for level in range(DEPTH):
        part = F.get("parts", F.lit(level))
        urls = urls.withColumn("part", part).withColumn("node", F.xxhash64("host", "template", "part"))
        counts = (urls.filter(F.col("part").isNotNull())
                  .groupBy(F.xxhash64("host", "template").alias("branch"), "node").count())
        branches = counts.groupBy("branch").agg(F.sum("count").alias("pages"))
        common = (counts.filter(F.col("count") >= LEAST_PAGES).join(branches, "branch")
                  .filter(F.col("count") >= COMMON * F.col("pages"))
                  .select(F.col("node").alias("common")).distinct().checkpoint())
        named = F.when(F.col("common").isNotNull(), F.col("part")).otherwise(F.lit("*"))
        urls = (urls.join(broadcast_if_small(common), F.col("node") == F.col("common"), "left")
                .withColumn("template", F.when(F.col("part").isNull(), F.col("template")).otherwise(F.concat_ws("/", "template", named)))
                .drop("part", "node", "common"))
    deeper = F.size("parts") > DEPTH
    return urls.withColumn("template", F.when(deeper, F.concat("template", F.lit("/*"))).otherwise(F.col("template"))).drop("parts")


def _families(template: Column) -> Column:
    """Names of the families a template belongs to on its own host, nearest
    first.  From the last level up: templates that differ in one segment, then
    all below the same branch; at the top that is the whole host."""
    parts = F.slice(F.split(template, "/"), 2, DEPTH + 1)

    def at(level: Column) -> Column:
        above = F.slice(parts, F.lit(1), level - 1)
        same_form = F.concat(above, F.array(F.lit("*")), F.slice(parts, level + 1, F.size(parts)))
        return F.array(F.concat(F.lit("="), F.array_join(same_form, "/")), F.concat(F.lit("<"), F.array_join(above, "/")))

    levels = F.reverse(F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1))))
    return F.flatten(F.transform(levels, at))


def template_purity(urls: DataFrame) -> DataFrame:
    """``host``, ``template`` and ``purity``, the smoothed share of blocked
    URLs among the labels that speak for the template: one half if there are
    none.  ``urls`` has ``blocked``: 1, 0, or null where a URL has no label.

    A family speaks for its templates when nearly all of its labelled ones lean
    the same way.  Templates with labels join the nearest such family that they
    do not differ from by more than chance; those without take the nearest one,
    on other hosts if their own has none."""
    nodes = (urls.groupBy("host", "template")
             .agg(F.count("blocked").alias("labels"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked"))
             .withColumn("share", F.col("blocked") / F.greatest("labels", F.lit(1))).checkpoint())
    own = F.transform(_families(F.col("template")), lambda f: F.struct(F.col("host").alias("owner"), f.alias("family")))
    # Other hosts tell something only about a path that has a name in common with theirs.
    alike = F.array_insert(F.filter(_families(F.col("template")), lambda f: f.startswith("=")), 1, F.concat(F.lit("."), F.col("template")))
    others = F.transform(F.filter(alike, lambda f: f.rlike("(^.|/)[^*/]")),
                         lambda f: F.struct(F.lit(None).cast("string").alias("owner"), f.alias("family")))
    members = (nodes.select("*", F.posexplode(F.concat(own, others)).alias("distance", "f"))
               .withColumn("key", F.xxhash64(F.col("f.owner").isNull(), "f.owner", "f.family")))
    families = (members.filter("labels > 0").groupBy("key")
                .agg(F.sum("labels").alias("all_labels"), F.avg("share").alias("all_share"), F.avg(F.signum(F.col("share") - 0.5)).alias("lean"))
                .filter(F.abs("lean") >= 2 * AGREED - 1).drop("lean").checkpoint())
    error = F.sqrt(F.col("all_share") * (1 - F.col("all_share")) / F.col("labels"))
    joins = (F.col("labels") == 0) | (F.col("f.owner").isNotNull() & (F.abs(F.col("share") - F.col("all_share")) <= 2 * error))
    nearest = (members.join(broadcast_if_small(families), "key").filter(joins).groupBy("host", "template")
               .agg(F.min(F.struct("distance", "all_labels", "all_share")).alias("near")))
    labels, share = F.coalesce("near.all_labels", "labels"), F.coalesce("near.all_share", "share")
    return nodes.join(nearest, ["host", "template"], "left").select(
        "host", "template", ((labels * share + PRIOR_LABELS / 2) / (labels + PRIOR_LABELS)).alias("purity"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, the ``rule`` that
    fits or null, ``template``, ``purity`` and ``verdict``.  A null URL, or one
    without ``://``, has an empty host and path; further columns are ignored."""
    work_root(pages.sparkSession)
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    ruled = F.lit(None).cast("string")
    for verdict, rule in rules:
        ruled = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(ruled)
    urls = with_templates(urls.withColumn("ruled", ruled)).checkpoint()
    purity = template_purity(urls.withColumn("blocked", F.when(F.col("ruled") == "block", 1).when(F.col("ruled") == "allow", 0)))
    judged = F.when(F.col("purity") > 0.5, F.lit("block")).otherwise(F.lit("allow"))
    return urls.join(purity, ["host", "template"]).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"), "template", "purity")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its URL, before its text is read."""
    return judge_urls(spark.read.parquet(table_path(folder, "pages")))
