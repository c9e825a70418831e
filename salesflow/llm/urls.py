"""URL filter: fixed rules first, then path templates learnt from labelled urls.

Per host the paths form a tree.  Level by level, a segment stays in the template only if the labels of the urls below it
differ from those of the other urls below its parent; all other segments become ``*``, which merges branches that look
alike.  This ends where too few labels are left to show a difference.  A template whose labelled urls are mostly bad is rejected, after smoothing by the
labels of its host and of all urls.  Everything here is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import tables

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (host, path prefix) and what becomes of urls there; of several that fit, the longest counts.
RULES = {
    ("org", "/"): "allow",
    ("example.org", "/es/"): "block",
    ("example.org", "/en/1"): "block",
    ("com", "/fr/"): "allow",
    ("com", "/de/"): "block",
}

#: By how many standard errors the labels below a segment must differ from those beside it.
MIN_Z = 2.0
#: Fewer labelled urls than this show no difference.
MIN_LABELS = 5
#: How many labelled urls the purity of the host, or of all urls, weighs as much as.
SMOOTHING = 5.0
#: Templates with a lower share of good urls are rejected.
MIN_PURITY = 0.5


def split_url(url: str | Column) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both empty without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.char_length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def match_rule(rules: dict[tuple[str, str], str]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none does."""
    rule = verdict = None
    for (host, prefix), decision in sorted(rules.items(), key=lambda x: -len("".join(x[0]))):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(prefix))
        rule = F.when(fits, host + prefix) if rule is None else rule.when(fits, host + prefix)
        verdict = F.when(fits, decision) if verdict is None else verdict.when(fits, decision)
    none = F.lit(None).cast("string")
    return (none, none) if rule is None else (rule, verdict)


def _smoothed(good: str, bad: str, prior: Column) -> Column:
    return (F.col(good) + SMOOTHING * prior) / (F.col(good) + F.col(bad) + SMOOTHING)


def learn_templates(urls: DataFrame) -> DataFrame:
    """The template of every distinct host and path, and its purity: (host, path, template, purity).

    ``urls`` has host, path and good, a boolean that is null for urls without a label.
    """
    count = (F.sum("n_good").alias("n_good"), F.sum("n_bad").alias("n_bad"))
    paths = urls.groupBy("host", "path").agg(F.count_if("good").alias("n_good"), F.count_if(~F.col("good")).alias("n_bad"))
    paths = tables.stored(paths.withColumn("template", F.lit("")), "url-paths")
    segments = F.filter(F.split("path", "/"), lambda x: x != "")
    depth = 0
    while True:
        level = paths.withColumn("segment", F.get(segments, F.lit(depth)))
        below = level.where("segment IS NOT NULL")
        above = below.groupBy("host", "template").agg(*(F.sum(c).alias(f"all_{c}") for c in ("n_good", "n_bad")))
        mixed = (F.col("all_n_good") > 0) & (F.col("all_n_bad") > 0)
        above = tables.stored(above.where(mixed & (F.expr("all_n_good + all_n_bad") >= 2 * MIN_LABELS)), "url-nodes")
        if above.isEmpty():  # no segment from here on can stay
            break
        own, rest = F.col("n_good") + F.col("n_bad"), F.expr("all_n_good + all_n_bad - n_good - n_bad")
        share = F.expr("all_n_good / (all_n_good + all_n_bad)")
        gap = F.abs(F.col("n_good") / own - F.expr("all_n_good - n_good") / rest)
        differs = gap * gap > MIN_Z**2 * share * (1 - share) * (1 / own + 1 / rest)
        stays = F.when((own >= MIN_LABELS) & (rest >= MIN_LABELS), differs).otherwise(False)
        values = below.groupBy("host", "template", "segment").agg(*count).where(own >= MIN_LABELS)
        fixed = values.join(above, ["host", "template"]).where(stays).select("host", "template", "segment", F.lit(True).alias("fixed"))
        level = level.join(fixed, ["host", "template", "segment"], "left")
        part = F.when(F.col("segment").isNull(), "").when(F.col("fixed"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        paths = tables.stored(level.withColumn("template", F.concat("template", part)).drop("segment", "fixed"), "url-paths")
        depth += 1
    paths = paths.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), F.greatest(F.size(segments) - depth, F.lit(0)))))
    total = paths.agg(F.sum("n_good"), F.sum("n_bad")).first()
    prior = F.lit((total[0] or 0) / (total[0] + total[1]) if total[0] or total[1] else 1.0)
    templates = paths.groupBy("host", "template").agg(F.sum("n_good").alias("n_good"), F.sum("n_bad").alias("n_bad"))
    hosts = templates.groupBy("host").agg(F.sum("n_good").alias("g"), F.sum("n_bad").alias("b"))
    hosts = hosts.select("host", _smoothed("g", "b", prior).alias("host_purity"))
    purity = _smoothed("n_good", "n_bad", F.col("host_purity")).alias("purity")
    templates = templates.join(hosts, "host").select("host", "template", purity)
    return paths.select("host", "path", "template").join(templates, ["host", "template"])


def judge_urls(urls: DataFrame, url: str = "url", good: str = "good", rules: dict[tuple[str, str], str] | None = None) -> DataFrame:
    """Add host, path, the rule that decides (if any), the path template, its purity and the verdict, allow or block.

    ``good`` tells whether a url is known to be good (true), bad (false) or has no label (null).  Urls that are null or
    have no ``://`` share the empty host and path.  Without any label, all urls that no rule fits are allowed.
    Repeated rows count each.  Input columns named like a new one are replaced.
    """
    host, path = split_url(url)
    rule, decision = match_rule(RULES if rules is None else rules)
    new = ("host", "path", "rule", "template", "purity", "verdict")
    kept = [c for c in urls.columns if c.lower() not in new]
    urls = urls.select(*kept, host.alias("host"), path.alias("path"))
    learnt = tables.stored(learn_templates(urls.select("host", "path", F.col(good).alias("good"))), "url-templates")
    verdict = F.coalesce(decision, F.when(F.col("purity") < MIN_PURITY, "block").otherwise("allow"))
    return urls.join(learnt, ["host", "path"]).select(*kept, "host", "path", rule.alias("rule"), "template", "purity", verdict.alias("verdict"))


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's url.

    A page shows the document whose number ends its path; the labels of that document are the page's.
    """
    pages = tables.read_table(spark, folder, "pages").select("page_id", "url")
    labels = tables.read_table(spark, folder, "labels")
    labels = labels.groupBy(F.col("doc_id").alias("number")).agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    number = F.regexp_extract(split_url("url")[1], r"/([0-9]{1,18})(?:\.\w+)?/?$", 1)
    pages = pages.withColumn("number", F.try_to_number(number, F.lit("9" * 18)).cast("long"))
    return judge_urls(pages.join(labels, "number", "left").drop("number")).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )
