"""URL filtering by rules, and by the link graph where no rule fits.

Hosts that rules allow pass trust along their links, and hosts that rules block
pass distrust back to the hosts that link to them.  All steps are DataFrame
operations over hosts and host links; only the verdicts touch all pages.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.sources.store import checkpointer

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = "(?s)^.*?://([^/?#]*)([^?#]*)"
ANCHOR = "(?i)<a\\s[^>]*?href\\s*=\\s*[\"']?\\s*(?:https?:)?//([^/?#\"'>\\s]+)"
DAMPING = 0.85
TOLERANCE = 0.01
STEPS_PER_SAVE = 4
MOST_DISTRUST = 0.5
SHARES = 64
BUSY_PART = 1000

#: Site rules: (host with its subdomains, start of the path, verdict).
SITE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def url_host(url: Column) -> Column:
    """The host of a URL with A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path of a URL, without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def fitting_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules for each of the distinct ``hosts``, longest first, as ``rules``.

    ``rules`` has ``rule_host``, ``rule_path`` and ``rule_verdict``.  A rule is for its
    host and all subdomains.  Hosts without rules are left out.
    """
    domains = F.expr("transform(sequence(1, size(split(host, '[.]'))), i -> array_join(slice(split(host, '[.]'), i, 1000), '.'))")
    rule = F.struct(
        (-F.length("rule_host") - F.length("rule_path")).alias("order"),
        F.concat("rule_host", "rule_path").alias("rule"),
        "rule_path",
        "rule_verdict",
    )
    fitting = hosts.withColumn("rule_host", F.explode(domains)).join(rules, "rule_host")
    return fitting.groupBy("host").agg(F.sort_array(F.collect_set(rule)).alias("rules"))


def longest_rule() -> Column:
    """The longest rule in ``rules`` whose path starts the page's ``path``; null if none."""
    return F.expr("get(filter(rules, r -> startswith(path, r.rule_path)), 0)")


def page_links(pages: DataFrame) -> DataFrame:
    """Links between hosts with their numbers: ``from_host``, ``to_host``, ``links``.

    ``pages`` has ``host`` and ``html``.  Counts anchors to other hosts, and one link
    each way between a host and the nearest parent domain that has pages too.
    """
    anchors = pages.where(F.contains("html", F.lit("//"))).select(
        F.col("host").alias("from_host"), F.explode(F.regexp_extract_all("html", F.lit(ANCHOR), 1)).alias("to_host")
    )
    anchors = anchors.withColumn("to_host", F.translate("to_host", UPPER, LOWER)).where("from_host != to_host and from_host != ''")
    hosts = pages.select("host").where("host != ''").distinct()
    parents = F.expr("transform(sequence(2, size(split(host, '[.]'))), i -> struct(i, array_join(slice(split(host, '[.]'), i, 1000), '.') as parent))")
    above = hosts.where("size(split(host, '[.]')) > 1").select("host", F.explode(parents).alias("up"))
    above = above.join(hosts.select(F.col("host").alias("parent")), F.expr("up.parent = parent"))
    above = above.groupBy("host").agg(F.min("up").alias("up")).select(F.col("host").alias("from_host"), F.col("up.parent").alias("to_host"))
    counted = anchors.groupBy("from_host", "to_host").agg(F.count("*").alias("links"))
    family = above.union(above.select("to_host", "from_host")).withColumn("links", F.lit(1).cast("long"))
    return counted.union(family).groupBy("from_host", "to_host").agg(F.sum("links").alias("links"))


def _distrusted(most_distrust: float) -> Column:
    return F.coalesce(F.col("distrust") > most_distrust * (F.col("trust") + F.col("distrust")), F.lit(False))


def propagate(
    links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE, most_distrust: float = MOST_DISTRUST
) -> DataFrame:
    """Personalised PageRank of trust along links and of distrust against them.

    ``links`` as from :func:`page_links`; ``seeds`` has ``host``, ``trust`` and
    ``distrust``, at least 0, once per host.  Returns ``host``, ``trust`` and
    ``distrust`` for every host that a seed reaches, as shares of what all seeds give.

    What seeds give is passed on step by step.  After ``n`` steps at most
    ``damping ** n`` of it is still on its way, so the least number of steps follows from
    ``tolerance``.  Steps go on while they reach new hosts or change which hosts have more
    than ``most_distrust`` of their score as distrust.
    """
    save = checkpointer(links.sparkSession)
    ways = links.select(F.lit("trust").alias("kind"), F.col("from_host").alias("host"), F.col("to_host").alias("next"), "links")
    ways = ways.union(links.select(F.lit("distrust"), "to_host", "from_host", "links"))
    leaving = ways.groupBy("kind", "host").agg(F.sum("links").alias("leaving"))
    ways = save(ways.join(leaving, ["kind", "host"]).select("kind", "host", "next", (damping * F.col("links") / F.col("leaving")).alias("part")))
    total = seeds.agg(F.sum(F.col("trust") + F.col("distrust"))).first()[0] or 1
    given = F.array(
        F.struct(F.lit("trust").alias("kind"), (F.col("trust") / total).alias("score")),
        F.struct(F.lit("distrust").alias("kind"), (F.col("distrust") / total).alias("score")),
    )
    moving = seeds.select("host", F.explode(given).alias("g")).select("g.kind", "host", "g.score").where("score > 0")
    reached = moving = save(moving)
    least_steps = math.ceil(math.log(tolerance) / math.log(damping))
    sides = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)) * (1 - damping) for kind in ("trust", "distrust")]
    sides = sides[0].alias("trust"), sides[1].alias("distrust")
    state = F.struct("host", F.col("trust") > 0, F.col("distrust") > 0, _distrusted(most_distrust))
    step, seen = 0, None
    while True:
        step += 1
        moving = moving.join(ways, ["kind", "host"]).select("kind", F.col("next").alias("host"), (F.col("score") * F.col("part")).alias("score"))
        moving = moving.groupBy("kind", "host").agg(F.sum("score").alias("score"))
        reached = reached.unionByName(moving)
        if step % STEPS_PER_SAVE == 0:
            reached = save(reached.groupBy("kind", "host").agg(F.sum("score").alias("score")))
            moving = save(moving)
            if moving.isEmpty():
                break
            if step + STEPS_PER_SAVE >= least_steps:
                now = reached.groupBy("host").agg(*sides).agg(F.count("*"), F.sum(F.xxhash64(state).cast("decimal(38,0)"))).first()
                if now == seen and step >= least_steps:
                    break
                seen = now
    return reached.groupBy("host").agg(*sides)


def busy_hosts(pages: DataFrame) -> list[str]:
    """Hosts that have more than one page in ``BUSY_PART``; there are fewer of them than that."""
    least = pages.count() / BUSY_PART
    return [row[0] for row in pages.groupBy("host").count().where(F.col("count") > least).collect()]


def with_host(pages: DataFrame, hosts: DataFrame, busy: list[str], how: str = "inner") -> DataFrame:
    """Join ``pages`` with one row per host.

    The rows of ``busy`` hosts are sent to their pages, so that no task gets all pages of such a host.
    """
    found = F.col("host").isin(busy)
    spread = pages.where(found).join(F.broadcast(hosts.where(found)), "host", how)
    return spread.union(pages.where(~found).join(hosts.where(~found), "host", how))


def judge_urls(pages: DataFrame, rules: DataFrame, most_distrust: float = MOST_DISTRUST) -> DataFrame:
    """Allow or block every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.  The
    longest fitting rule decides.  Where none fits, the page is blocked if more than
    ``most_distrust`` of its host's score is distrust.  Hosts that no seed reaches
    are allowed, and so are pages without a host.  Returns ``page_id``, ``host``,
    ``path``, ``rule`` (null if none), ``verdict``, ``trust`` and ``distrust``.
    """
    addresses = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    busy, save = busy_hosts(addresses), checkpointer(pages.sparkSession)
    fitting = save(fitting_rules(addresses.select("host").distinct(), rules))
    # pages of one host are counted in shares, as it may have a large part of all
    ruled = with_host(addresses, fitting, busy).select("host", longest_rule()["rule_verdict"].alias("kind"), F.pmod(F.xxhash64("page_id"), F.lit(SHARES)).alias("share"))
    counts = F.count_if(F.col("kind") == "allow").alias("trust"), F.count_if(F.col("kind") == "block").alias("distrust")
    seeds = ruled.repartition("host", "share").groupBy("host", "share").agg(*counts)
    seeds = seeds.groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
    links = page_links(pages.select(url_host(F.col("url")).alias("host"), "html"))
    scores = propagate(links, seeds.where("host != '' and trust + distrust > 0"), most_distrust=most_distrust)
    known = fitting.join(scores.withColumn("by_links", F.when(_distrusted(most_distrust), "block").otherwise("allow")), "host", "full")
    judged = with_host(addresses, save(known), busy, "left").withColumn("found", longest_rule())
    verdict = F.coalesce("found.rule_verdict", "by_links", F.lit("allow")).alias("verdict")
    return judged.select("page_id", "host", "path", "found.rule", verdict, "trust", "distrust")


def judged_pages(spark, data_dir: str) -> DataFrame:
    """Judge the url of every page by the site rules and the link graph."""
    rules = spark.createDataFrame(SITE_RULES, "rule_host string, rule_path string, rule_verdict string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)
