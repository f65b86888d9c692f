"""URL verdicts from listed rules, and from trust and distrust passed along links between hosts.

A host with pages that rules allow is a trusted seed, one with blocked pages a distrusted seed.  Trust flows along
links (personalised PageRank); distrust flows against them, to the hosts that link to blocked ones.  Subdomains
of one site (`www.`, `m.`, `blog.`) count as linked both ways.  A page without a rule is blocked when its host
has gathered more distrust than trust.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakscore.llm.tables import saved

RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
# Endings of two labels under which each name is a site of its own: registries', hosting services' and reserved ones.
SHARED_ENDINGS = (
    "co.uk org.uk ac.uk gov.uk me.uk com.au net.au org.au edu.au gov.au co.nz org.nz co.za co.jp or.jp ne.jp ac.jp co.kr co.in com.br "
    "com.ar com.mx com.co com.cn com.tw com.hk com.sg com.my com.tr com.ua com.pl co.il co.id co.th blogspot.com wordpress.com "
    "github.io gitlab.io netlify.app herokuapp.com example.com example.net example.org"
).split()
ROUNDS_A_TABLE = 5


def host_and_path(url: str = "url") -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty where it is null or has no `://`."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def longest_rule(rules: tuple[tuple[str, str], ...], host: F.Column, path: F.Column) -> tuple[F.Column, F.Column]:
    """The longest rule that fits the host or a parent domain and starts the path, and its verdict; else nulls."""
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts as (source, target, n), n counting pages; a host and its site link both ways."""
    host, _ = host_and_path()
    targets = F.array_distinct(F.transform(F.expr(f"regexp_extract_all(html, r'{LINK.replace(chr(39), chr(92) + 'x27')}', 1)"), lambda x: F.translate(x, UPPER, LOWER)))
    linked = pages.select(host.alias("source"), F.explode(targets).alias("target"))
    ending = F.substring_index("source", ".", -2)
    site = F.when(ending.isin(SHARED_ENDINGS), F.substring_index("source", ".", -3)).otherwise(ending)
    inner = pages.select(host.alias("source")).distinct().where(~F.col("source").rlike(r"\.\d+(:|$)")).select("source", site.alias("target"))
    every = linked.union(inner).union(inner.select("target", "source"))
    return every.where("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.count("*").alias("n"))


def spread(links: DataFrame, seeds: DataFrame, rounds: int, damping: float) -> DataFrame:
    """Scores (kind, host, score) after `rounds` of passing on seeds (kind, host, score).

    `trust` goes from source to target, `distrust` from target to source.  A host shares its score over its links
    in proportion to n, and the seeds get 1 - damping of theirs anew in every round.
    """
    forward = links.select(F.lit("trust").alias("kind"), "source", "target", "n")
    both = forward.union(links.select(F.lit("distrust"), "target", "source", "n"))
    total = both.groupBy("kind", "source").agg(F.sum("n").alias("total"))
    shares = saved(both.join(total, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (F.col("n") / F.col("total")).alias("share")))
    anew = seeds.select("kind", "host", (F.col("score") * (1 - damping)).alias("score"))
    scores = seeds
    for number in range(rounds):
        passed = scores.join(shares, ["kind", "host"]).select("kind", F.col("target").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"))
        scores = passed.union(anew).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if number % ROUNDS_A_TABLE == ROUNDS_A_TABLE - 1:
            scores = saved(scores)
    return scores


def judge_urls(
    pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, rounds: int = 10, damping: float = 0.85, least_trust: float = 1.0
) -> DataFrame:
    """Per page: page_id, host, path, rule, verdict (allow or block), trust and distrust of its host.

    pages has page_id, url and html; other columns are ignored.  Rules are (host/path prefix, verdict) pairs.  A
    page without a rule is blocked if its host's trust is below least_trust times its distrust.  A null or
    broken URL has no host, hence no rule, no trust and no distrust, and is allowed.
    """
    host, path = host_and_path()
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, listed = longest_rule(rules, F.col("host"), F.col("path"))
    judged = judged.select("*", rule.alias("rule"), listed.alias("listed"))
    known = judged.where("listed is not null and host <> ''").groupBy("host").agg(F.avg((F.col("listed") == "allow").cast("double")).alias("allowed"))
    kinds = F.explode(F.map_from_arrays(F.array(F.lit("trust"), F.lit("distrust")), F.array("allowed", 1 - F.col("allowed"))))
    seeds = saved(known.select("host", kinds.alias("kind", "score")).where("score > 0").select("kind", "host", "score"))
    scores = spread(host_links(pages), seeds, rounds, damping)
    by_kind = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    hosts = scores.groupBy("host").agg(by_kind("trust"), by_kind("distrust"))
    found = judged.join(hosts, "host", "left").fillna(0.0, ["trust", "distrust"])
    by_score = F.when(F.col("trust") < least_trust * F.col("distrust"), "block").otherwise("allow")
    return found.select("page_id", "host", "path", "rule", F.coalesce("listed", by_score).alias("verdict"), "trust", "distrust")
