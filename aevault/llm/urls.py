"""URL filters: a few written rules, and association rules learnt from what they decide.

Written rules allow or block a host with its subdomains, from a path on. They decide part
of the URLs and so label them. FP-growth finds combinations of URL tokens that nearly
always come with one verdict; these decide the rest. All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aevault.llm.blocks import checkpointed
from aevault.operators.keys import sized_for_broadcast

# Verdict, host and path of each written rule.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CLASS = "verdict="


def host_of(url: str) -> Column:
    """The host of a URL, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: str) -> Column:
    """The path of a URL, as written; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def url_tokens(host: str = "host", path: str = "path") -> Column:
    """Distinct labels of the host and words of the path, marked by where they stand; numbers are left out."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(F.split(F.translate(path, _UPPER, _LOWER), r"[^\p{L}\p{N}]+"), lambda x: F.concat(F.lit("path:"), x))
    return F.sort_array(F.array_distinct(F.filter(F.concat(labels, words), lambda x: ~x.rlike(r":[0-9]*$"))))


def written_rule(rules: Sequence[tuple[str, str, str]], host: str = "host", path: str = "path") -> Column:
    """The longest rule that fits, as struct ``rule, verdict``; null if none does."""
    out = None
    for verdict, of, start in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r)):
        fits = ((F.col(host) == of) | F.col(host).endswith(f".{of}")) & F.col(path).startswith(start)
        found = F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(fits, found) if out is None else out.when(fits, found)
    return out


def learn_token_rules(
    labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.8, max_rows: int = 200_000, max_tokens: int = 12
) -> DataFrame:
    """Token combinations that nearly always come with one verdict, from rows of ``tokens`` and ``verdict``.

    Kept are combinations in at least ``min_support`` of the rows, of which at least
    ``min_confidence`` have the verdict. About ``max_rows`` rows are learnt from, picked by a
    hash of all their columns, and ``max_tokens`` tokens of each, since the combinations double with
    each token. Returns ``tokens, verdict, confidence, support``; no rows from none.
    """
    known = labelled.where("verdict IS NOT NULL")
    share = max_rows / max(1, known.count())
    picked = F.pmod(F.xxhash64(*known.columns), F.lit(1_000_000)) < int(share * 1_000_000)
    items = F.array_append(F.slice("tokens", 1, max_tokens), F.concat(F.lit(_CLASS), "verdict"))
    rows = checkpointed(known.where(picked).select(items.alias("items")))
    if rows.isEmpty():
        return labelled.sparkSession.createDataFrame([], "tokens array<string>, verdict string, confidence double, support double")
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(rows).associationRules
    to = F.col("consequent")[0]
    found = mined.where(to.startswith(_CLASS) & ~F.exists("antecedent", lambda x: x.startswith(_CLASS)))
    verdict = F.substring(to, len(_CLASS) + 1, 100).alias("verdict")
    return checkpointed(found.select(F.sort_array("antecedent").alias("tokens"), verdict, "confidence", "support"))


def match_token_rules(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The best rule for each distinct token set in ``sets``: ``tokens, verdict`` for those with any.

    Rules are indexed by their first token; a set meets only the rules listed under its own
    tokens. The most confident rule wins, then the one with more support, then more tokens.
    """
    index = rules.select(F.col("tokens")[0].alias("token"), F.col("tokens").alias("needed"), F.col("verdict"), "confidence", "support")
    met = sets.withColumn("token", F.explode("tokens")).join(index, "token").where(F.size(F.array_except("needed", "tokens")) == 0)
    rank = F.struct("confidence", "support", F.size("needed"), "needed", "verdict")
    return met.groupBy("tokens").agg(F.max_by("verdict", rank).alias("verdict"))


def judge_urls(df: DataFrame, url: str = "url", rules: Sequence[tuple[str, str, str]] = RULES, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to each URL.

    The longest written rule that fits decides and is named, as its host and path; a rule
    fits its host and all subdomains if the path starts with the rule's. Other URLs are decided
    by the token rules learnt from those, and by ``default`` where no token rule matches.

    A null URL, or one without ``://``, has an empty host and path. Repeated rows are each
    judged. Columns of ``df`` named like an added column are replaced.
    """
    df = df.drop("host", "path", "rule", "verdict")
    parts = df.select("*", host_of(url).alias("host"), path_of(url).alias("path"))
    judged = parts.withColumn("__found", written_rule(rules)).withColumn("__tokens", url_tokens())
    orderable = [c for c, t in df.dtypes if not t.startswith(("map", "variant"))]
    known = judged.where("__found IS NOT NULL").select(F.col("__tokens").alias("tokens"), F.col("__found.verdict").alias("verdict"), F.xxhash64(*orderable).alias("row"))
    learnt = learn_token_rules(known)
    # URLs differ in rare tokens; by the tokens that rules use, few kinds of them are left.
    used = learnt.select(F.explode("tokens").alias("token")).agg(F.collect_set("token").alias("__used"))
    judged = judged.crossJoin(F.broadcast(used))
    judged = judged.withColumn("__tokens", F.when(F.col("__found").isNull(), F.array_intersect("__tokens", "__used"))).drop("__used")
    kinds = judged.where("__tokens IS NOT NULL").select(F.col("__tokens").alias("tokens")).distinct()
    matched = match_token_rules(kinds, learnt).select(F.col("tokens").alias("__tokens"), F.col("verdict").alias("__matched"))
    out = judged.join(sized_for_broadcast(checkpointed(matched)), "__tokens", "left")
    verdict = F.coalesce("__found.verdict", "__matched", F.lit(default))
    return out.select(*[F.col(f"`{c}`") for c in df.columns], "host", "path", F.col("__found.rule").alias("rule"), verdict.alias("verdict"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")).drop("url")
