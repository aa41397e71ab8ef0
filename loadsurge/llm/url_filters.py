"""Allow and block rules for crawled addresses.

Checking every rule against every address is slow for long lists.  Each rule
names words that any address it fits must contain; it is filed under the one
that is rarest among the addresses at hand.  An address is cut into words, these
fetch the few rules filed under them, and only those run their regular
expressions.
"""

from __future__ import annotations

import re
import string
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsurge.llm.lookups import constant, let, lookup
from loadsurge.sources.tables import read_table

_HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_RULE = "struct<token:string,name:string,verdict:string,pattern:string,is_site:boolean>"


@dataclass(frozen=True)
class UrlRule:
    """A rule on host and path together; site rules outrank the others."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...] = field(default=())
    is_site: bool = False


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for the host before the first slash of ``site``, its subdomains, and paths that start with the rest."""
    host, slash, rest = site.partition("/")
    path = slash + rest
    # the last word of the path may go on in an address, so it is no whole word there
    tokens = re.findall("[a-z0-9]+", host.lower()) + re.findall(r"[a-z0-9]+(?=[^a-z0-9])", path.lower())
    pattern = rf"^(?:[^/]*\.)?{re.escape(host.lower())}(?=/){re.escape(path)}"
    return UrlRule(site, verdict, pattern, tuple(tokens), True)


#: Gambling and tracking hosts, whatever site or language they are under.
UNWANTED = (
    UrlRule("gambling: casino", "block", r"^[^/]*\bcasino\b", ("casino",)),
    UrlRule("gambling: bets", "block", r"^[^/]*\b(?:free|online|sports?)-bets\b", ("bets",)),
    # without a hyphen each spelling is a word of its own
    *(UrlRule("gambling: bets", "block", rf"^[^/]*\b{word}\b", (word,)) for word in ("freebets", "onlinebets", "sportbets", "sportsbets")),
    UrlRule("tracking: ads", "block", r"^[^/]*\bads[-.](?:track|serve|click)", ("ads",)),
)
#: Site policy of the crawl: what is taken from which hosts.
SITES = (
    site_rule("allow", "org/"),
    site_rule("block", "example.org/es/"),
    site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"),
    site_rule("block", "com/de/"),
)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty if it is null or has no ``://``."""
    known = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(known, _HOST_AND_PATH, 1)), F.regexp_extract(known, _HOST_AND_PATH, 2)


def words(address: Column) -> Column:
    return F.array_distinct(F.split(lower_ascii(address), "[^a-z0-9]+"))


def token_counts(addresses: DataFrame, rules: list[UrlRule] | tuple[UrlRule, ...], address: str) -> dict[str, int]:
    """How many addresses hold each word that the rules name; at most one row per such word is fetched."""
    wanted = sorted({t for r in rules for t in r.tokens})
    listed = lookup([{"token": t} for t in wanted], "token", "struct<token:string>")
    token = F.explode(F.filter(words(F.col(address)), lambda t: F.size(listed(t)) > 0))
    return {r["token"]: r["count"] for r in addresses.select(token.alias("token")).groupBy("token").count().collect()}


def judge(urls: DataFrame, rules: list[UrlRule] | tuple[UrlRule, ...], url: str = "url") -> DataFrame:
    """Add host, path, rule, pattern_rule and verdict to every row.

    ``rule`` is the longest site rule that fits and decides where there is one;
    otherwise ``pattern_rule``, the first fitting rule in alphabetic order, does.
    Addresses that no rule fits are allowed, null and broken ones too.  Columns of
    these names in ``urls`` are replaced; all other columns and all rows stay.
    """
    host, path = host_and_path(F.col(url))
    rows = urls.withColumns({"host": host, "path": path})
    address = F.concat("host", "path")
    counts = token_counts(rows.select(address.alias("address")), rules, "address")
    filed = [asdict(r) | {"token": min(r.tokens, key=lambda t: (counts.get(t, 0), t), default=None)} for r in rules]
    for rule in filed:
        del rule["tokens"]
    by_token = lookup([r for r in filed if r["token"]], "token", _RULE)
    always = constant([r for r in filed if not r["token"]], f"array<{_RULE}>")

    def fitting(address: Column) -> Column:
        candidates = F.concat(F.flatten(F.transform(words(address), by_token)), always)
        return F.filter(candidates, lambda r: F.rlike(address, r["pattern"]))

    def longest(found: Column) -> Column:
        sites = F.filter(found, lambda r: r["is_site"])
        return F.array_max(F.transform(sites, lambda r: F.struct(F.length(r["name"]), r["name"].alias("name"), r["verdict"].alias("verdict"))))

    def first(found: Column) -> Column:
        others = F.filter(found, lambda r: ~r["is_site"])
        return F.array_min(F.transform(others, lambda r: F.struct(r["name"].alias("name"), r["verdict"].alias("verdict"))))

    judged = rows.withColumn("_best", let(fitting(address), lambda f: F.struct(longest(f).alias("site"), first(f).alias("other"))))
    return judged.withColumns({
        "rule": F.col("_best.site.name"),
        "pattern_rule": F.col("_best.other.name"),
        "verdict": F.coalesce("_best.site.verdict", "_best.other.verdict", F.lit("allow")),
    }).drop("_best")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of every crawled page under the site policy and the unwanted hosts."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge(pages, SITES + UNWANTED).select("page_id", "host", "path", "rule", "verdict", "pattern_rule")
