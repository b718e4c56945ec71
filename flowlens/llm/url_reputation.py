"""Judge web pages by their address: fixed rules first, then the reputation of the host.

Labelled pages say how often a host serves bad ones. Few labels say little, so a
host's rate is shrunk towards that of its registered domain, the domain's
towards that of its suffix and the suffix's towards that of all pages. How
strongly is estimated from the labels themselves (empirical Bayes with
beta-binomial levels). A host is blocked when even the lower bound of its rate
of bad pages is too high.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.sizing import DEFAULT_BROADCAST_ROWS
from flowlens.llm.frames import free_name, looked_up, stored

# A host is blocked if its rate of bad pages exceeds this with a probability of 95%.
MAX_BAD_RATE = 0.5
_Z95 = 1.6449
# Prior weight, in labelled pages, where the labels can't tell, and its range.
STRENGTH, MIN_STRENGTH, MAX_STRENGTH = 10.0, 1.0, 1000.0

# Common public suffixes of two labels; any other suffix is the last label.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp",
                      "or.jp", "com.br", "com.cn", "com.mx", "com.tr", "co.in", "co.kr", "co.za", "com.tw", "com.ar")


@dataclass(frozen=True)
class Rule:
    """A verdict on a host with all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"),
         Rule("net", "/es/", "block"), Rule("net", "/fr/", "block"))


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z lower-cased; empty without ``://`` or for NULL."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """The path up to the query or fragment; empty without ``://`` or for NULL."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_levels(host: Column, suffixes: Collection[str] = TWO_LABEL_SUFFIXES) -> list[Column]:
    """Host name without user, port and final dot; its registered domain; its suffix. Number addresses have no suffix."""
    name = F.regexp_extract(host, r"(?s)^(?:.*@)?(.*?)\.?(?::[0-9]*)?$", 1)
    two = F.substring_index(name, ".", -2)
    long = two.isin(list(suffixes)) if suffixes else F.lit(False)
    number = name.rlike(r"^[0-9.]+$|^\[")
    domain = F.when(number, name).when(long, F.substring_index(name, ".", -3)).otherwise(two)
    suffix = F.when(number, F.lit("")).when(long, two).otherwise(F.substring_index(name, ".", -1))
    return [name, domain, suffix]


def prior_strength(level: DataFrame) -> float:
    """How many labelled pages the rate of the level above is worth to a group of this level.

    Rows hold a group's labelled and bad pages (``n``, ``bad``) and those of
    the level above (``up_n``, ``up_bad``). If groups don't differ, their bad
    pages vary as in a random split. What they vary beyond that gives the
    correlation between pages of one group.
    """
    n, bad, up_n = F.col("n"), F.col("bad"), F.col("up_n")
    rate = F.try_divide("up_bad", "up_n")
    spread = rate * (1 - rate)
    chance = n * spread * F.try_divide(up_n - n, up_n - 1)
    found = level.where("n > 0 and up_n > n").agg(
        F.sum((bad - n * rate) ** 2 - chance).alias("excess"),
        F.sum(n * (n - 1) * spread * (1 - n / up_n)).alias("possible")).first()
    if not found.possible:
        return STRENGTH
    correlation = found.excess / found.possible
    return round(min(max(1 / correlation - 1, MIN_STRENGTH), MAX_STRENGTH), 6) if correlation > 0 else MAX_STRENGTH


def expecting(level: DataFrame) -> DataFrame:
    """Add the rate ``expected`` of each group before its own labels are seen, and how many labels that is ``worth``.

    It is the rate of the level above without this group, which rests on a
    number of labels itself. The fewer these are and the more groups differ,
    the less the expectation is worth.
    """
    strength = prior_strength(level)
    count = F.col("up_worth") + F.col("up_n") - F.col("n")
    return level.withColumns({
        "expected": (F.col("up_worth") * F.col("up_expected") + F.col("up_bad") - F.col("bad")) / count,
        "worth": count * strength / (count + strength + 1)})


def lower_bound(bad: Column, good: Column) -> Column:
    """The 5% quantile of a beta distribution, by the Wilson-Hilferty approximation of its F distribution."""
    good = F.greatest(good, F.lit(0.7))  # Below, the approximation has no solution.
    a, b = 1 / (9 * bad), 1 / (9 * good)
    root = F.sqrt(F.greatest((1 - b) ** 2 * a + (1 - a) ** 2 * b - _Z95 ** 2 * a * b, F.lit(0.0)))
    ratio = F.greatest(((1 - a) * (1 - b) - _Z95 * root) / ((1 - b) ** 2 - _Z95 ** 2 * b), F.lit(0.0)) ** 3
    return F.when((a < 1) & ((1 - a) ** 2 > _Z95 ** 2 * a), bad * ratio / (bad * ratio + good)).otherwise(0.0)


def host_reputations(pages: DataFrame, outcomes: DataFrame, suffixes: Collection[str] = TWO_LABEL_SUFFIXES,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """One row per host name of ``pages`` (``page_id``, ``url``) with what is known of it.

    ``outcomes`` (``page_id``, ``bad``) label some pages; of repeated labels
    one bad one decides, NULL ones count as none. Repeated pages count as often
    as they stand. ``n`` and ``bad`` are the host's labelled and bad pages,
    ``bad_rate`` and ``bad_rate_low`` the mean and the lower bound of its rate.
    Hosts without labels have the rate expected of their domain. A host's own
    pages don't count a second time in the rates of its domain and suffix.
    """
    name, domain, suffix = site_levels(host_of(F.col("url")), suffixes)
    sites = pages.select("page_id", name.alias("name"), domain.alias("domain"), suffix.alias("suffix"))
    labels = outcomes.where("bad is not null").groupBy("page_id").agg(F.max(F.col("bad").cast("int")).alias("found"))
    seen = sites.select("name", "domain", "suffix", F.lit(None).cast("int").alias("found")).union(
        sites.join(labels, "page_id").select("name", "domain", "suffix", "found"))
    hosts = stored(seen.groupBy("name", "domain", "suffix").agg(
        F.count("found").alias("n"), F.coalesce(F.sum("found"), F.lit(0)).alias("bad")), "hosts")

    def sums(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    def below(rows: DataFrame, above: DataFrame, key: str, own: str) -> DataFrame:
        up = above.select(key, *[F.col(c).alias(f"up_{c}") for c in ("n", "bad", "expected", "worth")])
        return expecting(stored(looked_up(rows, up, [key], F.col(own), max_broadcast_rows), f"{own}-rates"))

    domains = stored(sums(hosts, "domain", "suffix"), "domains")
    endings = stored(sums(domains, "suffix"), "suffixes")
    total = endings.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).first()
    endings = expecting(endings.withColumns({
        "up_n": F.lit(total.n), "up_bad": F.lit(total.bad), "up_expected": F.lit(0.5), "up_worth": F.lit(2.0)}))
    hosts = below(hosts, below(domains, endings, "suffix", "domain"), "domain", "name")
    bad = F.col("worth") * F.col("expected") + F.col("bad")
    good = F.col("worth") * (1 - F.col("expected")) + F.col("n") - F.col("bad")
    return hosts.select("name", "domain", "suffix", "n", "bad", (bad / (bad + good)).alias("bad_rate"),
                        lower_bound(bad, good).alias("bad_rate_low"))


def judged(pages: DataFrame, outcomes: DataFrame, column: str, rules: Sequence[Rule] = RULES, max_bad_rate: float = MAX_BAD_RATE,
           suffixes: Collection[str] = TWO_LABEL_SUFFIXES, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add a struct column with ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``bad_rate_low`` to pages with a ``url``.

    The longest rule that fits an address decides, of equally long ones the
    first. Without a rule, pages of hosts whose ``bad_rate_low`` exceeds
    ``max_bad_rate`` are blocked and all others allowed. Addresses that are
    NULL or have no ``://`` share the empty host. All rows and other columns
    stay, repeated rows included.
    """
    name, low = free_name(pages, "name"), free_name(pages, "bad_rate_low")
    known = stored(host_reputations(pages.select("page_id", "url"), outcomes, suffixes, max_broadcast_rows).select(
        F.col("name").alias(name), F.col("bad_rate_low").alias(low)), "reputations")
    url = F.col("url")
    host, path = host_of(url), path_of(url)
    rows = looked_up(pages.withColumn(name, site_levels(host, suffixes)[0]), known, [name],
                     F.coalesce(F.col("page_id").cast("string"), url), max_broadcast_rows)
    by_length = sorted(rules, key=lambda r: -len(r.text))
    own = F.col(column)

    def first_rule(value: str) -> Column:
        return F.coalesce(F.lit(None).cast("string"), *[
            F.when(r.fits(own["host"], own["path"]), F.lit(getattr(r, value))) for r in by_length])

    verdict = F.coalesce(first_rule("verdict"), F.when(F.col(low) > max_bad_rate, F.lit("block")), F.lit("allow"))
    return rows.withColumn(column, F.struct(host.alias("host"), path.alias("path"))).withColumn(
        column, F.struct(own["host"].alias("host"), own["path"].alias("path"), first_rule("text").alias("rule"),
                         verdict.alias("verdict"), F.col(low).alias("bad_rate_low"))).select(*pages.columns, column)


def allowed_pages(pages: DataFrame, outcomes: DataFrame, **options) -> DataFrame:
    """The pages that no rule and no host's reputation blocks; all their columns stay. Options are those of ``judged``."""
    column = free_name(pages, "judged")
    return judged(pages, outcomes, column, **options).where(F.col(column)["verdict"] == "allow").drop(column)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, its host and path, the rule that fits and the verdict.

    The table ``labels`` says which pages are bad: those of low quality and toxic ones.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    outcomes = labels.select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judged(pages, outcomes, "own").select("page_id", "own.*")
