"""Judge pages by their URL: named rules first, and boosted trees for all others.

The trees see only the letters of a URL: length, depth, share of digits, entropy,
parameters, hyphens and how all fetched pages under the same host suffix have
fared. They learn from a sample of these pages: a URL is labelled as unwanted if
its page shows hardly any text.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formtable.llm.storage import stored
from formtable.llm.words import word_array
from formtable.sources.tables import read_table

# Host, with all its subdomains, and beginning of the path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

SAMPLE = 20_000  # labelled URLs that the trees are fitted to, about
LEAST_WORDS = 50  # a page that shows fewer is unwanted
SUFFIX_PRIOR = 20.0  # pages that the overall share counts for in a suffix's share
FEATURES = ["chars", "depth", "digits", "entropy", "parameters", "hyphens", "suffix_share", "suffix_pages"]


@dataclass
class UrlFilter:
    """Trees and suffix statistics; without both labels there are no trees, and ``share`` decides."""
    share: float
    suffixes: DataFrame
    trees: GBTClassificationModel | None


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty if the URL is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, parts, 1), ascii_uppercase, ascii_lowercase),
            F.regexp_extract(url, parts, 2))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule that fits the host or a parent domain and the start of the path, else null."""
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return F.concat(F.lit("."), host).endswith("." + name) & path.startswith(slash + start)

    longest_first = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in longest_first], F.lit(None).cast("string"))


def with_features(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """``urls`` with the lexical features that need no statistics, and the host's ``suffix``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    host, path = host_and_path(url)
    chars = F.greatest(F.length(url), F.lit(1)).cast("double")

    def information(letter: Column) -> Column:
        share = (F.length(url) - F.length(F.replace(url, letter, F.lit("")))) / chars
        return F.when(share > 0, -share * F.log2(share)).otherwise(0.0)

    letters = F.array_distinct(F.split(url, ""))
    return urls.withColumns({
        "chars": F.length(url).cast("double"),
        "depth": (F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))).cast("double"),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / chars,
        "entropy": F.aggregate(F.filter(letters, lambda c: c != ""), F.lit(0.0), lambda s, c: s + information(c)),
        "parameters": F.length(F.regexp_replace(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), "[^=]", "")).cast("double"),
        "hyphens": F.length(F.regexp_replace(url, "[^-]", "")).cast("double"),
        "suffix": F.substring_index(host, ".", -2)})


def _vectors(urls: DataFrame, suffixes: DataFrame, share: float) -> DataFrame:
    known = urls.join(suffixes, "suffix", "left").fillna({"suffix_share": share, "suffix_pages": 0.0})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)


def learn_url_filter(labelled: DataFrame, sample: int = SAMPLE) -> UrlFilter:
    """Learn from ``labelled(url, unwanted)``, where ``unwanted`` is 0 or 1; null labels are left out.

    Suffix statistics cover all rows; the trees are fitted to about ``sample`` of
    them. Other columns of ``labelled`` help to tell rows with the same URL apart.
    """
    row = [c for c in labelled.columns if c != "unwanted"]
    urls = stored(with_features(labelled.withColumn("unwanted", F.col("unwanted").cast("double")))
                  .select(*row, "suffix", "unwanted").where("unwanted is not null"), "labelled-urls")
    counts = stored(urls.groupBy("suffix").agg(F.count(F.lit(1)).alias("pages"), F.sum("unwanted").alias("bad")), "url-suffixes")
    pages, bad = counts.agg(F.coalesce(F.sum("pages"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0.0))).first()
    share = bad / pages if pages else 0.0
    suffixes = counts.select(
        "suffix", ((F.col("bad") + SUFFIX_PRIOR * share) / (F.col("pages") + SUFFIX_PRIOR)).alias("suffix_share"),
        F.log1p("pages").alias("suffix_pages"))
    if share in (0.0, 1.0):
        return UrlFilter(share, suffixes, None)
    some = urls.where(F.pmod(F.xxhash64(*row), F.lit(max(1, pages // sample))) == 0)
    examples = stored(_vectors(with_features(some), suffixes, share).select("features", "unwanted"), "url-examples")
    trees = GBTClassifier(labelCol="unwanted", maxIter=10, maxDepth=3, stepSize=0.3, seed=1)
    return UrlFilter(share, suffixes, trees.fit(examples))


def judge_urls(pages: DataFrame, model: UrlFilter, rules: dict[str, str] = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``score``, the trees' probability of unwanted.

    ``pages`` needs a ``url``. A null or malformed URL has an empty host and path,
    so that only the trees judge it. Columns of ``pages`` that already have one of
    these five names are replaced.
    """
    host, path = host_and_path(F.col("url"))
    own = pages.drop("host", "path", "rule", "verdict", "score").columns
    urls = _vectors(with_features(pages.select("url", F.struct(*own).alias("page"))), model.suffixes, model.share)
    if model.trees:
        urls = model.trees.transform(urls).withColumn("score", vector_to_array("probability")[1])
    else:
        urls = urls.withColumn("score", F.lit(model.share))
    urls = urls.withColumns({"host": host, "path": path}).withColumn(
        "rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    named = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()])
    verdict = F.coalesce(named, F.when(F.col("score") > 0.5, "block").otherwise("allow"))
    return urls.withColumn("verdict", verdict).select(
        "page.*", "host", "path", "rule", "verdict", "score")


def shows_little(html: Column) -> Column:
    """1 if a page shows fewer than ``LEAST_WORDS`` words of text, else 0; null if there is no page."""
    hidden = r"(?is)<!--.*?-->|<(script|style|nav|title)\b.*?</\1\s*>|<[^>]*>"
    return (F.size(word_array(F.regexp_replace(html, hidden, " "))) < LEAST_WORDS).cast("int")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URLs of all pages by what all fetched pages show."""
    pages = read_table(spark, tables_dir, "pages")
    unwanted = F.when(F.col("html").isNotNull(), shows_little(F.col("html")))
    model = learn_url_filter(pages.select("page_id", "url", unwanted.alias("unwanted")))
    return judge_urls(pages.select("page_id", "url"), model).drop("url")
