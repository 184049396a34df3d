"""Allows or blocks pages by their URL: listed rules first, boosted trees on lexical features for the rest."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regioncast.session import cut_lineage

RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
TRAINING_URLS = 20_000
SUFFIX_CELLS = 4096
FOLDS = 5
FEATURES = ["length", "host_length", "depth", "labels", "digits", "hyphens", "entropy", "parameters", "suffix_share", "suffix_blocked"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty for a null url or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1)).otherwise(F.lit(None))
    after = F.coalesce(url.substr(F.length(rest) + 4, F.length(url)), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    return F.translate(host, upper, upper.lower()), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule whose host is the url's or a parent domain and whose path the url's starts with, else null."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with the features that need the url alone, and the cell of its suffix."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    count = lambda text, pattern: F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("double")
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0),
                          lambda total, c: total - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    return urls.withColumns({
        "length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"), "depth": count("path", "/[^/]"),
        "labels": count("host", "[^.]+"), "digits": count(url, "[0-9]") / size, "hyphens": count("host", "-"),
        "entropy": entropy, "parameters": count(url, "[?&][^=&#]+="),
        "cell": F.pmod(F.xxhash64(F.substring_index("host", ".", -1)), F.lit(SUFFIX_CELLS)).cast("int")})


def judge_urls(pages: DataFrame, rules=RULES, training_urls: int = TRAINING_URLS) -> DataFrame:
    """(page_id, host, path, rule, verdict, blocked_probability) for every row of ``pages`` (page_id, url).

    Urls that a rule fits take its verdict and are the labelled examples. The trees learn from about ``training_urls`` of them
    at most, chosen by the hash of the url; suffix statistics come from all rows but those of the url's own fifth, so that
    no url is described by its own label. Without examples of both
    verdicts there is nothing to learn, and urls without a rule take the only verdict seen, or allow. Null urls are judged as empty.
    """
    host, path = url_parts(F.col("url"))
    named = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    listed = F.lit(None).cast("string")
    for rule, verdict in rules:
        listed = F.when(F.col("rule") == rule, verdict).otherwise(listed)
    known = cut_lineage(lexical_features(named.withColumn("listed", listed)))
    label = F.when(F.col("listed") == "block", 1.0).when(F.col("listed") == "allow", 0.0)
    known = known.withColumn("fold", F.pmod(F.xxhash64("url", F.lit(3)), F.lit(FOLDS)).cast("int"))
    cells = cut_lineage(known.groupBy("cell", "fold").agg(F.count("*").alias("rows"), F.count(label).alias("examples"), F.coalesce(F.sum(label), F.lit(0.0)).alias("blocks")))
    rows, examples, blocks = cells.agg(F.sum("rows"), F.sum("examples"), F.sum("blocks")).first()
    result = ["page_id", "host", "path", "rule"]
    if not examples or blocks in (0, examples):
        only = "block" if examples and blocks else "allow"
        return known.select(*result, F.coalesce("listed", F.lit(only)).alias("verdict"), F.lit(None).cast("double").alias("blocked_probability"))
    sums = cells.groupBy("cell").agg(*(F.sum(c).alias(f"all_{c}") for c in ("rows", "examples", "blocks")))
    others = lambda c: F.col(f"all_{c}") - F.col(c)
    # At most a row for each cell and fold.
    cells = cells.join(sums, "cell").select("cell", "fold", (F.col("all_rows") / rows).alias("suffix_share"),
                                            ((others("blocks") + blocks / examples) / (others("examples") + 1)).alias("suffix_blocked"))
    ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known.join(F.broadcast(cells), ["cell", "fold"]))
    chosen = F.pmod(F.xxhash64("url", F.lit(7)), F.lit(1 << 20)) < training_urls / examples * (1 << 20)
    trees = GBTClassifier(maxIter=15, maxDepth=4, seed=7, labelCol="label")
    model = trees.fit(cut_lineage(ready.withColumn("label", label).where(F.col("label").isNotNull() & chosen).select("features", "label")))
    judged = model.transform(ready)
    return judged.select(*result, F.coalesce("listed", F.when(F.col("prediction") == 1, "block").otherwise("allow")).alias("verdict"),
                         vector_to_array("probability")[1].alias("blocked_probability"))


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Allow or block for every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
