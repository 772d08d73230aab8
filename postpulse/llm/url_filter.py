"""Allow or block web pages by URL: a list of rules first, then boosted trees on the wording of the URL."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources.tables import read_table

#: Verdict and host/path of each rule.
RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/")]
#: The trees are fitted on at most so many labelled URLs, those with the smallest hashes.
TRAINING_URLS = 10_000
FEATURES = ["url_length", "host_length", "host_depth", "path_length", "path_depth", "digit_ratio", "entropy",
            "n_params", "n_hyphens", "suffix_urls", "suffix_blocked"]
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_parts(pages: DataFrame, url_column: str) -> DataFrame:
    """Add host (A-Z lower-cased) and path; both are empty for a null URL or one without ``://``."""
    url = F.coalesce(F.col(url_column), F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, SMALL),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def matching_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits host and path, as struct of rule and verdict, else null.

    Of rules of equal length the one with the longer host wins. The list becomes
    one expression, so it suits up to some hundreds of rules.
    """
    found = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), -r[1].index("/"))):
        host, path = rule[:rule.index("/")], rule[rule.index("/"):]
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def entropy(text: Column) -> Column:
    """Bits per character."""
    def add(total: Column, character: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, character))) / F.length(text)
        return total - share * F.log2(share)

    characters = F.array_remove(F.array_distinct(F.split(text, "")), "")
    return F.aggregate(characters, F.lit(0.0), add)


def with_features(pages: DataFrame, url_column: str) -> DataFrame:
    """Add the lexical features; pages must have host, path and label (1.0 block, 0.0 allow, or null).

    A suffix is the last label of the host. Its statistics are the number of its
    URLs (as a logarithm) and the share of blocked ones among those labelled,
    drawn to one half where few are.
    """
    url = F.coalesce(F.col(url_column), F.lit(""))
    host, path = F.col("host"), F.col("path")
    suffixes = pages.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(
        F.log10(F.count(F.lit(1))).alias("suffix_urls"),
        ((F.coalesce(F.sum("label"), F.lit(0.0)) + 5) / (F.count("label") + 10)).alias("suffix_blocked"))
    return pages.withColumns({
        "suffix": F.substring_index(host, ".", -1),
        "url_length": F.length(url), "host_length": F.length(host), "path_length": F.length(path),
        "host_depth": F.regexp_count(host, F.lit(r"\.")), "path_depth": F.regexp_count(path, F.lit("/[^/]")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": entropy(url), "n_params": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
        "n_hyphens": F.regexp_count(host, F.lit("-")),
    }).join(suffixes, "suffix")


def fitted(labelled: DataFrame, rows: int = TRAINING_URLS):
    """Boosted trees for the features of ``labelled`` (features, label), or None unless both labels occur."""
    sample = labelled.orderBy(F.xxhash64(*FEATURES), *FEATURES).limit(rows).select("features", "label").checkpoint()
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    # Both verdicts weigh the same, so that a list of mostly blocking rules doesn't make trees that block.
    weight = F.when(F.col("label") == 1, 1 / counts[1.0]).otherwise(1 / counts[0.0]) * sum(counts.values()) / 2
    return GBTClassifier(maxIter=20, maxDepth=4, seed=7, weightCol="weight").fit(sample.withColumn("weight", weight))


def judged(pages: DataFrame, rules: list[tuple[str, str]] = RULES, id_column: str = "page_id",
           url_column: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, score.

    URLs that a rule fits get its verdict and serve as labelled examples; the
    others get the verdict of trees trained on those (score: probability of
    block). While the examples lack one of the verdicts, nothing can be
    learned and URLs without a rule are allowed.
    """
    found = with_parts(pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url")), "url")
    found = found.withColumn("found", matching_rule(rules)).withColumn(
        "label", F.when(F.col("found").isNotNull(), (F.col("found.verdict") == "block").cast("double")))
    described = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(found, "url"))
    model = fitted(described.filter("label is not null"))
    columns = ["page_id", "host", "path", "found.rule"]
    if model is None:
        return found.select(*columns, F.coalesce("found.verdict", F.lit("allow")).alias("verdict"),
                            F.lit(None).cast("double").alias("score"))
    learned = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    return model.transform(described).select(
        *columns, F.coalesce("found.verdict", learned).alias("verdict"),
        vector_to_array("probability")[1].alias("score"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for the URL of every page."""
    return judged(read_table(spark, data_dir, "pages"))


#: Host, path and rule of page_verdicts.
PAGE_RULES_SQL = r"""
with parts as (
    select page_id, case when contains(url, '://') then url[instr(url, '://') + 3:] else '' end as rest from pages),
split as (
    select page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) as path
    from parts),
rules (host, path) as (values ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/'))
select s.page_id, s.host, s.path, arg_max(r.host || r.path, length(r.host || r.path)) as rule
from split s left join rules r on ends_with('.' || s.host, '.' || r.host) and starts_with(s.path, r.path)
group by all
"""
