"""URL filter: listed rules first, a learned judgement for the rest.

The judgement is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.url_labels import labelled_urls
from rivulet.session import configure

NGRAMS = (3, 4, 5)
FEATURES = 1 << 14

#: (verdict, host, path): for a host and all its subdomains, and paths that start so.
PAGE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower
    case; empty without ``://`` or for null."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, told apart. The top-level domain and
    a leading ``www`` or ``m`` say nothing about a page and are left out."""
    host = F.regexp_replace(host, r"^(www|m)\.|\.[^.]*$", "")

    def of(text: Column, mark: str) -> Column:
        return F.flatten(
            F.array(
                *(
                    F.transform(
                        F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))),
                        lambda i, n=n: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))),
                    )
                    for n in NGRAMS
                )
            )
        )

    return F.concat(of(F.concat(F.lit("^"), host, F.lit("$")), "h"), of(F.concat(path, F.lit("$")), "p"))


def _with_features(urls: DataFrame) -> DataFrame:
    return urls.withColumn("url_ngrams", _ngrams(F.col("host"), F.col("path")))


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit the filter on ``labelled`` (url, label 1.0 for unwanted)."""
    rows = _with_features(
        labelled.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "label")
    ).coalesce(1)
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="url_ngrams", outputCol="url_marks")
    # Unit length, so that long addresses weigh no more than short ones.
    unit = Normalizer(inputCol="url_marks", outputCol="url_features")
    regression = LogisticRegression(
        featuresCol="url_features", labelCol="label", regParam=0.0001, maxIter=50, standardization=False
    )
    return PipelineModel([hashing, unit, regression.fit(unit.transform(hashing.transform(rows)))])


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, else
    null. Rules are part of the plan: a list for people to keep, not a table."""
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))

    def fits(rule: tuple[str, str, str]) -> Column:
        return ((host == rule[1]) | host.endswith("." + rule[1])) & path.startswith(rule[2])

    found = [
        F.when(fits(r), F.struct(F.lit(r[1] + r[2]).alias("rule"), F.lit(r[0]).alias("verdict")))
        for r in longest_first
    ]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule string, verdict string>")


def judge_urls(
    pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str, str]] = PAGE_RULES
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` (allow or block) and the model's
    ``unwanted`` probability for every row of ``pages`` (page_id, url).

    A null URL or one without ``://`` has an empty host and path, fits no rule
    and is judged as such by the model. Repeated rows are judged each.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    scored = model.transform(_with_features(parts)).withColumn("unwanted", vector_to_array("probability")[1])
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return scored.select(
        "page_id",
        "host",
        "path",
        rule.rule.alias("rule"),
        F.coalesce(rule.verdict, F.when(F.col("unwanted") > 0.5, "block").otherwise("allow")).alias("verdict"),
        "unwanted",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page of the ``pages`` table."""
    configure(spark)
    model = train_url_model(spark.createDataFrame(labelled_urls(), "url string, label double"))
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), model)
