"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

Everything runs as DataFrame operations. A candidate is a word with 20 or more
characters of keys and tokens in a row. The forest looks at its length, how its
characters change kind, how much of it common words of the corpus cover, whether
it looks like a path, and the words next to it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usersnap.workspace import stored

_KEY = "[A-Za-z0-9+/_-]"
#: 20 or more characters of keys from the first one on. Signs of equality count at the end only, where they fill a key up.
CANDIDATE = rf"(?<!{_KEY})(?:{_KEY}{{20,}}(?:={{1,3}}(?![A-Za-z0-9+/_=-]))?|(?:{_KEY}{{19}}={{1,3}}|{_KEY}{{18}}={{2,3}})(?![A-Za-z0-9+/_=-]))"
#: The word before a candidate with signs of assignment, and the word after it.
_BEFORE = r"(?:[^\s=:]{1,80}\s{0,4}[=:]?)?\s{0,4}[^\sA-Za-z0-9+/_=-]{0,4}\z"
_AFTER = r"\A[^\s]{0,4}\s{0,4}[^\s]{0,80}"
#: Characters on either side in which these words are looked for.
_NEAR = 100
#: Names that credentials are given to.
CREDENTIAL_NAMES = "token|secret|password|passwd|api.?key|access.?key|private.?key|credential|auth"
#: A run of letters is a common word if this share of the distinct texts has it outside candidates.
COMMON_SHARE = 0.001
#: Labelled findings from which the forest is grown.
SAMPLE = 20_000
TREES = 40

FEATURES = ["length", "digit_share", "upper_share", "changes", "coverage", "slashes", "assigned", "credential_name", "quoted", "next_is_word"]


def candidates(documents: DataFrame) -> DataFrame:
    """Each candidate of `documents` with its neighbours: doc_id, number (in the text), before, value, after."""
    text = F.col("text").cast("string")
    holding = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).where(F.col("text").rlike(CANDIDATE))
    cut = holding.select("doc_id", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"), F.split("text", CANDIDATE, -1).alias("between"))

    def placed(value: Column, k: Column) -> Column:
        # A neighbour may be a candidate itself, such as a long name that a key is assigned to.
        ahead = F.concat(F.coalesce(F.get("values", k - 1), F.lit("")), F.get("between", k))
        behind = F.concat(F.get("between", k + 1), F.coalesce(F.get("values", k + 1), F.lit("")))
        return F.struct(F.right(ahead, F.lit(_NEAR)).alias("ahead"), value.alias("value"), F.left(behind, F.lit(_NEAR)).alias("behind"))

    found = cut.select("doc_id", F.posexplode(F.transform("values", placed)).alias("number", "found"))
    before, after = F.regexp_extract("found.ahead", _BEFORE, 0), F.regexp_extract("found.behind", _AFTER, 0)
    return found.select("doc_id", "number", before.alias("before"), "found.value", after.alias("after"))


def _share(pattern: str) -> Column:
    return F.regexp_count("value", F.lit(pattern)) / F.length("value")


def _common_words(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Those of the `wanted` runs of letters that are common words. Copies of a text count as one text."""
    text = F.col("text").cast("string")
    texts = documents.select(F.xxhash64(text).alias("text_hash"), text.alias("text")).where("text is not null")
    copies = stored(texts.groupBy("text_hash").agg(F.count("*").alias("copies")), "secrets")
    outside = F.split(F.lower(F.regexp_replace("text", CANDIDATE, " ")), "[^a-z]+")
    words = texts.select("text_hash", F.explode(F.array_distinct(outside)).alias("run")).where(F.length("run") >= 3).join(wanted, "run", "left_semi")
    weighed = words.join(copies.where("copies > 1"), "text_hash", "left").groupBy("run").agg(F.sum(1 / F.coalesce("copies", F.lit(1))).alias("n_texts"))
    # Rounded, as the order of a sum of fractions must not decide.
    return weighed.where(F.round("n_texts", 6) >= COMMON_SHARE * copies.count()).select("run")


def described(found: DataFrame, documents: DataFrame) -> DataFrame:
    """Candidates with the forest's features."""
    runs = found.select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))).alias("run")).distinct()
    wanted = stored(runs.select("run").distinct(), "secrets")
    covered = runs.join(_common_words(documents, wanted), "run").groupBy("value").agg(F.sum(F.length("run")).alias("covered"))
    before = F.lower("before")
    return found.join(covered, "value", "left").select(
        "doc_id",
        "number",
        "before",
        "value",
        "after",
        F.length("value").cast("double").alias("length"),
        _share("[0-9]").alias("digit_share"),
        _share("[A-Z]").alias("upper_share"),
        _share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]").alias("changes"),
        F.least(F.coalesce("covered", F.lit(0)) / F.length("value"), F.lit(1.0)).alias("coverage"),
        F.regexp_count("value", F.lit("/")).cast("double").alias("slashes"),
        before.rlike(r"[=:]\W*$").cast("double").alias("assigned"),
        before.rlike(CREDENTIAL_NAMES).cast("double").alias("credential_name"),
        before.rlike("[\"'`]$").cast("double").alias("quoted"),
        F.col("after").rlike(r"^\W*\p{L}").cast("double").alias("next_is_word"),
    )


def _assembled(findings: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(findings)


def fit_secrets(findings: DataFrame) -> RandomForestClassificationModel | None:
    """Grow the forest from described findings with a column `label` (1 for secrets).

    Takes the `SAMPLE` findings that are first in the order of a hash of their
    value. Without findings of both labels there is nothing to learn: None.
    """
    sample = stored(findings.select("label", "value", *FEATURES).orderBy(F.xxhash64("value"), "value").limit(SAMPLE), "secrets")
    if sample.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=TREES, maxDepth=6, seed=7).fit(_assembled(sample))


def labelled_by_rule(findings: DataFrame) -> DataFrame:
    """Label findings for want of reviewed ones.

    A value of mixed letters and digits that is assigned to the name of a
    credential is a secret; a value without digits, of digits only, or covered
    by common words is none. Other findings stay without label and are left out.
    """
    secret = (F.col("assigned") == 1) & (F.col("credential_name") == 1) & F.col("digit_share").between(0.05, 0.95)
    harmless = (F.col("digit_share") == 0) | (F.col("digit_share") == 1) | (F.col("coverage") > 0.5)
    return findings.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where("label is not null")


def find_secrets(documents: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """Find secrets in the texts of `documents`.

    `findings` are reviewed findings as `described` gives them, with a `label`;
    without them, labels come from `labelled_by_rule`. Returns one row per
    candidate: doc_id, number (its place among the text's candidates, from 0),
    value, score (0 to 1) and secret (score of 0.5 or more). If no labels of
    both kinds exist, every candidate scores 0.5. NULL and empty texts have no
    candidates. Other columns are not read.
    """
    found = stored(candidates(documents), "secrets")
    features = stored(described(found, documents), "secrets")
    model = fit_secrets(labelled_by_rule(features) if findings is None else findings)
    if model is None:
        scored = features.withColumn("score", F.lit(0.5))
    else:
        scored = model.transform(_assembled(features)).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "number", "value", "score", (F.col("score") >= 0.5).alias("secret"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
