"""Leaked credentials in texts, with false positives removed by a random forest.

Patterns propose findings: quoted values that are assigned to something, long
tokens with digits, whatever is assigned to a credential word, and passwords
within URLs.  Most of them are checksums, ids or plain words, so a
random forest trained on labelled findings decides.  It looks at a finding's
length, how often its characters change class, how much of it dictionary words
cover, the path of its text, and the words beside it.

Everything runs as DataFrame operations inside Spark.  The dictionary holds every
word that a fixed share of the scanned texts has.

Rows: NULL and empty texts have no findings; repeated rows give repeated
findings; a NULL path counts as empty; an empty table gives no rows; other
columns are ignored.  The labelled findings must hold both labels.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import scratch_path

CREDENTIAL = "(?i:token|secret|passw|pwd|api.?key|auth|credential|private)"
PROPOSED = "|".join([
    # A quoted value after = or :.
    r"""(?<=[=:] {0,2}["'])[^\s"']{8,}""",
    # A token of 16 characters and more with a digit.
    r"(?<![\w+/=-])(?=[A-Za-z_+/=-]*[0-9])[\w+/=-]{16,}",
    # Any value after a credential word and = or :; the first condition is quick to refuse.
    rf"""(?<=[=:]\s{{0,2}}["']?)(?<={CREDENTIAL}[\w.-]{{0,24}}["']?\s{{0,2}}[=:]\s{{0,2}}["']?)[^\s"',;]{{4,}}""",
    # The password of a URL.
    r"""(?<=:)(?<=://[^\s:/@"']{0,64}:)[^\s/@"']+(?=@)""",
])
# Texts without any of these have no findings.
POSSIBLE = "[0-9=:]"
CREDENTIAL_WORDS = rf"{CREDENTIAL}[\w.-]*\W{{0,4}}$"
URL_LOGIN = r"://[^\s:/@]*:$"
HARMLESS_WORDS = (r"(?i)(commit|revision|sha\d*|md5|checksum|digest|hash|uuid|version|build|order|number|\bid)"
                  r"[\w.-]*\W{0,4}$")
HARMLESS_PATHS = r"(?i)test|example|sample|mock|fixture|doc"
NEARBY_CHARS = 40
# A dictionary word stands in one of this many texts, whatever their number.
DICTIONARY_SHARE = 1 / 20_000
TREES, DEPTH = 40, 8
FEATURES = ["n_chars", "changes", "distinct_chars", "digits", "capitals", "covered", "harmless_path",
            "credential_before", "harmless_before", "assigned", "quoted", "in_url"]


def dictionary_words(texts: DataFrame, share: float = DICTIONARY_SHARE) -> DataFrame:
    """Words of four letters and more that stand in at least ``share`` of all texts, and in two: one column, ``word``."""
    least = max(2, share * texts.where("text IS NOT NULL").count())
    return texts.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")) \
        .where(F.length("word") >= 4).groupBy("word").count().where(F.col("count") >= least).select("word")


def propose_findings(texts: DataFrame) -> DataFrame:
    """All findings of ``texts`` (doc_id, path, text) with their place and surroundings.

    A text is split at its findings; the pieces between them tell where each
    starts and what stands beside it.
    """
    pieces, values = F.col("pieces"), F.col("values")
    window = Window.partitionBy("row").orderBy("nth")
    return texts.where(F.col("text").rlike(POSSIBLE)) \
        .select("doc_id", "path", "text", F.regexp_extract_all("text", F.lit(PROPOSED), F.lit(0)).alias("values")) \
        .where(F.size("values") > 0) \
        .select("doc_id", "path", "values", F.split("text", PROPOSED, -1).alias("pieces"),
                F.monotonically_increasing_id().alias("row")) \
        .select("doc_id", "path", "row", F.posexplode(F.transform(values, lambda value, nth: F.struct(
            value.alias("value"), F.length(pieces[nth]).alias("gap"),
            F.right(pieces[nth], F.lit(NEARBY_CHARS)).alias("before"),
            F.left(pieces[nth + 1], F.lit(NEARBY_CHARS)).alias("after")))).alias("nth", "found")) \
        .select("doc_id", "path", "row", "nth", "found.*") \
        .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(window)) \
        .withColumn("start", F.col("end") - F.length("value"))


def share(part: Column) -> Column:
    return part / F.length("value")


def describe_findings(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Findings with the numbers the forest decides by."""
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0")
    words = findings.select("row", "nth", F.explode(
        F.regexp_extract_all(F.lower("value"), F.lit(r"\p{L}{4,}"), F.lit(0))).alias("word"))
    covered = words.join(dictionary, "word").groupBy("row", "nth").agg(F.sum(F.length("word")).alias("letters"))
    return findings.join(covered, ["row", "nth"], "left").select(
        *findings.columns, F.length("value").cast("double").alias("n_chars"),
        share(F.length(F.regexp_replace(classes, r"(.)\1+", "$1"))).alias("changes"),
        share(F.size(F.array_distinct(F.split("value", "")))).alias("distinct_chars"),
        share(F.length(F.regexp_replace("value", "[^0-9]", ""))).alias("digits"),
        share(F.length(F.regexp_replace("value", "[^A-Z]", ""))).alias("capitals"),
        share(F.coalesce("letters", F.lit(0))).alias("covered"),
        F.coalesce("path", F.lit("")).rlike(HARMLESS_PATHS).cast("double").alias("harmless_path"),
        F.col("before").rlike(CREDENTIAL_WORDS).cast("double").alias("credential_before"),
        F.col("before").rlike(HARMLESS_WORDS).cast("double").alias("harmless_before"),
        F.col("before").rlike(r"""[=:]\s*["']?$""").cast("double").alias("assigned"),
        F.col("after").rlike(r"""^["']""").cast("double").alias("quoted"),
        F.col("before").rlike(URL_LOGIN).cast("double").alias("in_url"))


def train_forest(described: DataFrame) -> RandomForestClassificationModel:
    """A forest from described findings with ``is_secret`` (0 or 1)."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described) \
        .select("features", F.col("is_secret").cast("double").alias("label"))
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(rows)


def scan_secrets(spark: SparkSession, docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id",
                 text: str = "text", path: str = "source") -> DataFrame:
    """Every finding of ``docs`` with the probability that it is a credential.

    ``labelled`` has text, path and is_secret; each of its texts shows one
    finding in its surroundings.  Returns doc_id, start and end (characters,
    end exclusive), the finding's SHA-256 instead of the finding, probability
    and is_secret.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(path).alias("path"), F.col(text).alias("text"))
    stored = scratch_path(spark, "secrets")
    dictionary_words(texts).write.parquet(f"{stored}/words")
    words = spark.read.parquet(f"{stored}/words")
    lessons = labelled.select(F.col("is_secret").alias("doc_id"), "path", "text")
    # Stored, since training reads them many times.
    describe_findings(propose_findings(lessons), words).withColumnRenamed("doc_id", "is_secret") \
        .select("is_secret", *FEATURES).write.parquet(f"{stored}/lessons")
    model = train_forest(spark.read.parquet(f"{stored}/lessons"))
    # Stored, so that the scan runs once although the findings are used twice.
    propose_findings(texts).write.parquet(f"{stored}/findings")
    described = describe_findings(spark.read.parquet(f"{stored}/findings"), words)
    judged = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described))
    return judged.select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"),
                         vector_to_array("probability")[1].alias("probability")) \
        .withColumn("is_secret", F.col("probability") >= 0.5)
