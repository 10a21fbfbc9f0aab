"""Secrets in texts: candidates by form, false positives removed by a random forest.

Any token that mixes letters and digits or is assigned to a name may be a secret. Whether
it is one depends on its length, its character transitions, how much of it dictionary
words cover, the path it was found under and the words next to it. A forest learns
that from labelled findings, and never scores a value that it has learned from. Every step
is a DataFrame operation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.rows import written

RUN = "[A-Za-z0-9+/_-]"
ASSIGNED = r"[\"'\\]{0,2}[=:][\"'\\]{0,2}"
CANDIDATE = (rf"^(?=.*[0-9])(?=.*[A-Za-z]).*{RUN}{{12,}}|"
             rf"(?<![\w.-])[0-9_.-]*+[A-Za-z][\w.-]*+{ASSIGNED}{RUN}{{8,}}")
# A whole run with its padding, but no name without digits that a value is assigned to.
# Group 1 is the name directly before, group 2 the run.
VALUE = (rf"(?<!{RUN})(?={RUN}{{8}})(?![A-Za-z+/_-]+{ASSIGNED}{RUN})"
         rf"(?:(?<=(?<![\w.-])([A-Za-z][\w.-]{{0,63}}){ASSIGNED})|)"
         rf"({RUN}{{8,}}(?:={{1,2}}(?![A-Za-z0-9+/_=\"'\\-]))?)")
# True of every text that holds such a token; other texts are not split.
HOLDS_CANDIDATE = (rf"(?<!\S)(?=\S*[0-9])(?=\S*[A-Za-z])\S*{RUN}{{12}}|"
                   rf"[\w.-]{ASSIGNED}{RUN}{{8}}")
# Dictionary words make up at least this share of all words, so there are at most a million.
DICTIONARY_SHARE = 1e-6
DICTIONARY_LEAST = 2
FOLDS = 2
WINDOW = 4
TREES, DEPTH, SEED = 40, 6, 17
SECRET_AT = 0.5
FEATURES = ["length", "changes", "distinct_chars", "digits", "transitions", "coverage",
            "before_rate", "after_rate", "path_rate"]


def candidates(texts: DataFrame) -> DataFrame:
    """Every run of characters in ``text`` that has the form of a secret.

    A token without blanks, such as a URL or one-line JSON, can hold several.

    Needs ``doc_id``, ``path`` and ``text``. Returns doc_id, path, place (number of the token),
    value, before and after (the neighbouring words in lower case; before is the name
    the value is assigned to, if any).
    """
    tokens = F.col("tokens")
    word = lambda c: F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), r"[^\p{L}]", "")
    earlier = lambda i, n: F.when(i >= n, F.get(tokens, i - n))
    found = F.filter(
        F.transform(tokens, lambda t, i: F.struct(
            i.alias("place"), t.alias("token"), earlier(i, 1).alias("last"),
            earlier(i, 2).alias("second_last"), F.get(tokens, i + 1).alias("next"))),
        lambda x: x["token"].rlike(CANDIDATE))
    every = lambda group: F.regexp_extract_all("token", F.lit(VALUE), F.lit(group))
    name = word(F.col("run.name"))
    return (texts.where(F.col("text").rlike(HOLDS_CANDIDATE))
            .select("doc_id", "path", F.split("text", r"\s+").alias("tokens"))
            .select("doc_id", "path", F.inline(found))
            .select("*", F.explode(F.arrays_zip(every(1).alias("name"), every(2).alias("value"))).alias("run"))
            .select("doc_id", "path", "place", F.col("run.value").alias("value"),
                    F.coalesce(F.nullif(name, F.lit("")), F.nullif(word("last"), F.lit("")),
                               word("second_last")).alias("before"),
                    word("next").alias("after")))


def dictionary(texts: DataFrame, share: float = DICTIONARY_SHARE) -> DataFrame:
    """Words of four and more letters that make up at least ``share`` of all such words."""
    counts = written(texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
                     .where(F.length("word") >= WINDOW).groupBy("word").count(), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") >= max(DICTIONARY_LEAST, share * total))


def _windows(text, size: int):
    """All runs of ``size`` characters of a string column."""
    return F.when(F.length(text) >= size, F.transform(
        F.sequence(F.lit(1), F.length(text) - size + 1), lambda i: F.substring(text, i, size)))


def described(findings: DataFrame, words: DataFrame, labelled: DataFrame) -> DataFrame:
    """``findings`` with the numeric ``FEATURES``.

    ``labelled`` gives the share of true findings next to each word and under each path,
    drawn towards one half where there are few.
    """
    value = F.col("value")
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    out = findings.select(
        "*", F.length(value).cast("double").alias("length"),
        (F.length(classes) / F.length(value)).alias("changes"),
        (F.size(F.array_distinct(F.split(value, ""))) / F.length(value)).alias("distinct_chars"),
        (F.length(F.regexp_replace(value, "[^0-9]", "")) / F.length(value)).alias("digits"))
    values = findings.select("value").distinct()
    pairs = words.select(F.explode(_windows(F.col("word"), 2)).alias("w"), "count").groupBy("w").agg(
        F.log1p(F.sum("count")).alias("weight"))
    known = words.select(F.explode(_windows(F.col("word"), WINDOW)).alias("w")).distinct().withColumn(
        "weight", F.lit(1.0))
    for size, table, feature in ((2, pairs, "transitions"), (WINDOW, known, "coverage")):
        mean = (values.select("value", F.explode(_windows(F.lower("value"), size)).alias("w"))
                .join(table, "w", "left").groupBy("value")
                .agg(F.avg(F.coalesce("weight", F.lit(0.0))).alias(feature)))
        out = out.join(mean, "value", "left")
    for column in ("before", "after", "path"):
        rate = labelled.where(F.col(column).isNotNull()).groupBy(column).agg(
            ((F.sum("is_secret") + 2.5) / (F.count("*") + 5)).alias(f"{column}_rate"))
        out = out.join(rate, column, "left")
    return out.fillna(0.5, [f for f in FEATURES if f.endswith("_rate")]).fillna(0.0, FEATURES)


def secret_findings(texts: DataFrame, labelled: DataFrame) -> DataFrame:
    """All candidates in ``texts`` with the probability that each is a real secret.

    ``texts`` needs ``doc_id``, ``path`` and ``text``; ``labelled`` holds earlier findings as path,
    value, before, after and is_secret (0 or 1). Returns doc_id, path, place, masked (the
    first four characters), value_sha256, before, probability and is_secret.

    Values are dealt into ``FOLDS`` by hash; a candidate is scored by what the other folds'
    findings teach. Where those are all of one kind or absent, the probability is their
    share of secrets, drawn towards one half, so without labels every candidate counts.
    Null and empty texts and empty tables have no findings, a null path has no influence;
    repeated rows give repeated findings, and further columns are ignored.
    """
    words = written(dictionary(texts), "dictionary")
    fold = F.pmod(F.crc32(F.col("value").cast("binary")), F.lit(FOLDS))
    labelled = written(labelled.where("value is not null and is_secret in (0, 1)")
                       .select("path", "value", "before", "after", "is_secret"), "labelled-findings")
    found = written(candidates(texts), "findings")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    scored = []
    for k in range(FOLDS):
        known, asked = labelled.where(fold != k), found.where(fold == k)
        n, secrets = known.agg(F.count("*"), F.coalesce(F.sum("is_secret"), F.lit(0))).first()
        if 0 < secrets < n:
            model = forest.fit(vectors.transform(written(described(known, words, known), "training")))
            asked = model.transform(vectors.transform(described(asked, words, known)))
            probability = vector_to_array("probability")[1]
        else:
            probability = F.lit((secrets + 2.5) / (n + 5))
        scored.append(asked.select(
            "doc_id", "path", "place", F.concat(F.substring("value", 1, 4), F.lit("...")).alias("masked"),
            F.sha2(F.col("value").cast("binary"), 256).alias("value_sha256"), "before",
            probability.alias("probability"), (probability >= SECRET_AT).alias("is_secret")))
    return reduce(DataFrame.unionByName, scored)
