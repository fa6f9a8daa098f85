"""Find credentials in texts and drop false alarms with a random forest.

Any run of 16 or more characters that keys are written in is a candidate, and so
is any value assigned to a credential's name or standing as the password of an
address, whatever its length and symbols. Most are long words, numbers, paths or
addresses. A random forest, trained on findings with known verdicts, tells them
apart by length, changes between kinds of characters, coverage by dictionary words,
path marks and neighbouring words. The dictionary is the corpus's own: short words
that several documents use. The forest sees every training example a second time
without its neighbours, so it also knows credentials that stand alone.

Everything runs as DataFrame and SQL expressions and Spark ML inside the JVM.
Candidates are marked in the text before it is cut into pieces, and only they and
a short context leave that step.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.words import text_mark

MIN_LENGTH = 16
CREDENTIAL_NAME = r"(?i:token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth|bearer)"
# What stands before an assigned value: the sign alone, which is quick to rule out, then the name too.
_SIGN = r"[=:]>?[ \t]{0,8}"
_NAMED = rf"{CREDENTIAL_NAME}[\w.\-]{{0,24}}[\"'`\]]{{0,2}}[ \t]{{0,8}}[=:]?{_SIGN}"
# A quoted value ends at its quote, another one at white space, closing marks, a tag or the next URL parameter.
_QUOTED = rf"(?<=[\"'`])(?<={_SIGN}[\"'`])(?<={_NAMED}([\"'`]))(?!\1)[^\n]+?(?=(?<!\\)\1)"
_BARE = (rf"(?<=[=:>\s\"'`])(?<={_SIGN}[\"'`]?)(?<={_NAMED}[\"'`]?)[^\s\"'`=:>]\S*?"
         r"(?=[,;.)\]}\"'`]{0,4}(?:\s|$)|[\"'`,][>,;)\]}\"'`]|&\w{1,40}=|</?\w)")
_ADDRESS = r"://[^\s:/@]{0,64}:"
_IN_ADDRESS = rf"(?<=:)(?<={_ADDRESS})[^\s@/]{{1,256}}(?=@)"
CANDIDATE = rf"{_IN_ADDRESS}|{_QUOTED}|{_BARE}|[A-Za-z0-9+/_.\-]{{{MIN_LENGTH},}}"
# Stands before each candidate while a text is cut into pieces.
MARK = "\x01"
# Characters on either side of a candidate that count as its context.
CONTEXT = 64
PLACEHOLDER = "[SECRET]"

DICTIONARY_LETTERS = (4, 8)
DICTIONARY_DOCUMENTS = 3
# Findings the forest is trained on, about, drawn by a hash from all labelled ones.
TRAINING_ROWS = 20_000

NEIGHBOURS = ("near_name", "near_assignment", "quoted")
FEATURES = ("length", "changes", "digit_share", "upper_share", "distinct_share", "dictionary_share",
            "path_marks", *NEIGHBOURS)


def _words(text: Column) -> Column:
    return F.split(text, r"[\x20\x09-\x0D]+")


# Candidates ------------------------------------------------------------------

def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, nth, candidate, lead, before, after`` for every candidate of every document.

    ``nth`` counts a document's candidates from 0. ``lead`` and ``after`` are what
    touches the candidate on its left and right, ``before`` is ``lead`` with the two
    words before it; all are cut to a short context.
    """
    text = F.translate(F.col(text_col).cast("string"), MARK, "\x02")
    pieces = F.split(F.regexp_replace(text, CANDIDATE, f"{MARK}$0"), MARK)
    # Each piece but the first begins with its candidate. A context may reach back over one piece.
    ends = F.transform("pieces", lambda p: F.right(p, F.lit(CONTEXT)))
    found = F.transform("candidates", lambda c, i: F.struct(
        c.alias("candidate"), F.right(F.concat(F.coalesce(F.get("ends", i - 1), F.lit("")), F.get("ends", i)), F.lit(CONTEXT)).alias("left"),
        F.substring(F.get("pieces", i + 1), F.length(c) + 1, F.lit(CONTEXT)).alias("right")))
    return (docs.select(F.col(id_col).alias("id"), pieces.alias("pieces"),
                        F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("candidates"))
            .withColumn("ends", ends).select("id", F.posexplode(found).alias("nth", "f"))
            .select("id", "nth", "f.candidate", F.regexp_extract("f.left", r"\S*\z", 0).alias("lead"),
                    F.regexp_extract("f.left", r"(\S+\s+){0,2}\S*\z", 0).alias("before"),
                    F.regexp_extract("f.right", r"^\S*", 0).alias("after")))


def dictionary(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word``: lower-case words of a few letters that at least three documents use."""
    low, high = DICTIONARY_LETTERS
    short = F.filter(_words(F.lower(F.col(text_col).cast("string"))), lambda w: F.length(w).between(low, high))
    return (docs.select(F.explode(F.array_distinct(short)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter((F.col("n") >= DICTIONARY_DOCUMENTS) & F.col("word").rlike(r"^\p{L}+$")).select("word"))


def _dictionary_share(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """``candidate, dictionary_share``: the part of a candidate that dictionary words cover."""
    low, high = DICTIONARY_LETTERS
    distinct = candidates.select("candidate").distinct().filter(F.length("candidate") >= low)
    starts = F.sequence(F.lit(1), F.length("candidate") - low + 1)
    pieces = (distinct.withColumn("start", F.explode(starts))
              .withColumn("n", F.explode(F.array(*[F.lit(n) for n in range(low, high + 1)])))
              .filter(F.col("start") + F.col("n") <= F.length("candidate") + 1)
              .withColumn("word", F.lower(F.substring("candidate", F.col("start"), F.col("n"))))
              .filter(F.col("word").rlike("^[a-z]+$")))
    # Each start's longest word, then each covered letter once.
    covered = (pieces.join(known, "word").groupBy("candidate", "start").agg(F.max("n").alias("n"))
               .select("candidate", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("at"))
               .distinct().groupBy("candidate").agg(F.count(F.lit(1)).alias("covered")))
    return covered.select("candidate", (F.col("covered") / F.length("candidate")).alias("dictionary_share"))


def with_features(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` to candidates; ``known`` is the dictionary."""
    c, n = F.col("candidate"), F.length("candidate")
    runs = F.regexp_replace(F.regexp_replace(F.regexp_replace(c, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    share = lambda pattern: F.regexp_count(c, F.lit(pattern)) / n
    word = F.concat("lead", "candidate", "after")
    return (candidates.join(_dictionary_share(candidates, known), "candidate", "left")
            .fillna(0.0, ["dictionary_share"])
            .withColumns({
                "length": n.cast("double"),
                "changes": (F.length(runs) - 1) / n,
                "digit_share": share("[0-9]"),
                "upper_share": share("[A-Z]"),
                "distinct_share": F.size(F.array_distinct(F.split(c, ""))) / F.least(n, F.lit(64)),
                "path_marks": F.regexp_count(word, F.lit("[/@.]")) / F.length(word),
                "near_name": F.col("before").rlike(f"{CREDENTIAL_NAME}|{_ADDRESS}$").cast("double"),
                "near_assignment": F.col("before").rlike(r"[=:]>?\s*[\"'`]?$").cast("double"),
                "quoted": F.col("lead").rlike("[\"'`]$").cast("double")}))


# Verdicts --------------------------------------------------------------------

def verdicts_by_context(findings: DataFrame) -> DataFrame:
    """Label clear findings for training: ``label`` 1, 0, or null where the context does not tell.

    A value assigned to the name of a credential is a secret; plain words and
    sentences, plain numbers and parts of addresses are not.
    """
    plain = (F.col("candidate").rlike(r"^([A-Za-z.\-]+|[0-9.\-]+|[A-Za-z,.;:'?!\-]+ [A-Za-z ,.;:'?!\-]+)$")
             | F.col("lead").contains("@"))
    return findings.withColumn(
        "label", F.when((F.col("near_name") > 0) & (F.col("near_assignment") > 0) & ~plain, 1.0)
        .when(plain, 0.0))


def judge(findings: DataFrame, labelled: DataFrame, training_rows: int = TRAINING_ROWS,
          trees: int = 40, depth: int = 6, seed: int = 0) -> DataFrame:
    """Add ``probability`` of being a secret to findings, from a forest trained on ``labelled``.

    ``labelled`` has the ``FEATURES`` and ``label`` (0, 1; null rows are ignored).
    With labels of one kind every finding gets that label; without any, all
    findings count as secrets, as nothing speaks against them.
    """
    labelled = labelled.filter(F.col("label").isNotNull())
    counts = {row["label"]: row["n"] for row in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return findings.withColumn("probability", F.lit(float(next(iter(counts), 1.0))))
    # Both kinds get the same room, so that rare secrets are not outvoted.
    draw = F.pmod(F.xxhash64("id", "nth", "candidate", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    room = F.when(F.col("label") == 1, training_rows / 2 / counts[1.0]).otherwise(training_rows / 2 / counts[0.0])
    sample = labelled.filter(draw < room).select("label", *FEATURES)
    sample = sample.unionByName(sample.withColumns({c: F.lit(0.0) for c in NEIGHBOURS}))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featuresCol="features",
                                    labelCol="label", probabilityCol="p", rawPredictionCol="votes",
                                    predictionCol="guess")
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(sample)
    return (model.transform(findings).withColumn("probability", vector_to_array("p")[1])
            .drop("features", "votes", "p", "guess"))


def scan(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
         **settings) -> DataFrame:
    """Every candidate with ``id, nth, candidate``, its ``FEATURES`` and ``probability``.

    Null and empty texts have no candidates. Repeated rows give repeated
    findings. Without ``labelled`` findings, those whose context tells are used.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    candidates = find_candidates(docs, "id").checkpoint()
    findings = with_features(candidates, dictionary(docs)).checkpoint()
    labelled = verdicts_by_context(findings) if labelled is None else labelled
    return judge(findings, labelled, **settings).select("id", "nth", "candidate", "probability", *FEATURES)


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5,
           **settings) -> DataFrame:
    """All documents, with each secret in their text replaced by ``[SECRET]``; nothing else changes."""
    row = F.struct(F.col(id_col).alias("id"), text_mark(F.col(text_col)).alias("mark"))
    secrets = (scan(docs.select(row.alias("row"), F.col(text_col).alias("text")), id_col="row", **settings)
               .filter(F.col("probability") >= threshold)
               .groupBy("id.id", "id.mark").agg(F.collect_set("candidate").alias("_secrets"))
               .select(F.col("id").alias("_id"), F.col("mark").alias("_mark"), "_secrets"))
    text = F.col(text_col)
    pieces = F.zip_with(
        F.split(text, CANDIDATE, -1), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)),
        lambda piece, candidate: F.concat(piece, F.when(F.array_contains("_secrets", candidate), F.lit(PLACEHOLDER))
                                          .otherwise(F.coalesce(candidate, F.lit("")))))
    cleaned = F.when(F.col("_secrets").isNull(), text).otherwise(F.array_join(pieces, ""))
    same = docs[id_col].eqNullSafe(secrets["_id"]) & (text_mark(docs[text_col]) == secrets["_mark"])
    return (docs.join(secrets, same, "left")
            .select(*[cleaned.alias(c) if c == text_col else F.col(c) for c in docs.columns]))
