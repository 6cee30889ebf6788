"""Finding credentials in documents, with a random forest against false positives.

Candidates are long strings of letters, digits and the signs that encoded keys use, whatever is assigned
to a credential's name, however short, and the password within an address. Their length, mixture and
transitions of characters, share covered by a dictionary, the path they stand in and the text before
them are computed by column functions, and Spark's random forest judges them. It is trained on labelled
findings; where none are given, on examples made in the formats of many issuers and on look-alikes
(``labelled_findings``).
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.labelled_findings import labelled_texts
from ledgerflow.llm.quality import GAP
from ledgerflow.llm.tables import read, stored

LEAST_LENGTH = 16
LEAST_ASSIGNED = 4  # characters of a value that is assigned to a credential's name
NEAR = 64  # characters before a value that tell what it is
SIGNS = r"[A-Za-z0-9_+/\-]"
MOST_LABELLED = 10_000  # findings of each label that the forest is trained on
EXAMPLES = 16_000  # texts made to train it where no labelled findings are given
MASK = "[SECRET]"

NAMES = (r"(?:tokens?|secrets?|passwords?|passwd|pwd|passwort|contraseña|credentials?|bearer|auth|api[_\-]?key|access[_\-]?key|"
         r"secret[_\-]?key|private[_\-]?key)")
CREDENTIALS = rf"(?i)(?<![a-z])(?:{NAMES}|authori[sz]ation)(?![a-z])"
ASSIGNS = r"(?:=>|:=|[=:])"
ASSIGNED_CREDENTIAL = rf"(?i:{NAMES})[\"']?{ASSIGNS}[\"']?"
# White space around the sign, but for a colon in running prose: there a plain word follows and the line goes on.
SPACED = rf"((?i:{NAMES})[\"']?)[ \t]*(?:(=>|:=|=)[ \t]*|(:)[ \t]*(?=[\"']|\S*[0-9]|\S+[ \t]*(?:[\r\n]|$)))"
_INNER = r"[^\s\"'`,;&<>(){}\[\]\\|]"
LOGIN = r"://[^\s/:@]{0,64}:"  # the address and user before a password
VALUE = (rf"(?<=:)(?<={LOGIN})[^\s/:@]{{{LEAST_ASSIGNED},}}+(?=@)"
         rf"|(?<=[=:>\"'])(?<={ASSIGNED_CREDENTIAL})(?![=>:]){_INNER}{{{LEAST_ASSIGNED},}}(?<![.:])"
         rf"|(?<!{SIGNS})(?:SG\.|ya29\.)?+{SIGNS}{{{LEAST_LENGTH},}}+(?!={{1,2}}{SIGNS})(?:\.{SIGNS}{{10,}}+)*+={{0,2}}")
PLACEHOLDER = r"(?i)^(null|none|nil|true|false|undefined|required|optional|string|x+|\*+|\.+|\$.*|%.*|your[_\-].*|changeme|placeholder|redacted)$"
# Words for checksums and identifiers.
HARMLESS = r"(?i)(?<![a-z])(commit|checksum|digest|sha-?\d*|md5|uuid|guid|revision|hash|etag|base64|integrity)(?![a-z])"
# How the keys of well-known issuers begin.
ISSUED = (r"^(AKIA|ASIA|AIza|ya29\.|eyJ|gh[opsur]_|github_pat_|glpat-|npm_|pypi-|hf_|shpat_|dop_v1_|[spr]k_(live|test)_|sk-|SG\.|"
          r"xox[abeprs]-)")
# Pairs of letters that are frequent in English, German, French and Spanish.
PAIRS = """
ad al am an ar as at au be bl br ca ce ch ci ck co de di do ea ed ei el em en er es et eu ge gr ha he hi ho ic id ie il im in io
ir is it la ld le li ll lo ma me mi mo na nc nd ne ng ni no ns nt nu ol om on op or os ou pa pe po pr qu ra re ri ro rs rt ru
sa sc se si so ss st su ta te th ti to tr ts tt ue ui un ur us ve vi wa we wi
""".split()
# Frequent parts of words and of names in programs.
DICTIONARY = """
able after ance and are auf back base begin call case change check class client code come config content count data date
default delete der des die document down each ein element end ent error ever file first for form from function get group
have heit home index info ing int item keit key language last length level like line link list log long main manager ment
message method name new next not number object option order out over page parent part path point process project property
que read request response result return schaft sch search select self server service set side size sort start state static
status string sub system table test text that the this time tion type und under ung update user util value version view
when will with word work write
""".split()

FEATURES = ["length", "digits", "capitals", "switches", "variety", "usual_pairs", "known", "issued", "in_path", "login", "assigned",
            "named", "harmless", "placeholder"]


def _findings(text: Column) -> Column:
    """Every candidate as (value, near): what stands directly before it, up to an earlier candidate of its word."""
    text = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), SPACED, "$1$2$3")

    def of(words: Column) -> Column:
        def in_word(word: Column, i: Column) -> Column:
            before = F.concat_ws(" ", *(F.right(F.get(words, i - k), F.lit(NEAR)) for k in (3, 2, 1)), F.lit(""))

            def each(parts: Column) -> Column:
                def finding(value: Column, k: Column) -> Column:
                    lead = F.right(F.get(parts.leads, k), F.lit(NEAR))
                    earlier = F.right(F.get(parts["values"], k - 1), F.lit(NEAR))
                    near = F.when(k == 0, F.concat(before, lead)).when(lead.rlike(r"^[^?=&\"',;:]*$"), F.concat(earlier, lead))
                    return F.struct(value.alias("value"), F.coalesce(near, lead).alias("near"))
                return F.transform(parts["values"], finding)

            parts = F.struct(F.regexp_extract_all(word, F.lit(VALUE), F.lit(0)).alias("values"), F.split(word, VALUE).alias("leads"))
            return F.when((F.length(word) > LEAST_ASSIGNED) & word.rlike(VALUE), F.get(F.transform(F.array(parts), each), F.lit(0)))
        return F.flatten(F.array_compact(F.transform(words, in_word)))

    return F.get(F.transform(F.array(F.split(text, GAP + "+")), of), F.lit(0))


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, value, n_times, features...): every distinct candidate of a document.

    Of a value's places, one where it is assigned to a credential's name counts first.
    """
    place = F.struct(F.col("f.near").rlike(ASSIGNED_CREDENTIAL + "$").alias("assigned"), F.col("f.near").alias("near"))
    found = (docs.select("doc_id", F.explode(_findings(F.col("text"))).alias("f"))
             .groupBy("doc_id", "f.value").agg(F.count("*").alias("n_times"), F.max(place).alias("place"))
             .select("doc_id", "value", "n_times", "place.*"))
    value, near, length = F.col("value"), F.col("near"), F.length("value").cast("double")
    plain = F.regexp_replace(F.lower(value), "(" + "|".join(sorted(DICTIONARY, key=lambda w: (-len(w), w))) + ")", "")
    path = F.concat(F.regexp_extract(near, r"[^\s?=&\"',;]*$", 0), value)
    return found.select(
        "doc_id", "value", "n_times", length.alias("length"),
        (F.regexp_count(value, F.lit("[0-9]")) / length).alias("digits"),
        (F.regexp_count(value, F.lit("[A-Z]")) / length).alias("capitals"),
        (F.regexp_count(value, F.lit("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])")) / length)
        .alias("switches"),
        (F.size(F.array_distinct(F.split(value, ""))) / length).alias("variety"),
        F.coalesce(F.try_divide(F.regexp_count(F.lower(value), F.lit(f"(?=({'|'.join(PAIRS)}))")),
                                F.regexp_count(value, F.lit("(?=[A-Za-z]{2})"))), F.lit(0.0)).alias("usual_pairs"),
        (1 - F.length(plain) / length).alias("known"),
        value.rlike(ISSUED).cast("double").alias("issued"),
        (path.contains("://") | path.rlike(r"^[~.]?/|\w/\w+/")).cast("double").alias("in_path"),
        near.rlike(LOGIN + "$").cast("double").alias("login"),
        near.rlike(ASSIGNS + r"\s*[\"'(\[{]*$").cast("double").alias("assigned"),
        (F.col("assigned") | near.rlike(CREDENTIALS)).cast("double").alias("named"),
        F.concat(near, F.left(value, F.lit(NEAR))).rlike(HARMLESS).cast("double").alias("harmless"),
        value.rlike(PLACEHOLDER).cast("double").alias("placeholder"))


def examples(spark: SparkSession, rows: int = EXAMPLES) -> DataFrame:
    """Candidates of made-up texts with ``label`` 1 for a credential and the ``kind`` of example."""
    texts = labelled_texts(spark, rows)
    planted = texts.select("doc_id", "planted", "label", "kind")
    return (candidates(texts).join(planted, "doc_id")
            .where(F.col("value").contains(F.col("planted")) | F.col("planted").contains(F.col("value"))).drop("planted"))


def judged(found: DataFrame, labelled: DataFrame | None = None, most: int = MOST_LABELLED) -> DataFrame:
    """Adds ``probability`` and ``is_secret`` to candidates.

    ``labelled`` has the columns of ``candidates`` and a label of 0 or 1; of each label about ``most``
    rows are used, chosen by a hash of their value. With one label only there is nothing to learn, and
    every candidate gets that label (none: no secret).
    """
    labelled = stored(examples(found.sparkSession), "examples") if labelled is None else labelled
    sizes = {r["label"]: r["count"] for r in labelled.groupBy(F.col("label").cast("double").alias("label")).count().collect()}
    if set(sizes) != {0.0, 1.0}:
        only = F.lit(1.0 if 1.0 in sizes else 0.0)
        return found.withColumn("probability", only).withColumn("is_secret", only > 0.5)
    place = F.pmod(F.xxhash64("value"), F.lit(1 << 20)) / (1 << 20)
    chosen = stored(labelled.where(F.when(F.col("label") == 1, place < most / sizes[1.0]).otherwise(place < most / sizes[0.0]))
                    .select(*FEATURES, F.col("label").cast("double").alias("label")), "findings")
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=40, maxDepth=10, seed=7, probabilityCol="shares",
                                    predictionCol="guess", rawPredictionCol="votes")
    model = forest.fit(vector.transform(chosen))
    return (model.transform(vector.transform(found)).withColumn("probability", F.get(vector_to_array("shares"), F.lit(1)))
            .withColumn("is_secret", F.col("probability") > 0.5).drop("features", "shares", "guess", "votes"))


def scanned(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate of ``docs`` (doc_id, text) with its features and the forest's verdict.

    A document without candidates, and so a null or empty text, has no row. A value that a document
    repeats is one row with its count. Rows that share a doc_id count as one document.
    """
    found = stored(candidates(docs.select("doc_id", "text")), "candidates")
    return judged(found, labelled)


def redacted(docs: DataFrame, labelled: DataFrame | None = None, mask: str = MASK) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and columns stay.

    Rows are told apart by doc_id and text together, so one without a doc_id is masked too. A short
    secret is replaced only where it isn't part of a longer word.
    """
    own = F.xxhash64("doc_id", "text")
    secrets = (scanned(docs.select(own.alias("doc_id"), "text"), labelled).where("is_secret").groupBy(F.col("doc_id").alias("_of"))
               .agg(F.sort_array(F.collect_set("value"), asc=False).alias("_secrets")))
    literal = mask.replace("\\", "\\\\").replace("$", "\\$")

    def masked(text: Column, secret: Column) -> Column:
        alone = F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), secret, F.lit(r"\E(?![\p{L}\p{N}])"))
        return (F.when(F.length(secret) >= LEAST_LENGTH, F.replace(text, secret, F.lit(mask)))
                .otherwise(F.regexp_replace(text, alone, F.lit(literal))))

    return (docs.withColumn("_row", own).join(secrets, F.col("_row") == F.col("_of"), "left")
            .withColumn("text", F.when(F.col("_of").isNull(), F.col("text")).otherwise(F.aggregate("_secrets", F.col("text"), masked)))
            .select(docs.columns))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidates in all documents and which of them are secrets; values appear as digests only."""
    found = scanned(read(spark, source_dir, "documents"))
    return found.select("doc_id", F.sha2("value", 256).alias("value_sha256"), "n_times", *FEATURES, "probability", "is_secret")
