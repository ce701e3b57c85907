"""Finding credentials in texts, with a random forest against false positives.

Any long run of key-like characters is a candidate, and so is the whole value
assigned to a credential's name, of four characters or more and with any
symbols. Most are long words, file names, addresses or checksums. The forest judges a candidate by its length, its
changes between kinds of characters, how much of it common words cover, the
path it comes from and the words beside it.

The forest learns from labelled findings. A team that has reviewed findings
passes them; without them, ``labelled`` names the clear cases among the
candidates and leaves the rest to the forest. At most ``training_rows`` labels
are used, chosen by a hash over all of them. Everything runs as DataFrame
expressions and Spark's own forest; no Python runs on the executors.

A long secret is replaced wherever its text holds it, a short one only where it
is assigned, for it may be an ordinary word or number elsewhere.

Defined cases: NULL and empty texts have no candidates. A quoted value of more
than 2,000 words is prose, not a credential. With labels of a single
class there is nothing to tell apart, and every candidate gets that class;
without labels every candidate counts as a secret. Copies of a text have the
same candidates and verdicts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.storage import stored
from procurelens.operators.sizing import broadcast_if_small
from procurelens.sources.tables import read_table

CANDIDATE = r"[A-Za-z0-9_+/.-]{16,}={0,2}"
REPLACEMENT = "[SECRET]"
TRAINING_ROWS = 20_000

# Words that name a credential, and words that name a harmless identifier.
CREDENTIAL_NAMES = "token|secret|password|passwd|pwd|api_?key|access_?key|private_?key|auth|credential|bearer"
HARMLESS_NAMES = "commit|sha|sha1|sha256|md5|checksum|digest|hash|revision|uuid|guid|etag|integrity|href|src"
# Words often found inside names and paths.
COMMON_WORDS = ("account admin api app auth base build cache class client cloud code com common config core css data date default "
                "dev doc docs domain error example event field file form github group help home host html http https image img "
                "index info input item java key label lib link list local log login mail main map menu model module name net "
                "node note number object option order org output page param password path photo print product project public "
                "query read release report request resource response result root script search secret section server service "
                "session setting site source src start state static status storage string style system table tag task temp "
                "test text time title token tool type update upload url user util value version video view web window word www")
# A value assigned to a credential's name, or the password of a URL. Values of URL parameters end at the next
# parameter, quoted ones at their quote, ones after a blank at the next blank, others also at a comma or semicolon.
_NAMED = rf"(?:{CREDENTIAL_NAMES})[^a-z\s=:&]{{0,8}}"
_QUOTED = (r"""(?<=\\")[^"\\\n]{4,}(?=\\")|(?<=(?<!\\)")(?=[^"\n]{4})[^"\\\n]*(?:\\.[^"\\\n]*){0,500}(?=")"""
           r"""|(?<=')[^'\n]{4,}(?=')|(?<=`)[^`\n]{4,}(?=`)""")
ASSIGNED = (rf"""(?i)([?&][a-z0-9_-]*?(?<![a-z0-9]){_NAMED}=)([^\s"'`&#]{{4,}})"""
            r"""|(://[^\s/:@"'`]{0,100}:)([^\s/@"'`]{4,}(?=@))"""
            rf"""|((?<![a-z]){_NAMED}\s{{0,8}}(?:=>|:=|[=:])\s{{0,8}})(?:(\\?["'`])({_QUOTED})"""
            r"""|((?![\\"'`])(?:(?<=\s)\S{3,}[^\s"'`.,;:)\]}]|(?<!\s)[^\s"'`,;]{3,}[^\s"'`.,;:)\]}])))""")
# Noncharacters, which texts don't use, mark such values: before the quote, before the value and after it.
START, OPEN, END = MARKS = "\ufdd0\ufdd1\ufdd2"
# A quoted value of more words is prose.
MOST_WORDS = 2000
SHORT = 16

# What stands between the fields of JSON, of a connection string and of a URL's query.
FIELD_ENDS = "\"'`,;<>(){}[]|?&=#"
TEST_PATHS = r"(^|[/_.-])(tests?|examples?|fixtures?|samples?|docs?|lock|min)([/_.-]|$)"
FEATURES = ["length", "changes", "digits", "capitals", "symbols", "variety", "covered", "separators", "test_path", "credential_name",
            "harmless_name", "assigned", "quoted", "address"]


def candidates(texts: DataFrame, id_col: str, text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """One row per candidate: ``<id>, position`` (of its word), ``value`` and the features the forest judges."""
    text = F.col(text_col)
    # Words keep the blanks after them, so that values of several words can be put together again.
    chosen = texts.where(text.rlike(CANDIDATE) | text.rlike(ASSIGNED)).select(
        F.col(id_col).alias("id"), (F.col(path_col) if path_col else F.lit("")).alias("path"),
        F.split(_marked(text), r"(?<=\s)(?=\S)").alias("words"))
    near = lambda i: _unmarked(F.rtrim(F.coalesce(F.get("words", i), F.lit(""))))
    found = F.filter(F.transform("words", lambda word, i: F.when(word.rlike(CANDIDATE) | F.contains(word, F.lit(START)), F.struct(
        i.alias("position"), _unmarked(word).alias("word"), F.concat_ws(" ", near(i - 2), near(i - 1)).alias("before"),
        F.when(F.contains(word, F.lit(START)), F.slice(
            F.regexp_extract_all(F.array_join(F.slice("words", i + 1, F.lit(MOST_WORDS)), ""), F.lit(f"{START}[^{END}]*{END}"), F.lit(0)),
            F.lit(1), F.regexp_count(word, F.lit(START)))).otherwise(F.array().cast("array<string>")).alias("given")))), F.isnotnull)
    given = F.transform("given", lambda x: F.struct(F.regexp_extract(x, f"{OPEN}([^{END}]*)", 1).alias("value"), F.lit(True).alias("given"),
                                                    (~F.startswith(x, F.lit(START + OPEN))).alias("in_quotes")))
    # A word may hold several: compact JSON has no blanks between its fields.
    runs = F.array_except(F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0)), F.transform(given, lambda x: x["value"]))
    runs = F.transform(runs, lambda x: F.struct(x.alias("value"), F.lit(False).alias("given"), F.lit(False).alias("in_quotes")))
    rows = chosen.select("id", "path", F.explode(found).alias("found")).select("id", "path", "found.*") \
        .select("id", "path", "position", "word", "before", F.explode(F.array_distinct(F.concat(given, runs))).alias("one")) \
        .select("id", "path", "position", "word", "before", "one.*")
    value, size = F.col("value"), F.length("value")
    # What stands before the value. (split_part takes quadratic time on long words of repeated parts.)
    at = F.position(value, "word")
    lead = F.when(at > 0, F.left("word", at - 1)).otherwise(F.col("word"))
    context = F.lower(F.concat_ws(" ", "before", lead))
    # The candidate's own field: an address elsewhere in the word says nothing about it.
    fields = lambda text: F.translate(text, FIELD_ENDS, " " * len(FIELD_ENDS))
    start = F.substring_index(fields(lead), " ", -1)
    end = F.substring_index(fields(F.substr("word", F.length(lead) + size + 1)), " ", 1)
    address = F.when(F.col("given"), value.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://|^[\w.+-]+@[\w-]+(\.[\w-]+)+$")) \
        .otherwise(F.concat(start, value, end).rlike("@|://"))
    # What is known of an assigned value needs no search.
    unless_given = lambda known, feature: F.when(F.col("given"), known).otherwise(feature).cast("double")
    named = lambda names: context.rlike(rf"(^|[^a-z])({names})[^a-z]*$")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    return rows.select(
        F.col("id").alias(id_col), "position", "value",
        size.cast("double").alias("length"),
        share("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]").alias("changes"),
        share("[0-9]").alias("digits"), share("[A-Z]").alias("capitals"), share("[!@#%^&*?~|]").alias("symbols"),
        (F.size(F.array_distinct(F.split(value, ""))) / size).alias("variety"),
        (1 - F.length(F.regexp_replace(F.lower(value), COMMON_WORDS.replace(" ", "|"), "")) / size).alias("covered"),
        share("[/._-]").alias("separators"),
        F.coalesce(F.lower("path").rlike(TEST_PATHS), F.lit(False)).cast("double").alias("test_path"),
        unless_given(F.lit(True), named(CREDENTIAL_NAMES)).alias("credential_name"),
        unless_given(F.lit(False), named(HARMLESS_NAMES)).alias("harmless_name"),
        unless_given(F.lit(True), context.rlike(r"[=:][\s\"'`]*$")).alias("assigned"),
        unless_given(F.col("in_quotes"), lead.rlike("[\"'`]$")).alias("quoted"),
        address.cast("double").alias("address"))


def _marked(text: F.Column) -> F.Column:
    """The text with marks around every value assigned to a credential's name."""
    return F.regexp_replace(text, F.lit(ASSIGNED), F.lit(f"$1$3$5{START}$6{OPEN}$2$4$7$8{END}"))


def _unmarked(text: F.Column) -> F.Column:
    return F.translate(text, MARKS, "")


def labelled(found: DataFrame) -> DataFrame:
    """Candidates whose nature is plain, with ``label``: 1 for a named, assigned, random-looking value, 0 for harmless ones."""
    plain = F.col("digits").isin(0.0, 1.0) & (F.col("symbols") == 0)
    random = ~plain & (F.col("variety") > 0.15) & (F.col("covered") < 0.3)
    likely = (F.col("credential_name") == 1) & (F.col("assigned") == 1) & random
    secret = likely & (F.col("address") == 0)
    # A quoted password may be all letters or all digits: the forest decides.
    quoted = (F.col("credential_name") == 1) & (F.col("assigned") == 1) & (F.col("quoted") == 1)
    harmless = (plain & ~quoted) | ((F.col("address") == 1) & ~likely) | (F.col("harmless_name") == 1) | (F.col("covered") > 0.6)
    return found.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where("label is not null")


def judged(found: DataFrame, findings: DataFrame | None = None, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``found`` with ``probability`` and ``is_secret``; ``findings`` are candidates with a ``label`` of 0 or 1."""
    known = (labelled(found) if findings is None else findings).select(*FEATURES, F.col("label").cast("double").alias("label"))
    classes = {r[0]: r[1] for r in known.groupBy("label").count().collect() if r[0] in (0.0, 1.0)}
    if len(classes) < 2:
        only = F.lit(next(iter(classes), 1.0))
        return found.withColumn("probability", only).withColumn("is_secret", only == 1)
    # Each class gives up to half of the rows, so rare secrets are not lost among harmless findings.
    part = F.pmod(F.xxhash64(*FEATURES, F.rand(1)), F.lit(1 << 30)) / (1 << 30)
    wanted = F.when(F.col("label") == 1, min(1.0, training_rows / 2 / classes[1.0])).otherwise(min(1.0, training_rows / 2 / classes[0.0]))
    sample = stored(known.where("label in (0, 1)").where(part <= wanted), "secret-labels")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=20, maxDepth=5, seed=7)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(sample)
    return model.transform(found).withColumn("probability", vector_to_array("probability")[1]) \
        .withColumn("is_secret", F.col("probability") >= 0.5).select(*found.columns, "probability", "is_secret")


def redacted(docs: DataFrame, text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """``docs`` with every secret in a text replaced; rows and other columns stay as they are."""
    # Equal texts hold equal secrets, so texts are named by two hashes and need no id.
    name = F.struct(F.xxhash64(text_col), F.hash(text_col), F.length(text_col))
    texts = docs.where(F.col(text_col).isNotNull()).select(name.alias("_name"), F.col(text_col).alias("text"), (F.col(path_col) if path_col else F.lit("")).alias("path"))
    found = stored(candidates(texts, "_name", path_col="path"), "secret-candidates")
    # Longer secrets first: a shorter one may be a part of them.
    secrets = judged(found).where("is_secret").groupBy("_name").agg(F.collect_set("value").alias("_secrets"))
    secrets = stored(secrets.withColumn("_secrets", F.reverse(F.array_sort(F.transform("_secrets", lambda s: F.struct(F.length(s).alias("n"), s.alias("s")))))), "secrets")
    long, short = (F.filter("_secrets", test) for test in (lambda x: x["n"] >= SHORT, lambda x: x["n"] < SHORT))
    clean = F.aggregate(long, F.col(text_col), lambda text, x: F.replace(text, x["s"], F.lit(REPLACEMENT)))
    clean = F.when(F.size(short) > 0, _unmarked(F.aggregate(short, _marked(clean), lambda text, x: F.replace(
        text, F.concat(F.lit(OPEN), x["s"], F.lit(END)), F.lit(REPLACEMENT))))).otherwise(clean)
    return docs.withColumn("_name", name).join(broadcast_if_small(secrets), "_name", "left") \
        .withColumn(text_col, F.coalesce(clean, F.col(text_col))).select(*docs.columns)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every candidate of the documents table with the forest's verdict; values are masked."""
    docs = read_table(spark, sf_dir, "documents")
    found = stored(candidates(docs, "doc_id", path_col="source"), "secret-candidates")
    return judged(found).select("doc_id", "position", F.concat(F.left("value", F.least(F.lit(4), F.length("value") / 4).cast("int")), F.lit("…")).alias("shown"),
                                F.col("length").cast("int").alias("length"), "probability", "is_secret")
