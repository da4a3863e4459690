"""Find secrets in texts: strings that a random forest takes for credentials.

A regular expression proposes candidates: long strings with a digit, strings
that start like a known service's key, and whatever of four or more characters
is assigned to a credential's name. A random forest then removes the
false positives, such as commit hashes, long numbers, placeholders, compound
words and type names. It looks at a candidate's length, at how often its characters change
class, at how much of it is made of dictionary words, at whether it starts like
a known service's key, at the path of the text and at the words before it. It
is trained from labelled findings
(``value``, ``context``, ``path``, ``label``), of which at most
``MAX_FINDINGS`` are used. Everything runs as SQL expressions and Spark's own
forest, without Python code on the executors.

Results by case: a NULL or empty text has no findings; a NULL path counts as an
ordinary one; repeated rows give equal findings; an empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.matches import pattern_matches
from shelfline.llm.tables import documents

# Words that show up inside placeholders, identifiers and file names.
DICTIONARY = (
    "access account address admin api app auth backup base bearer build cache change client cloud code config "
    "connection content count data database default demo dev document dummy enter example field file final foo "
    "form function hash here image index insert item key length list live local log login main master message "
    "model module name number object option order page param pass password path placeholder private product "
    "project public query release report request response result sample secret server service session source "
    "string system table temp template test text time token type update upload user value version view your"
).split()
# How the keys of well-known services start.
KEY_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_(?:live|test)_|npm_|hf_"
# A longer word of another meaning, such as "author", is not one of them.
CREDENTIAL_WORDS = "token(?!i[sz])|secret(?!ar)|passw|api.?key|apikey|auth(?!or(?!i[sz]a)|ent(?!ica))|bearer|credential|private.?key|access.?key|client.?key|pwd"
HARMLESS_WORDS = "commit|revision|sha-?[0-9]*|md5|checksum|digest|etag|uuid|guid|build|order|invoice|hash|parent|tracking"
TEST_PATHS = "test|example|sample|fixture|mock|doc"

# What is assigned to a credential's name: all between quotes, or up to a blank
# or a delimiter. The short look behind spares most places the long one.
ASSIGNED = (
    r"""(?<=[:=>][\s"'`]{0,3})(?![\s:=>])"""
    rf"""(?<=(?i:{CREDENTIAL_WORDS})[A-Za-z0-9_-]{{0,12}}["'\]]{{0,2}}\s{{0,2}}[:=]{{1,2}}>?\s{{0,2}}["'`]?)"""
    r"""(?:(?<=")[^"\r\n]{4,}+(?=")|(?<=')[^'\r\n]{4,}+(?=')|[^\s"'`,;&<>(){}\[\]]{3,}[^\s"'`,;&<>(){}\[\].:?])"""
)
LONG = r"(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}"
CANDIDATE = rf"{ASSIGNED}|(?<![A-Za-z0-9+/_-])(?:{LONG}|(?:{KEY_PREFIXES})[A-Za-z0-9+/_-]{{12,}}+)"

MAX_FINDINGS = 20_000

# What strings are planted behind as well, so that a forest can be trained without any usable document.
FIXED_TEXTS = 40
FIXED_TEXT = "The words around a finding matter as much as the finding itself, as most long strings are harmless"

TREES, DEPTH = 20, 7


def features(value: Column, context: Column, path: Column) -> dict[str, Column]:
    """What the forest knows about a candidate; ``context`` is the text before it in lower case."""
    size = F.length(value).cast("double")
    near = F.right(context, F.lit(30))

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / size

    known = F.regexp_replace(F.lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")
    return {
        "size": size,
        "letter_to_digit": share("[A-Za-z](?=[0-9])"),
        "digit_to_letter": share("[0-9](?=[A-Za-z])"),
        "case_changes": share("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "repeats": share(r"(.)(?=\1)"),
        "vowel_pairs": share("(?i)[aeiou](?=[^aeiou0-9])"),
        "digits": share("[0-9]"),
        "known_prefix": F.regexp_like(value, F.lit(f"^(?:{KEY_PREFIXES})")).cast("double"),
        "separators": share("[-_/+]"),
        "symbols": share("[^A-Za-z0-9_/+. -]"),
        "outside_hex": share("[g-zG-Z]"),
        "dictionary": 1 - F.length(known) / size,
        "test_path": F.coalesce(F.regexp_like(F.lower(path), F.lit(TEST_PATHS)), F.lit(False)).cast("double"),
        "credential_word": F.regexp_like(near, F.lit(CREDENTIAL_WORDS)).cast("double"),
        "harmless_word": F.regexp_like(near, F.lit(HARMLESS_WORDS)).cast("double"),
        "assigned": F.regexp_like(near, F.lit("""[=:]\\s*["'`]?$""")).cast("double"),
    }


def with_features(candidates: DataFrame) -> DataFrame:
    """``candidates`` (``value``, ``context``, ``path``) with a column for each feature."""
    return candidates.withColumns(features(F.col("value"), F.col("context"), F.col("path")))


def trained_forest(findings: DataFrame, max_findings: int = MAX_FINDINGS) -> PipelineModel:
    """A random forest fitted to labelled findings (``value``, ``context``, ``path``, ``label`` 0 or 1)."""
    names = list(features(F.lit(""), F.lit(""), F.lit("")))
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="sqrt"
    )
    stages = [VectorAssembler(inputCols=names, outputCol="features"), forest]
    # The copy leaves the training summary behind, which holds the session and cannot go to executors.
    return Pipeline(stages=stages).fit(with_features(findings.limit(max_findings))).copy()


def planted_findings(docs: DataFrame, texts: int = 500) -> DataFrame:
    """Labelled findings made by planting known strings behind words of at most ``texts`` documents and of a fixed text.

    True ones are digests, random keys and short passwords assigned to a
    credential's name, and keys of known services; false ones are the same kinds
    of strings named as commits or checksums, long numbers, placeholders, type
    names, and words and names joined together.
    """
    def rnd(tag: str) -> Column:
        return F.sha2(F.concat_ws(":", F.lit(tag), "doc_id"), 256)

    def pick(tag: str, options: list[str]) -> Column:
        return F.element_at(F.array(*map(F.lit, options)), F.pmod(F.xxhash64(F.lit(tag), "doc_id"), F.lit(len(options))).cast("int") + 1)

    def key(tag: str) -> Column:
        return F.translate(F.base64(F.unhex(rnd(tag))), "+/=", "xyz")

    def digits(tag: str) -> Column:
        return F.regexp_replace(F.concat(rnd(tag), rnd(f"{tag}+")), "[a-f]", "")

    names = ["token", "secret", "api_key", "password", "auth_token", "client_secret", "access-key", "pwd"]
    before = F.concat(pick("name", names), pick("sign", [' = "', "=", ": ", ': "', "='", " = "]))
    alone = pick("alone", ["", "", "use ", "token ", "key: "])
    harmless = pick("harmless", ["commit ", "sha1: ", "md5 = ", "checksum ", "etag: \"", "build=", "revision ", "parent "])
    word = F.regexp_replace(F.lower(F.element_at("words", 1)), "[^a-z]", "")
    other = F.regexp_replace(F.lower(F.element_at("words", -1)), "[^a-z]", "")
    number = F.substring(digits("n"), 1, 3)
    joined = F.concat(F.lit("version"), word, F.lit("-"), other, F.lit("_sample"), number)
    holder = pick("holder", ["your-api-key-goes-here-1", "xxxxxxxxxxxxxxxxxxx1", "example-token-value-00", "insert_secret_key_here_0"])
    kind = pick("kind", ["string", "required", "none", "null", "true", "false", "optional", "undefined", "bytes", "expired"])
    password = F.concat(F.initcap(F.substring(F.concat(word, other), 1, 7)), pick("mark", ["", "!", "#", "@", "_", "$"]), F.substring(digits("p"), 1, 3))
    letters = F.translate(key("l"), "0123456789", "QZXJKVWBPG")
    rows = [
        (F.substring(rnd("a"), 1, 40), before, 1),
        (F.substring(rnd("b"), 1, 32), before, 1),
        (F.substring(key("c"), 1, 40), before, 1),
        (F.concat(F.lit("AKIA"), F.upper(F.substring(key("d"), 1, 16))), alone, 1),
        (F.concat(pick("start", ["ghp_", "xoxb-", "sk_live_", "glpat-"]), F.substring(key("e"), 1, 36)), alone, 1),
        (F.concat(F.lit("AKIA"), F.upper(F.substring(letters, 1, 16))), alone, 1),
        (password, before, 1),
        (F.substring(key("s"), 1, 9), before, 1),
        (F.substring(rnd("f"), 1, 40), harmless, 0),
        (F.substring(rnd("g"), 1, 32), harmless, 0),
        (F.substring(digits("h"), 1, 16), pick("plain", ["", "", "card ", "order ", "number: "]), 0),
        (F.substring(digits("i"), 1, 19), F.lit(""), 0),
        (F.concat(holder, number), before, 0),
        (joined, pick("file", ["", "in ", "file=", "see ", "name: "]), 0),
        (F.concat(word, other, F.lit("documentation"), number), F.lit(""), 0),
        (kind, before, 0),
        (F.concat(pick("owner", ["self.", "settings.", "get_", "the", "user_"]), word), before, 0),
        (password, pick("person", ["author=", "author: ", "authority = ", "secretary: "]), 0),
        (F.concat(F.lit("npm_config_"), word, F.lit("_"), other), alone, 0),
    ]
    found = F.array(
        *(F.struct(v.alias("value"), F.lower(F.concat("tail", F.lit(" "), c)).alias("context"), F.lit(y).alias("label")) for v, c, y in rows)
    )
    usable = docs.select(F.col("doc_id").cast("string"), "text", F.col("source").cast("string").alias("path"))
    sample = usable.filter("length(text) > 40").orderBy(F.xxhash64("text"), "doc_id").limit(texts)
    fixed = docs.sparkSession.range(FIXED_TEXTS).select(F.concat(F.lit("fixed-"), "id"), F.lit(FIXED_TEXT), F.lit("text"))
    sample = sample.union(fixed)
    split = sample.select("doc_id", "path", F.right("text", F.lit(30)).alias("tail"), F.split(F.substring("text", 1, 200), r"\s+").alias("words"))
    return split.select("path", F.inline(found))


def found_secrets(docs: DataFrame, forest: PipelineModel) -> DataFrame:
    """``(doc_id, start, end, score)`` of every string in ``text`` that the forest takes for a secret.

    ``docs`` has ``doc_id``, ``text`` and ``source``, the path of the text.
    """
    rows = docs.select("doc_id", F.col("source").cast("string").alias("path"), "text")
    candidates = pattern_matches(rows, [CANDIDATE]).filter("value IS NOT NULL")
    judged = forest.transform(with_features(candidates))
    score = F.round(vector_to_array("probability")[1], 4)
    return judged.filter("prediction = 1").select("doc_id", "start", "end", score.alias("score"))


def run_secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets in every document, to be removed before training."""
    docs = documents(spark, source_dir)
    return found_secrets(docs, trained_forest(planted_findings(docs)))
