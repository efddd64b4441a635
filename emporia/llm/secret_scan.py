"""Finding secrets in text, with a random forest that removes false positives.

Every long run of key characters with a digit in it is a candidate, and so is
every value of six characters or more that is assigned to a word for a credential.
The forest judges a candidate by its length, its changes between letters, digits
and cases, how much of it dictionary words cover, whether it stands in a path, and
the words beside it. Extraction, features and scoring are built-in column functions and Spark's
own tree models throughout.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONTEXT = 60
MASK = "[SECRET]"
# Words that name credentials, and words that name other long identifiers.
CREDENTIAL_WORDS = ("token", "secret", "password", "passwd", "pwd", "apikey", "api_key", "api-key", "access_key", "auth",
                    "bearer", "credential", "private_key", "client_secret")
IDENTIFIER_WORDS = ("commit", "revision", "sha1", "sha256", "md5", "checksum", "digest", "etag", "uuid", "guid", "hash",
                    "build", "trace", "session", "order", "isbn", "serial", "version")
LONG_RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}"
# A value after an equals sign or colon is looked at first; only then the word before the sign.
ASSIGNED = (r"(?<=[=:>][ \t]{0,3}[\"'`]?)(?<![\w+/-])(?<=(?i:" + "|".join(CREDENTIAL_WORDS) + r")[\"'`]?[ \t]{0,3}(?:=|:|=>|:=)[ \t]{0,3}[\"'`]?)"
            r"[^\s\"'`<>]{5,}[^\s\"'`<>,;.)\]}]")
CANDIDATE = f"{ASSIGNED}|{LONG_RUN}"
# What stands in place of a credential in manuals, forms and code.
PLACEHOLDERS = ("required", "optional", "changeme", "password", "string", "undefined", "unknown", "missing", "getpass()", "********",
                "your_token", "your-password-here", "os.environ", "${PASSWORD}", "{{ secret }}", "invalid", "expired", "process.env.TOKEN",
                "forgotten", "protected", "authentication", "please", "must-be-changed", "self.password", "config.secret")
# Everyday words that readable identifiers are made of.
DICTIONARY = ("about", "account", "article", "branch", "button", "client", "config", "content", "data", "default",
              "document", "example", "feature", "file", "first", "group", "image", "index", "item", "label", "list",
              "main", "message", "model", "name", "number", "order", "page", "product", "project", "release", "report",
              "request", "response", "section", "server", "service", "story", "style", "summary", "table", "test",
              "title", "update", "user", "value", "version", "view", "world", "year")
FEATURES = ("n_chars", "changes", "digit_share", "upper_share", "sign_share", "vowel_share", "code_like", "hex_only", "dictionary_share", "path_depth", "in_path",
            "assigned", "credential_near", "identifier_near", "credential_distance")


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of every whole text: doc_id, start (characters before it), value, before and after.

    `docs` has doc_id and text; a null text holds none. before and after are the
    neighbouring characters up to the next candidate, 60 at most.
    """
    pattern = F.lit(CANDIDATE)
    pieces = F.transform(F.split("text", CANDIDATE, -1), lambda x: F.struct(
        F.length(x).alias("length"), F.right(x, F.lit(CONTEXT)).alias("end"), F.left(x, F.lit(CONTEXT)).alias("start")))
    found = (docs.where(F.col("text").rlike(CANDIDATE))
             .select("doc_id", F.regexp_extract_all("text", pattern, F.lit(0)).alias("values"), pieces.alias("pieces")))
    ends = F.aggregate(
        "values", F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda so_far, value: F.struct(
            (so_far["at"] + F.get("pieces", F.size(so_far["starts"]))["length"] + F.length(value)).alias("at"),
            F.concat(so_far["starts"], F.array(so_far["at"] + F.get("pieces", F.size(so_far["starts"]))["length"]))
            .alias("starts")))["starts"]
    rows = found.withColumn("starts", ends).select("doc_id", "pieces", F.posexplode(F.arrays_zip("values", "starts"))
                                                   .alias("place", "one"))
    return rows.select("doc_id", F.col("one.starts").alias("start"), F.col("one.values").alias("value"),
                       F.get("pieces", F.col("place"))["end"].alias("before"),
                       F.get("pieces", F.col("place") + 1)["start"].alias("after"))


def _any_of(words: tuple[str, ...]) -> str:
    return "(?i)(?:" + "|".join(words) + ")"


def _share(text: Column, pattern: str) -> Column:
    """The share of the characters of `text` that matches of `pattern` cover."""
    return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.length(text)


def with_features(findings: DataFrame) -> DataFrame:
    """Add the columns in FEATURES to findings with value, before and after."""
    value, before = F.col("value"), F.coalesce("before", F.lit(""))
    near = F.concat_ws(" ", before, F.coalesce("after", F.lit("")))
    last_word = F.regexp_extract(before, f"{_any_of(CREDENTIAL_WORDS)}(?!(?s:.*){_any_of(CREDENTIAL_WORDS)})((?s:.*))$", 1)
    columns = {
        "n_chars": F.length(value),
        "changes": F.regexp_count(value, F.lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])")) / F.length(value),
        "digit_share": _share(value, "[0-9]"),
        "upper_share": _share(value, "[A-Z]"),
        "sign_share": _share(value, "[^A-Za-z0-9]"),
        "vowel_share": _share(value, "[AEIOUaeiou]"),
        "code_like": value.rlike(r"^[$<{%*]|\(|\w\.\w|^(?i:your)"),
        "hex_only": value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"),
        "dictionary_share": _share(value, _any_of(DICTIONARY)),
        "path_depth": F.regexp_count(value, F.lit("/")),
        "in_path": before.rlike(r"[/\\.?&][\w.%-]*$") | F.coalesce("after", F.lit("")).rlike(r"^[/\\.]\w"),
        "assigned": before.rlike(r"(?:[=:]|=>)\s*[\"'`]?$"),
        "credential_near": before.rlike(_any_of(CREDENTIAL_WORDS)),
        "identifier_near": near.rlike(_any_of(IDENTIFIER_WORDS)),
        "credential_distance": F.when(before.rlike(_any_of(CREDENTIAL_WORDS)), F.length(last_word)).otherwise(CONTEXT),
    }
    return findings.withColumns({k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in columns.items()})


def example_findings(spark: SparkSession, count: int = 6000, seed: int = 0) -> DataFrame:
    """Made-up labelled findings to train on: value, before, after and label (1 for a secret).

    Values are drawn from a hash of the seed: keys of several alphabets and
    lengths and short passwords, assigned to credential names, and look-alikes
    such as checksums, commit ids, file paths, readable identifiers, and words that
    stand in place of a credential.
    """
    draw = lambda name: F.sha2(F.concat_ws(":", F.lit(name), F.lit(seed), "id"), 256)
    pick = lambda name, options: F.get(F.array(*map(F.lit, options)), F.pmod(F.xxhash64(F.lit(name), F.lit(seed), "id"),
                                                                         F.lit(len(options))))
    key = F.translate(F.base64(F.unhex(draw("key"))), "=", "")
    length = pick("length", [20, 24, 32, 40]).cast("int")
    words = F.concat_ws("-", pick("a", DICTIONARY), pick("b", DICTIONARY), pick("c", DICTIONARY))
    letters = pick("alphabet", [F.translate(draw("letters"), "0123456789abcdef", alphabet)
                                for alphabet in ("kqzvwxjhpltrnmbd", "QwErTzUiOpAsDfGh", "mbvcxylkjhgfdsap")])
    password = F.concat(F.initcap(F.translate(F.left(draw("word"), F.lit(5)), "0123456789", "rstlnmoiue")), pick("mark", ["!", "#", "&", "_", "", "$"]),
                        F.left(draw("digits"), F.lit(3)), pick("end", ["", "!", "9", "x7"]))
    short = F.pmod(F.xxhash64(F.lit("short"), F.lit(seed), "id"), F.lit(5))
    secret = F.when(short == 0, password).when(short == 1, F.left(letters, length)).when(
        short == 2, F.concat(F.left(key, pick("front", [3, 4, 5])), pick("mark", ["!", "#", "&", "_", "", "$"]),
                             F.substring(key, F.lit(9), pick("back", [3, 4, 6])))).when(F.pmod("id", F.lit(4)) == 0, F.left(key, length)).when(
        F.pmod("id", F.lit(4)) == 1, F.upper(F.left(draw("key"), length))).otherwise(F.left(draw("key"), length))
    other = F.when(F.pmod("id", F.lit(3)) == 0, F.concat(words, F.lit("-"), F.left(draw("n"), F.lit(4)), F.lit("0"))).when(
        F.pmod("id", F.lit(3)) == 1, F.concat(F.translate(words, "-", "/"), F.lit("/2"))).otherwise(
        F.left(draw("key"), length))
    opening = pick("open", ["", "the ", "and then ", "x. ", "see ", "of this "])
    sign = pick("sign", [" = \"", "=", ": ", ": '", " ", " => \""])
    is_secret = F.pmod(F.xxhash64(F.lit("label"), F.lit(seed), "id"), F.lit(2)) == 1
    stands_in = ~is_secret & (F.pmod(F.xxhash64(F.lit("stands in"), F.lit(seed), "id"), F.lit(3)) == 0)
    other = F.when(stands_in, F.when(short < 3, pick("placeholder", PLACEHOLDERS)).otherwise(pick("a", DICTIONARY))).otherwise(other)
    name = F.when(is_secret | stands_in, pick("name", CREDENTIAL_WORDS)).otherwise(
        pick("name", (*IDENTIFIER_WORDS, "", "", "file", "at ", "https://example.com/")))
    name = F.when(F.pmod("id", F.lit(5)) == 0, F.upper(name)).otherwise(name)
    return spark.range(count).select(
        F.when(is_secret, secret).otherwise(other).alias("value"), F.concat(opening, name, sign).alias("before"),
        pick("after", ["\"", "", " the", "\nand", "'", ". It"]).alias("after"), is_secret.cast("double").alias("label"))


def _assembled(findings: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(with_features(findings))


def fit_secret_forest(labelled: DataFrame, trees: int = 20, depth: int = 6, seed: int = 0) -> RandomForestClassificationModel:
    """Train the forest on labelled findings: value, before, after and label, 1 for a secret and 0 for a false positive."""
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt")
    return forest.fit(_assembled(labelled.where("value IS NOT NULL AND label IS NOT NULL")))


def find_secrets(docs: DataFrame, forest: RandomForestClassificationModel, threshold: float = 0.5) -> DataFrame:
    """The secrets in every whole text: doc_id, start, value and score, the forest's share of votes.

    `docs` has doc_id and text; other columns are ignored. Null and empty texts
    hold none; a value that stands twice in a text is found twice, and repeated
    rows repeat their findings.
    """
    scored = forest.transform(_assembled(candidates(docs)))
    return (scored.withColumn("score", vector_to_array("probability")[1]).where(F.col("score") >= threshold)
            .select("doc_id", "start", "value", "score"))


def redact(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """`docs` with every found secret in its text replaced by [SECRET]; rows, columns and other texts stay as they are.

    Documents without a doc_id lose the secrets found in any of them; a null text stays null.
    """
    found = (secrets.groupBy("doc_id").agg(F.collect_set("value").alias("found"))
             .withColumn("found", F.array_sort("found", lambda a, b: F.length(b) - F.length(a))))
    masked = F.aggregate("found", F.col("doc.text"), lambda text, value: F.replace(text, value, F.lit(MASK)))
    text = F.when(F.col("found").isNull(), F.col("doc.text")).otherwise(masked)
    found = found.withColumnRenamed("doc_id", "found_in")
    return (docs.select(F.struct("*").alias("doc")).join(found, F.col("doc.doc_id").eqNullSafe(F.col("found_in")), "left")
            .withColumn("doc", F.col("doc").withField("text", text)).select("doc.*"))
