"""Find secrets in text: candidates by pattern, false findings out by a random forest.

Everything runs as DataFrame expressions and Spark ML.  Patterns find strings
that could be keys, tokens or passwords; the forest then looks at the length
and mix of characters, how much of the string is dictionary words, whether it
is part of a path or address, and at the words around it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.llm.staging import staged

CREDENTIAL_WORDS = ("password|passwd|passphrase|pass(?![a-z])|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|"
                    "auth|bearer|credential|signature")
# A name for a credential and what assigns a value to it, in settings, code, JSON and headers.  An
# assigned address is left to LOGIN, which finds the password inside.
ASSIGNMENT = (rf"(?i:{CREDENTIAL_WORDS})[\w-]{{0,40}}(?:\\?[\"'])?\]?\s{{0,2}}[:=]{{1,3}}>?\s{{0,2}}(?:\\?[\"'])?"
              r"(?i:(?:bearer|basic|token)\s{1,2})?(?=[^\s\"'=])(?!\w{1,20}(?:\+\w{1,20})?://)")
# The user name before a password in user:password@host.
LOGIN = r"(?://|(?<![\w.+%-]))[\w.+%-]{0,64}+:"
PREFIX = f"(?:{ASSIGNMENT}|{LOGIN})"
# A value of any length assigned to such a name, the password of a login, a string that starts like a
# known kind of key, or a long one with a digit.  Possessive and bounded runs keep the search linear in
# the length of the text.
CANDIDATE = (ASSIGNMENT + r"[^\s\"']+(?<!\\)"
             r"|" + LOGIN + r"[^\s\"'/]{1,256}(?=@[\w\[])"
             r"|(?<![A-Za-z0-9+/_-])(?:(?:AKIA|ASIA|gh[po]_|glpat-|sk_live_|AIza)[A-Za-z0-9_-]{16,}"
             r"|(?=[A-Za-z+/_-]{0,99}+[0-9])[A-Za-z0-9+/_-]{16,}={0,2})")
BEFORE, AFTER = 48, 24
# Shorter secrets can be ordinary words, so only the places where they were found are redacted.
DISTINCTIVE = 8

HARMLESS_WORDS = ("commit|sha-?1|sha-?256|md5|checksum|digest|hash|uuid|guid|isbn|version|revision|build|"
                  "order|invoice|serial|phone|timestamp|image|example|sample|placeholder|dummy|test")
# Words that real secrets hold only by chance.
DICTIONARY = ("example|sample|change|your|here|password|secret|token|test|demo|dummy|fake|placeholder|"
              "admin|user|name|default|insert|value|string|null|none|true|false|hello|world|welcome|"
              "python|site|packages|lib|local|share|image|index|page|article|static|assets|release|version|"
              "the|and|for|with|this|that|from|key|file|data|path|home|usr|src|main|http|https|www|com|org")

FEATURES = ["length", "classes", "changes", "distinct_share", "digit_share", "hex_only", "upper_only",
            "dictionary_share", "in_path", "credential_before", "harmless_before", "assigned", "harmless_after",
            "known_prefix", "grouped", "in_login"]


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each candidate: ``key, place, start, secret, before, after``.

    ``place`` numbers the candidates of a text from 0 and ``start`` is the
    candidate's offset in characters.
    """
    found = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
             .where(F.col("text").rlike(CANDIDATE))
             .select("key", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("secrets"),
                     F.split("text", CANDIDATE, -1).alias("gaps")))
    length = F.length("match")
    assignment = length - F.length(F.regexp_replace("match", "^" + PREFIX, ""))
    return (found.select("key", "gaps", "secrets", F.posexplode("secrets").alias("place", "match"))
            .withColumn("assignment", assignment)
            .select(F.col("key").alias(key), "place", F.expr("substring(match, assignment + 1)").alias("secret"),
                    (F.aggregate(F.slice("gaps", F.lit(1), F.col("place") + 1), F.lit(0), lambda n, x: n + F.length(x))
                     + F.aggregate(F.slice("secrets", F.lit(1), F.col("place")), F.lit(0), lambda n, x: n + F.length(x))
                     + F.col("assignment")).alias("start"),
                    F.right(F.concat(F.get("gaps", F.col("place")), F.expr("left(match, assignment)")), F.lit(BEFORE)).alias("before"),
                    F.left(F.get("gaps", F.col("place") + 1), F.lit(AFTER)).alias("after")))


def features(findings: DataFrame) -> DataFrame:
    """``findings`` (``secret, before, after``) with the forest's numeric columns."""
    secret, before, after = (F.coalesce(F.col(c), F.lit("")) for c in ("secret", "before", "after"))
    length = F.greatest(F.length(secret), F.lit(1))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        secret, "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0"), "[^aA0]", "-")
    runs = F.regexp_replace(kinds, r"(.)\1+", "$1")
    near = F.lower(F.right(before, F.lit(24)))
    has = {
        "hex_only": secret.rlike("^[0-9a-f]+$"), "upper_only": secret.rlike("^[0-9A-Z]+$"),
        "in_path": before.rlike(r"[/\\.@][\w.-]*$") | after.rlike(r"^(/|\.\w)") | secret.contains("//"),
        "credential_before": near.rlike(f"({CREDENTIAL_WORDS})\\W*$"),
        "harmless_before": near.rlike(f"\\b({HARMLESS_WORDS})\\b"),
        "assigned": before.rlike(r"[:=]\s*[\"']?$") | secret.rlike("^[a-z_]+="),
        "harmless_after": F.lower(after).rlike(f"^\\W*({HARMLESS_WORDS})\\b"),
        "known_prefix": secret.rlike("^(AKIA|ASIA|ghp_|gho_|glpat-|xox[abp]-|sk_live_|rk_live_|AIza|npm_)"),
        "grouped": secret.rlike("^[0-9a-fA-F]{2,8}(-[0-9a-fA-F]{2,12}){2,}$"),
        "in_login": before.rlike(r"//[^\s/@]*:$") & after.startswith("@"),
    }
    numbers = {
        "length": length, "classes": F.size(F.array_distinct(F.split(kinds, ""))),
        "changes": (F.length(runs) - 1) / length,
        "distinct_share": F.size(F.array_distinct(F.split(secret, ""))) / F.least(length, F.lit(32)),
        "digit_share": F.length(F.regexp_replace(secret, "[^0-9]", "")) / length,
        "dictionary_share": 1 - F.length(F.regexp_replace(F.lower(secret), DICTIONARY, "")) / length,
    }
    return findings.withColumns({name: value.cast("double") for name, value in {**numbers, **has}.items()})


def _random(kind: str, length: int) -> Column:
    """A made-up string of hex digits, decimal digits, small letters, capitals with digits 2 to 7, or mixed characters."""
    digest = F.sha2(F.concat_ws(" ", F.col("id").cast("string"), F.lit(kind), F.lit(length)), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(F.concat(digest, F.reverse(digest)))), "[+/=]", "")
    return F.left({"hex": digest, "digits": F.translate(digest, "abcdef", "012345"),
                   "letters": F.translate(digest, "0123456789", "ghilmnorst"),
                   "capitals": F.translate(F.upper(mixed), "0189", "QRST"), "mixed": mixed}[kind], F.lit(length))


def starter_findings(spark: SparkSession, rounds: int = 300) -> DataFrame:
    """Labelled findings to start from: ``secret, before, after, is_secret``.

    No team has reviewed findings on its first day, so these are made up by
    rule: random strings in the public formats of common credentials, and the
    usual false findings, such as checksums, identifiers, paths and placeholders.
    """
    word = F.element_at(F.split(F.lit("example sample change default insert dummy your test"), " "),
                        (F.pmod("id", F.lit(8)) + 1).cast("int"))
    identifier = F.regexp_replace(_random("hex", 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    length = (F.pmod("id", F.lit(10)) + 2).cast("int")
    name = F.left(_random("letters", 12), length)
    kinds = [
        (1, "and then ", F.concat(F.lit("AKIA"), _random("capitals", 16)), " in the "),
        (1, "AWS_ACCESS_KEY_ID=", F.concat(F.lit("AKIA"), _random("capitals", 16)), "\nexport "),
        (1, "login password=", _random("hex", 18), " then "),
        (1, "db_password: ", _random("mixed", 16), "\nhost "),
        (1, 'api token = "', _random("hex", 40), '" # production'),
        (1, "secret_key = '", _random("mixed", 40), "'\n"),
        (1, "git clone with ", F.concat(F.lit("ghp_"), _random("mixed", 36)), " as user"),
        (1, "Authorization: Bearer ", _random("mixed", 32), " -X GET"),
        (1, '{"password": "', F.concat(_random("mixed", 9), _random("digits", 1)), '"}'),
        (1, "{'db_password': '", _random("hex", 12), "', "),
        (1, "host=db pwd=", F.concat(_random("hex", 5), _random("digits", 2)), "\n"),
        (1, "api-key: ", _random("hex", 12), "\n"),
        (1, "password=", F.concat(_random("letters", 4), _random("digits", 2)), " "),
        (1, "postgres://app:", _random("hex", 12), "@db/main"),
        (1, "https://deploy:", F.concat(_random("mixed", 7), _random("digits", 1)), "@host.example"),
        (0, "the password: ", name, " is what"),
        (0, '"token": "', name, '", '),
        (0, "author: ", F.initcap(name), " wrote"),
        (0, "secretary: ", F.initcap(name), ", "),
        (0, "max_tokens = ", F.left(_random("digits", 4), length), "\n"),
        (0, "password = ", F.concat(F.lit("get_"), name, F.lit("()")), "\n"),
        (0, "self.token = ", F.concat(F.lit("self."), name), "\n"),
        (0, "auth: ", F.element_at(F.split(F.lit("{ [ ( ... - {} [] |"), " "), (F.pmod("id", F.lit(8)) + 1).cast("int")), "\n"),
        (0, "mailto:", name, "@example.org"),
        (0, "write to:", F.concat(name, F.lit("."), F.reverse(name)), "@example.org"),
        (0, "fixed in commit ", _random("hex", 40), " by the"),
        (0, "md5 checksum: ", _random("hex", 32), "  file.tar.gz"),
        (0, "request id ", identifier, " was"),
        (0, "call or pay with ", _random("digits", 16), " before"),
        (0, "password=", F.concat(word, F.lit("_password_123")), " here"),
        (0, 'token = "', F.concat(F.lit("your-"), word, F.lit("-token-here1")), '"'),
        (0, "see https://www.example.org/", F.concat(F.lit("articles/2024/"), word, F.lit("-page-index")), ".html"),
        (0, "import /usr/", F.concat(F.lit("lib/python3/site-packages/"), word), "/main.py"),
        (0, "secret: ", F.repeat(_random("digits", 1), 16), "\n"),
        (0, "build version ", F.concat(F.lit("2024"), _random("digits", 10), F.lit("-release")), " is"),
        (0, "order number ", F.concat(F.lit("NR"), _random("digits", 14)), " shipped"),
    ]
    found = F.array(*[F.struct(secret.alias("secret"), F.lit(before).alias("before"), F.lit(after).alias("after"),
                               F.lit(label).alias("is_secret")) for label, before, secret, after in kinds])
    return spark.range(rounds).select(F.inline(found))


def train(findings: DataFrame, trees: int = 40, depth: int = 8, seed: int = 7) -> PipelineModel:
    """A forest from reviewed findings (``secret, before, after, is_secret``); null labels are left out."""
    rows = features(findings.where("is_secret is not null")).withColumn("label", F.col("is_secret").cast("double"))
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt"),
    ]).fit(rows)


def scan(docs: DataFrame, findings: DataFrame | None = None, threshold: float = 0.5,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each candidate: ``key, place, start, secret, probability, is_secret``.

    ``findings`` are labelled findings to learn from; left out, the starter set
    is used.  Null and empty texts have no candidates; rows that repeat a key
    give their findings each.
    """
    if findings is None:
        findings = starter_findings(docs.sparkSession)
    model = train(findings)
    scored = model.transform(features(candidates(docs, key, text)))
    return (scored.select(key, "place", "start", "secret", vector_to_array("probability")[1].alias("probability"))
            .withColumn("is_secret", F.col("probability") >= threshold))


def redact(docs: DataFrame, findings: DataFrame | None = None, threshold: float = 0.5, mark: str = "[SECRET]",
           text: str = "text", length: str = "n_chars") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; no document is dropped.

    Secrets of DISTINCTIVE characters or more are replaced wherever they stand
    in their text, shorter ones where they were found.  A column named
    ``length`` is brought up to date in the documents that change.  Findings
    belong to a text, not to a key, so no row is left out.
    """
    # Few texts hold anything that could be a secret; the others pass by the join with the findings.
    marked = staged(docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text).rlike(CANDIDATE), F.lit(False)).alias("suspect")),
                    "suspects", by=["suspect"])
    whole = F.col("doc")[text]
    suspects = marked.where("suspect").withColumn("digest", F.sha2(whole, 256))
    found = staged(scan(suspects.select("digest", whole.alias("text")), findings, threshold, "digest")
                   .where("is_secret").groupBy("digest")
                   .agg(F.collect_set(F.struct("start", "secret")).alias("secrets")), "secrets")
    # Last first, so that the places before stay where they are.
    short = F.reverse(F.array_sort(F.filter("secrets", lambda s: F.length(s["secret"]) < DISTINCTIVE)))
    clean = F.aggregate(short, whole, lambda t, s: F.overlay(t, F.lit(mark), s["start"] + 1, F.length(s["secret"])))
    # Longest first, so that no secret is cut by a shorter one inside it.
    long = F.array_distinct(F.transform(F.filter("secrets", lambda s: F.length(s["secret"]) >= DISTINCTIVE),
                                        lambda s: F.struct(F.length(s["secret"]).alias("n"), s["secret"].alias("s"))))
    clean = F.aggregate(F.reverse(F.array_sort(long)), clean, lambda t, s: F.replace(t, s["s"], F.lit(mark)))
    changed = F.col("secrets").isNotNull()
    new = {text: F.when(changed, clean).otherwise(whole)}
    if length in docs.columns:
        new[length] = F.when(changed, F.length(clean)).otherwise(F.col("doc")[length]).cast(docs.schema[length].dataType)
    redacted = suspects.join(found, "digest", "left").select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
    return marked.where("not suspect").select("doc.*").unionByName(redacted)
