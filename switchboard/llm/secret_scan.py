"""Find credentials in documents: candidates by pattern, false positives removed by a random forest.

Any run of 16 or more key-like characters with a digit is a candidate, and so is any value of four or more
characters that is assigned to a secret name, such as a password, and the password of a URL. Most are harmless:
numbers, identifiers, file names, long words. A random forest learnt from labelled findings tells them apart by length,
changes between kinds of characters, how much of the value is made of the corpus's common words,
path-like marks and the neighbouring words. The forest is written out as one
SQL expression, so candidates are judged inside their document's row.

Documents come without labelled secrets. The forest therefore learns from made-up secrets and look-alikes that are set
into lines after the documents' own words, and from clear cases in the documents.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.session import job_dir

#: Labelled findings that the forest learns from at most, half of them secrets.
SAMPLE_FINDINGS = 20_000
#: Hashes of labelled findings lie from 0 up to this.
HASH_RANGE = 10**12
#: Documents whose words stand around and in made-up values.
PLACES = 400
#: Words for documents that have too few.
SPARE_WORDS = ["winter", "garden", "copper", "river", "monkey", "paper", "hunter", "orange"]

#: A whole run of key-like characters, at least 16 long and with a digit, which only cloud access keys may lack. Possessive steps keep the search linear.
KEY = r"(?<![A-Za-z0-9+/_.~-])(?=[A-Za-z+/_.~-]*+[0-9]|A[KS]IA[A-Z]{16})[A-Za-z0-9+/_.~-]{16,}+={0,2}"
#: Names of values that are secret.
SECRET_NAMES = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth)"
#: What stands between a secret name and its value; the short first part rules out most places quickly.
ASSIGNMENT = (
    r"(?<=[=:>][\x20\x09]{0,3}\\?[\"'`]?)(?<=" + SECRET_NAMES.replace("(?i)(", "(?i:")
    + r"[\w-]{0,100}\\?[\"'`\]]{0,2}[\x20\x09]{0,3}[=:]{1,2}>?[\x20\x09]{0,3}\\?[\"'`]?)"
)
#: A quoted value ends at a quote. Others also end at a separator, the next field of a query string, or closing marks.
ASSIGNED = (
    ASSIGNMENT + r"(?![=:>])(?:(?<=[\"'`])(?:[^\s\"'`\\]|\\(?![\"'`])){4,}+"
    r"|(?<![\"'`])(?:[^\s\"'`,;&<>)}\].\\]|&(?![\w.-]{1,64}=)|[)}\].]++(?![\s\"'`,;&<>\\]|$)){4,}+)"
)
#: The password in ``scheme://user:password@host``.
LOGIN = r"(?<=:)(?<=://[\w.+%-]{0,64}:)[^\s@/:\"'`]{3,}+(?=@)"
VALUE = f"(?:{ASSIGNED}|{LOGIN}|{KEY})"
#: Characters before a candidate that are looked at, the last two words and the start of a third, and the last field of ``a=1;b=2`` or minified JSON.
NEAR_CHARS = 192
LAST_WORDS = r"(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++){0,2}+[^\x20\x09-\x0D]*+$"
LAST_FIELD = r"(?:[^,;&{}]|[,;&{}](?=[\x20\x09-\x0D]|[^\p{L}]*$))*+$"
#: Names of values that look like secrets but are public.
PUBLIC_NAMES = r"(?i)(sha\d*|md5|commit|checksum|digest|uuid|etag|version|revision|build|hash)"
#: Common words of the documents that count as dictionary words.
COMMON_WORDS = 400
#: Word parts of English, German, French and Spanish that count besides them.
WORD_PARTS = r"(?i)(tion|ing|the|and|ent|ment|ung|keit|lich|sch|eau|que|aux|ado|los|est|file|name|test|example|sample|dummy|your|xxx+|user|data|http|www)"

FEATURES = ["length", "changes", "digits", "capitals", "letters", "distinct", "words", "path", "quoted", "assigned", "secret_name", "public_name", "code", "login"]
FINDINGS_TYPE = f"array<struct<value: string, near: string, {', '.join(f'{name}: double' for name in FEATURES)}>>"


def findings(text: Column, dictionary: str = WORD_PARTS) -> Column:
    """All candidates of a text as structs of ``value``, ``near`` and the features; empty for null.

    ``near`` is the text before the candidate: up to two words and what its own word
    has before it. It begins after the previous candidate, unless nothing but marks
    lie between them, and after the previous field of a line without spaces.
    ``dictionary`` is a pattern of words, as from ``learn_dictionary``.
    """
    parts = F.struct(F.regexp_extract_all(text, F.lit(VALUE), F.lit(0)).alias("values"), F.split(text, VALUE).alias("between"))
    before = lambda all_, i: F.right(F.get(all_["between"], i), F.lit(NEAR_CHARS))
    placed = F.transform(
        F.array(parts),  # one evaluation of the search for all candidates
        lambda all_: F.transform(
            all_["values"],
            lambda value, i: F.struct(
                value.alias("value"),
                F.when((i == 0) | before(all_, i).rlike(r"\p{L}"), before(all_, i))
                .otherwise(F.concat(before(all_, i - 1), F.get(all_["values"], i - 1), before(all_, i))).alias("near"),
            ),
        ),
    )[0]
    split = F.transform(placed, lambda x: F.struct(x["value"].alias("value"), F.regexp_extract(F.regexp_extract(x["near"], LAST_WORDS, 0), LAST_FIELD, 0).alias("near")))
    full = F.transform(split, lambda x: F.struct(x["value"].alias("value"), x["near"].alias("near"), *(v.cast("double").alias(k) for k, v in _features(x, dictionary).items())))
    # Most texts have no candidate and are not cut.
    return F.when(text.rlike(VALUE), full).otherwise(F.array().cast(FINDINGS_TYPE))


def _features(x: Column, dictionary: str) -> dict[str, Column]:
    value, near = x["value"], x["near"]
    size = F.greatest(F.length(value), F.lit(1))
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    return {
        "length": size,
        "changes": share(r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "letters": share("[a-z]"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.least(size, F.lit(36)),
        "words": (size - F.length(F.regexp_replace(value, dictionary, ""))) / size,
        "path": share("[/._]"),
        "quoted": near.rlike("[\"'`]$").cast("int"),
        "assigned": near.rlike("[=:][ \"'`]*$").cast("int"),
        "secret_name": near.rlike(SECRET_NAMES).cast("int"),
        "public_name": near.rlike(PUBLIC_NAMES).cast("int"),
        "code": value.rlike(r"^[$%{\[(*]|[\w\]]\(").cast("int"),
        "login": near.rlike(r"://[^\s/@]*:$").cast("int"),
    }


def learn_dictionary(documents: DataFrame, text_column: str = "text", size: int = COMMON_WORDS) -> str:
    """A pattern of the ``size`` most frequent words of 4 to 12 letters a-z, and of ``WORD_PARTS``."""
    words = documents.select(F.explode(F.split(F.col(text_column), "[^a-z]+")).alias("word")).where(F.length("word").between(4, 12))
    top = [r.word for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect()]
    # Words are tried longest first, and only those with the right first letter.
    letters = [f"{a}(?:{'|'.join(sorted((w[1:] for w in top if w[0] == a), key=lambda w: (-len(w), w)))})" for a in sorted({w[0] for w in top})]
    return WORD_PARTS.replace("(?i)(", "(?i)(" + "".join(f"{x}|" for x in letters))


def made_up_lines(documents: DataFrame, text_column: str = "text", places: int = PLACES) -> DataFrame:
    """Lines with a made-up value each: ``(kind, label, line, value)``, label 1 for secrets.

    Every line begins with words of a document. Values are put together from hashes and from words of the document,
    so none is a credential of anything. Up to ``places`` documents take part, the same ones whatever their order.
    """
    text = F.substring(text_column, 1, 400)
    own = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w.rlike("^[a-z]{4,9}$"))
    chosen = (
        documents.where(F.col(text_column).isNotNull()).select(F.xxhash64(text_column).alias("seed"), F.concat(own, F.array(*map(F.lit, SPARE_WORDS))).alias("words"))
        .orderBy("seed").limit(places)
    )
    lines = F.transform(F.array(F.struct("seed", "words")), _made_up)[0]
    return chosen.select(F.explode(lines).alias("x")).select("x.*")


def _made_up(place: Column) -> Column:
    """A line of each kind for a ``place`` with a ``seed`` and ``words``."""
    pick = lambda i, options: F.element_at(options, (F.pmod(F.xxhash64(place["seed"], F.lit(i)), F.size(options)) + 1).cast("int"))
    one_of = lambda i, *options: pick(i, F.array(*map(F.lit, options)))
    word = lambda i: pick(i, place["words"])
    number = lambda i, below: F.pmod(F.xxhash64(place["seed"], F.lit(i)), F.lit(below)).cast("string")
    hexes = lambda i, size: F.substring(F.sha2(F.concat_ws(" ", place["seed"], F.lit(i)), 256), 1, size)
    mixed = lambda i, size: F.substring(F.translate(F.base64(F.unhex(F.sha2(F.concat_ws(" ", place["seed"], F.lit(i)), 256))), "+/=", "x7"), 1, size)
    name = lambda i: one_of(i, "password", "DB_PASSWORD", "passwd", "pwd", "api_key", "apiKey", "secret", "client_secret", "access_token", "token", "auth_token")
    assign = lambda i: F.concat(name(i), one_of(i + 1, "=", ": ", " = ", '="', ': "', "='", '":"'))
    public = lambda i: F.concat(one_of(i, "commit", "sha256", "md5", "etag", "checksum", "build", "revision"), one_of(i + 1, " ", ": ", "=", '="', '":"'))
    login = F.concat(one_of(50, "postgres", "mysql", "amqp", "https", "mongodb+srv", "redis"), F.lit("://"), word(51), F.lit(":"))
    password = F.concat(word(52), number(53, 1000), word(54))
    marked = F.concat(F.initcap(word(55)), one_of(56, "!", "$", "&", "-", "#", "%"), number(57, 100), mixed(58, 3))
    phrase = F.concat(word(59), word(60), word(61), word(62))
    access_key = F.concat(F.lit("AKIA"), F.upper(mixed(63, 16)))
    nothing = F.lit("")
    kinds = {  # kind: label, what stands before the value, value, what follows
        "hex key": (1, assign(1), hexes(3, 32), nothing), "long hex key": (1, assign(4), hexes(6, 64), nothing),
        "mixed key": (1, assign(7), mixed(9, 24), nothing), "long mixed key": (1, assign(10), mixed(12, 40), nothing),
        "bearer": (1, F.lit("Authorization: Bearer "), mixed(13, 36), nothing), "short value": (1, assign(14), mixed(16, 8), nothing),
        "password": (1, assign(17), password, nothing), "marked password": (1, assign(20), marked, nothing), "passphrase": (1, assign(22), phrase, nothing),
        "login": (1, login, password, F.lit("@db.host/main")), "mixed login": (1, login, mixed(24, 12), F.lit("@10.0.0.5:99")),
        "cloud access key": (1, nothing, access_key, nothing), "named access key": (1, F.lit("aws_access_key_id = "), access_key, nothing),
        "hosting token": (1, nothing, F.concat(F.lit("ghp_"), mixed(25, 36)), nothing),
        "public hash": (0, public(26), hexes(28, 40), nothing), "short public hash": (0, public(29), hexes(31, 24), nothing), "bare hash": (0, nothing, hexes(32, 40), nothing),
        "uuid": (0, one_of(33, "id ", "uuid=", ""), F.concat_ws("-", hexes(34, 8), hexes(35, 4), hexes(36, 4), hexes(37, 12)), nothing),
        "path": (0, nothing, F.concat(F.lit("/usr/"), word(38), F.lit("/"), word(39), number(40, 100), F.lit("/"), word(41), F.lit(".txt")), nothing),
        "file name": (0, nothing, F.concat(word(42), F.lit("_2019-"), number(43, 10**6), F.lit("_"), word(44), F.lit(".jpg")), nothing),
        "product code": (0, nothing, F.concat(F.upper(word(45)), F.upper(word(46)), F.lit("-2021"), number(47, 10**6)), nothing),
        "product name": (0, nothing, F.concat_ws("-", F.upper(word(76)), F.concat(F.upper(F.substring(word(77), 1, 2)), number(78, 10000)), F.upper(word(79)), number(80, 10)), nothing),
        "number": (0, one_of(48, "number ", "id: ", "tel. "), F.concat(F.lit("4"), F.lpad(number(49, 10**15), 15, "7")), nothing),
        "description": (0, F.concat(name(64), F.lit(": ")), one_of(65, "required", "optional", "string", "null", "None", "true", "hidden", "must"), nothing),
        "described by a word": (0, F.concat(name(66), F.lit(": ")), word(67), nothing),
        "variable": (0, assign(68), F.concat(F.lit("${"), F.upper(word(70)), F.lit("_KEY}")), nothing),
        "call": (0, F.concat(name(71), F.lit(" = ")), F.concat(one_of(81, "get_", "get", "read", "os.load"), one_of(82, "Key", "Token", "_secret", "env"), F.lit("("), word(73)), F.lit(")")),
    }
    return F.array(*(
        F.struct(F.lit(kind).alias("kind"), F.lit(float(label)).alias("label"), F.concat(word(74), F.lit(" "), word(75), F.lit(" "), before, value, after).alias("line"), value.alias("value"))
        for kind, (label, before, value, after) in kinds.items()
    ))


def made_up_findings(lines: DataFrame, dictionary: str = WORD_PARTS) -> DataFrame:
    """``(features..., label)`` of the values of ``made_up_lines``."""
    found = lines.select("label", F.col("value").alias("made_up"), F.explode(findings(F.col("line"), dictionary)).alias("x"))
    return found.where("x.value = made_up").select(*(f"x.{name}" for name in FEATURES), "label")


def learn(documents: DataFrame, text_column: str = "text") -> tuple[RandomForestClassificationModel | float, str]:
    """The forest and the dictionary for ``secrets``, learnt from ``documents``."""
    dictionary = learn_dictionary(documents, text_column)
    clear = label_findings(documents, text_column, dictionary=dictionary).select(*FEATURES, "label")
    return train_forest(clear.union(made_up_findings(made_up_lines(documents, text_column), dictionary))), dictionary


def label_findings(documents: DataFrame, text_column: str = "text", rows: int = SAMPLE_FINDINGS, dictionary: str = WORD_PARTS) -> DataFrame:
    """A starting set of labelled findings ``(features..., label)`` from clear cases of ``documents``.

    A varied value assigned to a secret name is a secret (1). Values of digits and
    marks alone, values made of word parts, plain words, variables and calls, and
    values with public names are not (0), unless a secret name has a long one. Findings between these are left for the forest to judge. Reviewed
    findings of the same columns can take the place of this set. Each label has up
    to half of ``rows``, so that secrets are learnt however rare they are.
    """
    found = documents.select(F.explode(findings(F.col(text_column), dictionary)).alias("x")).select("x.*")
    varied = (F.col("distinct") > 0.3) & (F.col("digits") > 0.05) & (F.col("words") < 0.3) & (F.col("code") == 0)
    harmless = (F.col("capitals") + F.col("letters") == 0) | (F.col("words") > 0.5) | (F.col("code") == 1) | ((F.col("public_name") == 1) & (F.col("secret_name") == 0))
    doubtful = (F.col("login") == 1) | ((F.col("secret_name") == 1) & (F.col("code") == 0) & (F.col("length") >= 12))
    label = F.when((F.col("secret_name") == 1) & (F.col("assigned") == 1) & varied, 1.0).when(~doubtful & (harmless | (F.col("letters") + F.col("capitals") == 1)), 0.0)
    place = F.pmod(F.xxhash64("value", *FEATURES), F.lit(HASH_RANGE)).alias("place")
    folder = job_dir(documents.sparkSession, "secret_labels")
    found.withColumn("label", label).where("label is not null").select(*FEATURES, "label", place).distinct().write.parquet(f"{folder}/labelled")
    labelled = documents.sparkSession.read.parquet(f"{folder}/labelled")
    counts = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    # Hashes are spread evenly, so a slice of their range holds enough rows, and only that slice is sorted.
    drawn = [
        labelled.where((F.col("label") == value) & (F.col("place") < HASH_RANGE * (rows + 100) // max(counts.get(value, 0), 1))).orderBy("place", *FEATURES).limit(rows // 2)
        for value in (0.0, 1.0)
    ]
    return drawn[0].union(drawn[1]).drop("place")


def train_forest(labelled: DataFrame, trees: int = 15, depth: int = 5) -> RandomForestClassificationModel | float:
    """A forest fitted to ``labelled(features..., label)``; the constant answer if it holds one label or none."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(labelled).select("features", "label").persist()
    try:
        low, high = rows.agg(F.min("label"), F.max("label")).first()
        if low is None or low == high:
            return float(low or 0)
        return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11, featureSubsetStrategy="onethird").fit(rows)
    finally:
        rows.unpersist()


def forest_expression(model: RandomForestClassificationModel | float, finding: Column) -> Column:
    """The forest's probability that a finding is a secret, as nested conditions on its features."""
    if isinstance(model, float):
        return F.lit(model)

    def walk(node) -> Column:
        if node.subtreeDepth() == 0:
            counts = list(node.impurityStats().stats())
            return F.lit(counts[1] / max(sum(counts), 1e-9))
        split = node.split()
        return F.when(finding[FEATURES[split.featureIndex()]] <= split.threshold(), walk(node.leftChild())).otherwise(walk(node.rightChild()))

    total = F.lit(0.0)
    for tree in model.trees:
        total = total + walk(tree._call_java("rootNode"))
    return total / len(model.trees)


def secrets(documents: DataFrame, model: RandomForestClassificationModel | float, text_column: str = "text", threshold: float = 0.5, dictionary: str = WORD_PARTS) -> DataFrame:
    """Add ``secrets``, an array of ``(value, near, score)`` of the findings that the forest confirms.

    Null, empty and harmless texts get an empty array. Whole texts are searched.
    """
    scored = F.transform(findings(F.col(text_column), dictionary), lambda x: F.struct(x["value"].alias("value"), x["near"].alias("near"), forest_expression(model, x).alias("score")))
    return documents.withColumn("secrets", F.filter(scored, lambda x: x["score"] >= threshold))


def redact(documents: DataFrame, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace the values listed in ``secrets`` by ``mask`` in the text and drop the list.

    A value is masked wherever it stands by itself, not inside a longer word or number.
    """
    longest_first = F.array_sort(F.array_distinct("secrets.value"), lambda a, b: F.length(b) - F.length(a))
    quoted = F.transform(longest_first, lambda v: F.concat(F.lit(r"\Q"), F.replace(v, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    pattern = F.concat(F.lit("(?<![A-Za-z0-9])(?:"), F.array_join(quoted, "|"), F.lit(")(?![A-Za-z0-9])"))
    clean = F.regexp_replace(F.col(text_column), pattern, F.lit(mask.replace("\\", r"\\").replace("$", r"\$")))
    return documents.withColumn(text_column, F.when(F.size("secrets") > 0, clean).otherwise(F.col(text_column))).drop("secrets")
