"""Personal data in texts: format rules plus boosted trees over wider candidates.

Strict rules find e-mail addresses, IP addresses, payment cards and phone
numbers.  High-recall generators propose further, overlapping spans: anything
around an at sign, long runs of digits, four joined numbers.  Gradient-boosted
trees score each candidate by its format and by the characters and words around
it.  They learn from invented values set into passages of the texts: personal
data in spellings that the strict rules do not know, and numbers that only look
alike, such as dates, versions and amounts.  For each kind, a threshold
calibrated on held-out passages keeps false alarms rare; candidates above it are
added, and the rules' own spans always stay.  IP addresses have no such other
spellings, so for them the rules decide alone.

The trees are applied as a column expression, so finding and redacting take one
pass over the texts.  Null texts count as empty and have no spans; repeated rows
are read one by one; very long texts are read whole; an empty table gives an
empty result, and without texts to learn from only the rules apply.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm import spans as S
from procurelake.llm.tables import fold, read_documents, written

KINDS = ("email", "ip", "card", "phone")

# A match of the first two begins where its run of characters begins, or where
# the match before it ended; this keeps long runs cheap.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Each with a sign that every match contains.
DIGIT = "[0-9]"
GENERATORS = (
    (r"(?<![^\s<>\"',;()])[^\s@<>\"',;()]++@[^\s@<>\"',;()]*[\p{L}0-9]", "@"),
    (r"(?<![0-9])\+?\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+", DIGIT),
    (r"(?<![0-9])[0-9]{1,3}(?:[.,:\x20-][0-9]{1,3}){3}(?![0-9])", DIGIT),
)
# Words that often introduce each kind of data.
CUES = (r"(?i)mail", r"(?i)\bip\b|host|server|addr", r"(?i)card|visa|credit|cart|tarjeta|karte", r"(?i)\b(?:tel|phone|call|mobile|fax|fono)\w*\W*$")
CONTEXT = 16  # characters before a candidate

# Invented values to learn from; each # is a random digit.
PERSONAL = (
    "(###) ###-####", "(###) ### ####", "(###)###-####", "###-###-####", "###.###.####", "### ### ####", "1-###-###-####", "1 (###) ###-####",
    "1.###.###.####", "1 ### ### ####", "0## ########", "00## ### #######", "0###/#######", "0## / ### ## ##", "0# ## ## ## ##", "0#.##.##.##.##", "+##/###/#######",
    "Tel. ##########", "phone: ##########", "josé.#@post.example", "rené@firma-##.example", "info@müller.example", "a.b##@söhne.example.org",
    "mü@web.example", "a@é#.example", "info@öl.test", "zoé##@mail.test")
LOOK_ALIKE = (
    "20##-0#-1#", "20##-1#-2# 1#:##", "19##-0#-0# 0#:##:##", "1#.0#.20##", "0#/2#/19##", "0#.0#.20## - 1#.1#.20##", "20##/1#/0#-20##/1#/2#",
    "20##0#1#", "20##0#1#1#####", "20##-20##", "1#.##.#.#######", "v#.##.####.#####", "#.#.#######", "#.########", "-##.#### ##.####",
    "# ### ###,##", "#,###,###.##", "##.###.###,##", "#.###.###.###", "### ### ###", "###,###,###,###", "1#:##:##:###", "978-#-##-######-#",
    "20##-######-##", "DE## #### #### #### #### ##", "order ##########", "no. #########", "########-####-####", "f#b########c#e", "a###########d", "c#f#######fc#a", "e#######b#f",
    "fc########", "#######d#e", "b##########a", "d#######", "##-#######", "###/####/##",
    "##% ## ### ###", "lib-#@latest", "##@#,##", "deploy@host-##", "HEAD@{##}")
# The same for card numbers; each # is the next digit of one with a right or a wrong check digit.
CARDS = ("####.####.####.####", "####/####/####/####", "####  ####  ####  ####", "####- ####- ####- ####")

TRAINING_TEXTS = 40_000  # about as many texts at most, chosen evenly by a hash of the key
EXAMPLES = 60_000        # at least as many invented values in them
TREES, DEPTH, STEP = 10, 5, 0.5
PRECISION, LEAST_ACCEPTED = 0.995, 20  # that held-out candidates above a threshold must reach
NEVER = 2.0


def rule_spans(text: Column) -> Column:
    """Spans that the strict rules find."""
    ip = F.filter(S.found(text, IP, DIGIT), lambda m: m["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))

    def digits(m: Column) -> Column:
        return F.regexp_replace(m["value"], "[^0-9]", "")

    card = F.filter(S.found(text, CARD, DIGIT), lambda m: F.length(digits(m)).between(14, 19) & F.call_function("luhn_check", digits(m)))
    phone = F.filter(S.found(text, PHONE, DIGIT), lambda m: F.length(digits(m)).between(10, 15))
    return S.ordered(F.concat(S.spans(S.found(text, EMAIL, "@"), "email"), S.spans(ip, "ip"), S.spans(card, "card"),
                              S.spans(phone, "phone")), KINDS)


def candidates(text: Column) -> Column:
    """Structs (kind, start, stop, features) of all proposed spans."""

    def described(m: Column) -> Column:
        value = m["value"]
        before = F.substring(text, F.greatest(m["start"] - CONTEXT, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT)))
        after = F.substring(text, m["stop"] + 1, F.lit(2))
        digits, groups = F.regexp_replace(value, "[^0-9]", ""), F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))
        n_digits = F.length(digits)
        kind = F.when(value.contains("@"), "email").when(value.rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"), "ip").when(
            n_digits >= 14, "card").otherwise("phone")
        features = F.array(*(f.cast("double") for f in (
            value.contains("@"), n_digits, F.length(value), F.length(F.regexp_replace(value, r"[^.]", "")),
            F.length(F.regexp_replace(value, r"[^\x20()/-]", "")), value.startswith("+"), value.contains("("),
            before.rlike(r"[\p{L}0-9_]$"), before.rlike(r"[=:#/\"'.-]$"), after.rlike(r"^[\p{L}0-9_]"),
            after.rlike(r"^[.,:%][0-9]"), n_digits.between(14, 19) & F.call_function("luhn_check", digits), F.size(groups),
            F.coalesce(F.length(F.get(groups, F.lit(0))), F.lit(0)), F.coalesce(F.length(F.get(groups, F.size(groups) - 1)), F.lit(0)),
            value.rlike(r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"), value.rlike(r"@.+\.\p{L}{2,}"),
            *(before.rlike(cue) for cue in CUES))))
        return F.struct(kind.alias("kind"), m["start"].alias("start"), m["stop"].alias("stop"), features.alias("features"))

    empty = F.array().cast("array<struct<kind:string,start:int,stop:int,features:array<double>>>")
    return F.array_distinct(F.concat(*(
        F.coalesce(F.transform(S.found(text, g, sign), described), empty) for g, sign in GENERATORS)))


def overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["stop"]) & (b["start"] < a["stop"])


@dataclass
class SpanModel:
    """Boosted trees as nested (feature, threshold, left, right) tuples, with a
    weight each, and the score from which each kind is accepted."""

    trees: list[tuple[float, object]] = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, candidate: Column) -> Column:
        def value(node: object) -> Column:
            if not isinstance(node, tuple):
                return F.lit(node)
            feature, limit, low, high = node
            return F.when(candidate["features"][feature] <= limit, value(low)).otherwise(value(high))

        margin = sum((F.lit(weight) * value(tree) for weight, tree in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    def added_spans(self, proposed: Column, certain: Column) -> Column:
        """Accepted candidates apart from the certain spans."""
        accepted = {k: t for k, t in self.thresholds.items() if t < NEVER}
        if not accepted:
            return F.array().cast(S.NO_SPANS)
        chosen = F.filter(proposed, lambda c: (self.score(c) >= _limit(c["kind"], accepted)) & ~F.exists(
            certain, lambda s: overlaps(c, s)))
        return F.transform(chosen, lambda c: F.struct(c["kind"], c["start"], c["stop"])).cast(S.NO_SPANS)


def _limit(kind: Column, thresholds: dict[str, float]) -> Column:
    out = F.lit(NEVER)
    for name, value in thresholds.items():
        out = F.when(kind == name, value).otherwise(out)
    return out


def read_tree(lines: list[str]) -> object:
    """One tree from its printed form: "If (feature 3 <= 0.5)", the branch, the
    matching "Else", the other branch; or "Predict: 0.1"."""
    line = lines.pop(0)
    if line.startswith("Predict:"):
        return float(line.split()[1])
    feature, limit = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
    low = read_tree(lines)
    lines.pop(0)
    return int(feature), float(limit), low, read_tree(lines)


def filled(form: str, digits: Column) -> Column:
    """``form`` with its # signs replaced by ``digits`` in turn."""
    parts, at = [], 1
    for piece in re.findall(r"#+|[^#]+", form):
        parts.append(F.substring(digits, at, len(piece)) if piece[0] == "#" else F.lit(piece))
        at += len(piece) * (piece[0] == "#")
    return F.concat(*parts)


def examples(passages: DataFrame) -> DataFrame:
    """Candidates around one invented value in each ``passage``, with a label: 1
    for personal data, 0 for what looks alike.  ``seed`` chooses the value."""

    def draw(name: str, n: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(name), F.col("seed")), F.lit(n)).cast("int")

    digits = F.concat(*(F.lpad(draw(f"digits {i}", 10**9).cast("string"), 9, "0") for i in range(2)))
    rows = passages.withColumn("digits", digits).withColumn("stem", F.concat(F.lit("4"), F.substring("digits", 1, 14)))
    right = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat("stem", d.cast("string"))))[0]
    wrong = (right + 1 + draw("wrong", 9)) % 10

    def one_of(forms: tuple[str, ...], source: Column) -> Column:
        return F.get(F.array(*(filled(f, source) for f in forms)), draw("form", len(forms)))

    # Of five values two are numbers of cards, one right and one wrong.
    value = F.when(draw("sort", 5) == 0, one_of(CARDS, F.concat("stem", right.cast("string")))).when(
        draw("sort", 5) == 1, one_of((*CARDS, "#" * 16), F.concat("stem", wrong.cast("string")))).when(
        draw("sort", 5) == 2, one_of(PERSONAL, F.col("digits"))).otherwise(one_of(LOOK_ALIKE, F.col("digits")))
    rows = rows.withColumn("passage", F.regexp_replace("passage", "[0-9@]", ""))  # no values but the invented one
    before = F.regexp_extract("passage", r"(?s)^.*\s", 0)
    mark = F.get(F.array(*(F.lit(m) for m in (" ", ", ", ". ", "\n"))), draw("mark", 4))
    rows = rows.select("held_out", draw("sort", 5).isin(0, 2).cast("double").alias("label"), F.length(before).alias("start"),
                       value.alias("value"), before.alias("before"), F.concat(mark, F.substring("passage", F.length(before) + 1, F.lit(CONTEXT))).alias("after"))
    place = F.struct("start", (F.col("start") + F.length("value")).alias("stop"))
    near = F.filter(candidates(F.concat("before", "value", "after")), lambda c: overlaps(c, place))
    # A candidate that ends inside the value would leave a part of it in the text.
    return rows.select("held_out", "label", place.alias("place"), F.explode(near).alias("c")).select(
        "held_out", F.when(F.col("c.stop") >= F.col("place.stop"), F.col("label")).otherwise(0.0).alias("label"), "c")


def train(docs: DataFrame, key: str = "doc_id", text: str = "text") -> SpanModel:
    """Fit the trees and calibrate the thresholds on passages from an even share of the texts."""
    n = max(docs.count(), 1)
    draw = F.pmod(F.xxhash64(F.lit("personal data"), F.col(key)), F.lit(1_000_000)) / 1_000_000
    copies = -(-EXAMPLES // min(n, TRAINING_TEXTS))
    sampled = docs.where((draw < TRAINING_TEXTS / n) & (F.length(text) > 0)).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy"))
    seed = F.xxhash64("key", F.substring("text", 1, 100), "copy")
    passages = sampled.select(
        seed.alias("seed"), (fold("key", 5) == 0).alias("held_out"),
        F.substring(F.col("text"), F.pmod(seed, F.length("text")).cast("int") + 1, F.lit(3 * CONTEXT)).alias("passage"))
    rows = written(examples(passages).select(
        "held_out", "label", "c.kind", *(F.col("c.features")[i].alias(f"f{i}") for i in range(17 + len(CUES)))), "span-candidates")
    rows = VectorAssembler(inputCols=[c for c in rows.columns if re.fullmatch(r"f\d+", c)], outputCol="features").transform(rows)
    seen = rows.where(~F.col("held_out"))
    if seen.select("label").distinct().count() < 2:
        return SpanModel()
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=STEP, seed=7).fit(seen)

    model_trees = [(w, read_tree([x.strip() for x in t.toDebugString.splitlines()[1:] if x.strip()]))
                   for w, t in zip(model.treeWeights, model.trees)]
    scored = model.transform(rows.where("held_out")).select(
        "kind", F.floor(vector_to_array("probability")[1] * 100).alias("bin"), "label")
    bins = scored.groupBy("kind", "bin").agg(F.sum("label").alias("right"), F.count("*").alias("n")).collect()  # 101 a kind at most
    thresholds = {}
    for kind in KINDS:
        right = total = 0
        for row in sorted((r for r in bins if r.kind == kind), key=lambda r: -r.bin):
            right, total = right + row.right, total + row.n
            # Below one half a candidate is likelier a false alarm.
            if row.bin >= 50 and total >= LEAST_ACCEPTED and right >= PRECISION * total:
                thresholds[kind] = row.bin / 100
    return SpanModel(model_trees, thresholds)


def with_personal_data(docs: DataFrame, model: SpanModel, text: str = "text", column: str = "personal_data") -> DataFrame:
    """``docs`` with a column of all spans found in the whole text, and one
    (``<column>_by_rule``) of those that the strict rules find."""
    content, by_rule = F.coalesce(F.col(text), F.lit("")), f"{column}_by_rule"
    certain = docs.withColumn(by_rule, rule_spans(content))
    if not model.thresholds:
        return certain.withColumn(column, F.col(by_rule))
    return certain.withColumn(column, S.ordered(
        F.concat(by_rule, model.added_spans(candidates(content), F.col(by_rule))), KINDS))


def redacted(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping
    spans the first names the place."""
    def step(state: Column, s: Column) -> Column:
        begins = s["start"] >= state["at"]
        piece = F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["at"], s["stop"]).alias("at"),
                        F.when(begins, F.concat(state["out"], piece)).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(found) > 0, F.aggregate(found, start, step, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))).otherwise(text)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the strict
    rules find, and all spans."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    found, certain = with_personal_data(docs, train(docs)), F.col("personal_data_by_rule")
    return found.select(
        "doc_id", *(S.count_of(certain, k).alias(f"n_{k}") for k in KINDS),
        F.sha2(S.written_out(certain), 256).alias("base_sha256"), S.written_out(F.col("personal_data")).alias("spans"))
