"""Detection and redaction of personal data, in Spark expressions alone.

Four strict formats (e-mail, IP and card numbers, phone numbers) are always
reported. On top of them, a loose generator proposes every token that holds
digits or an @ sign, and boosted trees judge it by its format and the words
before it. They learn from tokens that the strict checks accept, or that are
assigned to a name such as "password", and their threshold is calibrated on
proposals that they have not seen. The fitted trees are applied as a SQL
expression, so a document is scanned, judged and redacted in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from helioframe.llm.tables import read_table
from helioframe.session import materialize

PRECISION = 0.9
KINDS = ("email", "ip", "card", "phone", "other")
_LOCAL = "[A-Za-z0-9._%+-]"
#: Possessive forms of the formats: they match the same text, in linear time.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=(?:[0-9][\x20-]?){11}[0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_TOKEN = "[A-Za-z0-9@._%+/=-]"
_PROPOSAL = rf"(?<!{_TOKEN})(?=[A-Za-z._%+/=-]*+[0-9@]){_TOKEN}{{6,}}+"
_ASSIGNED = r"(?i)(?:token|key|secret|passw(?:or)?d|pwd|auth)\w*\s*[=:]\s*[\x22']?$"
_CONTEXT = 24
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_FEATURES = ("size", "digits", "letters", "capitals", "signs", "at", "dots", "named")


def _once(value: Column, use) -> Column:
    """Evaluates ``value`` once for an expression that refers to it several times."""
    return F.transform(F.array(value), use)[0]


def _none() -> Column:
    return F.array().cast("array<struct<start:int,end:int,match:string>>")


def _matches(value: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap: structs of start, end (exclusive, in code points) and match."""
    def place(found: Column) -> Column:
        gaps = F.transform(F.split(value, pattern, -1), F.length)

        def add(done: Column, pair: Column) -> Column:
            start = done["at"] + pair["gap"]
            end = start + F.length(pair["match"])
            one = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(one)).alias("spans"))
        pairs = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
        begin = F.struct(F.lit(0).alias("at"), _none().alias("spans"))
        return F.when(F.size(found) == 0, _none()).otherwise(F.aggregate(pairs, begin, add, lambda done: done["spans"]))
    return _once(F.regexp_extract_all(value, F.lit(pattern), F.lit(0)), place)


def _accepted(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {"email": F.lit(True), "ip": match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
            "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
            "phone": F.length(digits).between(9, 15)}[kind]


def strict_spans(value: Column) -> Column:
    """Sorted structs (start, rank of the kind in KINDS, end) of the strict formats."""
    marks = {"email": "@", "ip": ".", "card": "", "phone": "+"}

    def spans(rank: int, kind: str) -> Column:
        found = F.when(F.contains(value, F.lit(marks[kind])), _matches(value, PATTERNS[kind])).otherwise(_none())
        found = F.filter(found, lambda m: _accepted(kind, m["match"]))
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end")))
    return F.array_sort(F.concat(*(spans(rank, kind) for rank, kind in enumerate(PATTERNS))))


def _proposals(value: Column) -> Column:
    def describe(m: Column) -> Column:
        def without(pattern: str) -> Column:
            return F.length(m["match"]) - F.length(F.regexp_replace(m["match"], pattern, ""))
        begin = F.greatest(m["start"] - _CONTEXT, F.lit(0))
        before = F.substring(value, begin + 1, m["start"] - begin)
        parts = {"size": F.length(m["match"]), "digits": without("[0-9]"), "letters": without("[a-z]"), "capitals": without("[A-Z]"),
                 "signs": without("[^A-Za-z0-9]"), "at": without("@"), "dots": without("[.]"), "named": before.rlike(r"(?i)[a-z]{3,}\W{0,4}$").cast("int")}
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), before.rlike(_ASSIGNED).alias("assigned"),
                        *(part.cast("double").alias(name) for name, part in parts.items()))
    return F.transform(_matches(value, _PROPOSAL), describe)


@dataclass
class PersonalDataModel:
    """Boosted trees as nested (feature, threshold, left, right) or leaf values, with their weights."""

    trees: list
    weights: list[float]
    threshold: float

    def probability(self, proposal: Column) -> Column:
        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(proposal[_FEATURES[feature]] <= threshold, value(left)).otherwise(value(right))
        margin = sum((value(tree) * weight for tree, weight in zip(self.trees, self.weights)), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))


def _nodes(node):
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _nodes(node.leftChild()), _nodes(node.rightChild())


def train_personal_data(spark: SparkSession, docs: DataFrame) -> PersonalDataModel | None:
    """Fits the trees to the proposals of all documents; those that look the same are one row with their number as weight.

    The threshold is the lowest at which PRECISION of the proposals above it are
    right, judged on a third of the texts, which the trees have not seen. Returns None if
    the others do not hold both kinds of proposals.
    """
    texts = docs.select("text").filter(F.col("text").rlike("[0-9@]"))
    rows = texts.select((F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("unseen"), strict_spans(F.col("text")).alias("strict"),
                        F.explode(_proposals(F.col("text"))).alias("p"))
    known = F.exists("strict", lambda s: (s["start"] < F.col("p.end")) & (s["end"] > F.col("p.start")))
    rows = rows.select("unseen", (known | F.col("p.assigned")).cast("double").alias("label"), *(f"p.{f}" for f in _FEATURES))
    rows = rows.groupBy(*rows.columns).agg(F.count("*").cast("double").alias("weight"))
    rows = materialize(spark, VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(rows)
                       .select("unseen", "label", "weight", "features"), "proposals")
    seen = rows.filter("not unseen")
    if seen.select("label").distinct().count() < 2:
        return None
    fitted = GBTClassifier(maxIter=10, maxDepth=3, seed=7, weightCol="weight").fit(seen)
    levels = (fitted.transform(rows.filter("unseen")).groupBy(F.floor(vector_to_array("probability")[1] * 50).alias("level"))
              .agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all")).orderBy(F.desc("level")).collect())
    threshold, right, total = 1.0, 0.0, 0
    for row in levels:
        right, total = right + row["right"], total + row["all"]
        if right >= PRECISION * total:
            threshold = row["level"] / 50
    trees = [_nodes(tree._call_java("rootNode")) for tree in fitted.trees]
    return PersonalDataModel(trees, [float(w) for w in fitted.treeWeights], max(threshold, 0.5))


def find_personal_data(docs: DataFrame, model: PersonalDataModel | None) -> DataFrame:
    """Adds ``strict_found`` and ``found`` to every row: sorted structs (start, rank of kind, end).

    ``found`` also holds the proposals that the model selects and that touch no
    strict span. Null and empty texts have none.
    """
    value = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    docs = docs.withColumn("strict_found", F.when(value.rlike("[0-9@]"), strict_spans(value)).otherwise(none))
    if model is None:
        return docs.withColumn("found", F.col("strict_found"))

    def selected(p: Column) -> Column:
        touches = F.exists("strict_found", lambda s: (s["start"] < p["end"]) & (s["end"] > p["start"]))
        return ~touches & (model.probability(p) >= model.threshold)
    more = F.transform(F.filter(_proposals(value), selected), lambda p: F.struct(
        p["start"].alias("start"), F.lit(len(KINDS) - 1).alias("rank"), p["end"].alias("end")))
    return docs.withColumn("found", F.when(value.rlike("[0-9@]"), F.array_sort(F.concat("strict_found", more))).otherwise(none))


def redacted(value: Column, found: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of spans that overlap, the first names all."""
    def add(done: Column, span: Column) -> Column:
        end = F.greatest(done["at"], span["end"])
        kind = F.concat(F.lit("["), F.upper(F.element_at(F.array(*map(F.lit, KINDS)), span["rank"] + 1)), F.lit("]"))
        new = F.concat(done["text"], F.substring(value, done["at"] + 1, span["start"] - done["at"]), kind)
        return F.struct(end.alias("at"), F.when(span["start"] >= done["at"], new).otherwise(done["text"]).alias("text"))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    whole = F.aggregate(found, begin, add, lambda done: F.concat(done["text"], F.substring(value, done["at"] + 1, F.length(value))))
    return F.when(F.size(found) == 0, value).otherwise(whole)


def as_text(found: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts of the strict formats, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_personal_data(spark, docs))

    def count(rank: int) -> Column:
        return F.size(F.filter("strict_found", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{KINDS[rank]}")
    return found.select("doc_id", *map(count, range(len(PATTERNS))), F.sha2(as_text(F.col("strict_found")), 256).alias("base_sha256"),
                        as_text(F.col("found")).alias("spans"))
