"""Personal data in text: strict patterns, and a boosted-tree verdict on everything that looks similar.

E-mail and IP addresses, card numbers and phone numbers that pass their format's own test are
always reported.  Besides, two generous generators propose every stretch that might be a
contact address or a number of a person.  Boosted trees, trained on the proposals that the
strict tests settle either way and on labelled examples, judge the rest by form and
surroundings.  A proposal is reported if its probability reaches its kind's threshold, which is
calibrated on the verdicts of trees that have not seen the judged proposals.
Numbers side by side look like one, so neighbouring groups of its digits are judged too, and the
most probable ones that do not overlap are reported.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Possessive quantifiers and look-behinds keep matching linear in the text, however long a run is;
# the matches are those of the plain patterns.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

NUMBER_LIKE = r"[0-9](?:[\x20().:/-]{0,2}+[0-9]){6,}+"
ADDRESS_LIKE = r"(?<![^\x20\n\t<>(),;])[^\x20\n\t<>(),;@]++(?:@|\x20?[(\[]at[)\]]\x20?)[^\x20\n\t<>(),;@]++"
CARD_FORM = r"^(?:[0-9]{12,19}|[0-9]{4}(?:[\x20-][0-9]{4}){2,3}(?:[\x20-][0-9]{1,3})?|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{4,5})$"
# The second half of an address names a host.
DOMAIN = r"(?:@|[(\[]at[)\]]\x20?)[^@]*[\p{L}0-9]\.\p{L}{2,}[.!?]?$"
DATE_OR_TIME = r"[0-9]:[0-9]|(?<![0-9])[12][0-9]{3}[-/][01]?[0-9][-/][0-3]?[0-9](?![0-9])|(?:[0-9]+\.){3}"
SHORTEST, LONGEST = 7, 19
SURROUNDINGS = 24
# Parts of the settled proposals that are kept out of training in turn.
FOLDS = 3
FORMS_PER_PARTITION = 100_000
FEATURES = ["digits", "letters", "length", "separators", "groups", "first_group", "dots", "has_at", "plus_before",
            "named_before", "money_before", "word_after", "valid_card", "domain", "glued"]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid_card(text: Column) -> Column:
    digits = _digits(text)
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


# Kind: its pattern, a cheap test that a text may hold one, and the test of a match.
BASE = {
    "email": (EMAIL, lambda text: F.contains(text, F.lit("@")), lambda m: F.lit(True)),
    "ip": (IP, lambda text: text.rlike(r"[0-9]\.[0-9]"), lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
    "card": (CARD, lambda text: text.rlike("[0-9]"), _valid_card),
    "phone": (PHONE, lambda text: text.rlike(r"\+[0-9]"), lambda m: F.length(_digits(m)).between(9, 15)),
}


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Array of (kind, start, end, value) of every match, counted in characters.

    What lies between the matches gives their places.
    """
    start = F.lit(0).cast("long")
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,value:string>>")
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def add(state: Column, pair: Column) -> Column:
        begins = state["at"] + F.length(pair["gap"])
        ends = begins + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), begins.cast("long").alias("start"), ends.cast("long").alias("end"), pair["value"].alias("value"))
        return F.struct(ends.cast("long").alias("at"), F.array_append(state["found"], span).alias("found"))

    found = F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()),
                        F.struct(start.alias("at"), none.alias("found")), add, lambda state: state["found"])
    return F.coalesce(found, none)


def propose(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` without `text`, with the valid `base` spans and the `proposed` ones with their surroundings."""
    content = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,value:string>>")

    def valid(kind: str) -> Column:
        pattern, may_hold, test = BASE[kind]
        return F.when(may_hold(content), F.filter(_matches(content, pattern, kind), lambda s: test(s["value"]))).otherwise(none)

    near = [
        F.when(content.rlike("[0-9]"), _matches(content, NUMBER_LIKE, "number")).otherwise(none),
        F.when(content.rlike(r"@|[(\[]at[)\]]"), _matches(content, ADDRESS_LIKE, "address")).otherwise(none),
    ]
    proposed = F.transform(F.concat(*near), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        F.substring(content, F.greatest(s["start"] - SURROUNDINGS + 1, F.lit(1)).cast("int"),
                    F.least(s["start"], F.lit(SURROUNDINGS)).cast("int")).alias("before"),
        F.substring(content, (s["end"] + 1).cast("int"), F.lit(SURROUNDINGS)).alias("after")))
    return docs.select(*[c for c in docs.columns if c != text], F.concat(*map(valid, BASE)).alias("base"), proposed.alias("proposed"))


def parts(proposals: DataFrame) -> DataFrame:
    """Neighbouring digit groups of each proposed number, as overlapping proposals outside the base spans.

    A part ends at a space, or at a slash if it holds neither; only a card number may end elsewhere.
    """
    value, start, end = F.col("p.value"), F.col("part.start").cast("int"), F.col("part.end").cast("int")
    runs = proposals.where((F.col("p.kind") == "number") & value.rlike("[0-9][^0-9]+[0-9]")).select(
        "_row", "run", "base", "p", _matches(value, "[0-9]++", "number").alias("groups"))
    # Every group has a digit, so no part has more groups than digits.
    reach = F.transform("groups", lambda first, i: F.transform(F.slice("groups", i + 1, F.lit(LONGEST)), lambda last: F.struct(
        first["start"].alias("start"), last["end"].alias("end"))))
    rows = runs.select("_row", "run", "base", "p", F.explode(F.flatten(reach)).alias("part"))
    rows = rows.where(end - start < F.length(value)).select("_row", "run", "base", F.struct(
        F.col("p.kind").alias("kind"), (F.col("p.start") + start).alias("start"), (F.col("p.start") + end).alias("end"),
        F.substring(value, start + 1, end - start).alias("value"),
        F.right(F.concat("p.before", F.substring(value, F.greatest(start - SURROUNDINGS, F.lit(0)) + 1, F.least(start, F.lit(SURROUNDINGS)))),
                F.lit(SURROUNDINGS)).alias("before"),
        F.left(F.concat(F.substring(value, end + 1, F.lit(SURROUNDINGS)), "p.after"), F.lit(SURROUNDINGS)).alias("after")).alias("p"))
    before, after = F.col("p.before"), F.col("p.after")
    torn = before.rlike(r"[0-9][().:-]+$") | after.rlike(r"^[().:-]+[0-9]") | (
        (before.rlike("[0-9]/$") | after.rlike("^/[0-9]")) & value.rlike(r"[\x20/]"))
    free = ~F.exists("base", lambda b: (b["start"] < F.col("p.end")) & (b["end"] > F.col("p.start")))
    return rows.where(F.length(_digits(value)).between(SHORTEST, LONGEST) & free & ~value.rlike(DATE_OR_TIME) & (
        ~torn | (value.rlike(CARD_FORM) & _valid_card(value))))


def best_apart(judged: DataFrame) -> DataFrame:
    """_row and `added`: of the overlapping proposals of one run those that fit side by side: valid cards first, then the most probable, then the longest."""
    card = F.col("p.value").rlike(CARD_FORM) & _valid_card(F.col("p.value"))
    ranked = F.array_sort(F.collect_list(F.struct((~card).alias("other"),
        (-F.col("chance")).alias("chance"), (F.col("p.start") - F.col("p.end")).alias("length"), "p.kind", "p.start", "p.end")))
    runs = judged.groupBy("_row", "p.kind", "run").agg(ranked.alias("ranked"))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")

    def take(taken: Column, span: Column) -> Column:
        overlaps = F.exists(taken, lambda t: (t["start"] < span["end"]) & (t["end"] > span["start"]))
        return F.when(overlaps, taken).otherwise(F.array_append(taken, F.struct(
            span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"))))

    # At most the proposals of one text come together.
    return runs.select("_row", F.aggregate("ranked", none, take).alias("chosen")).groupBy("_row").agg(
        F.flatten(F.collect_list("chosen")).alias("added"))


def with_features(rows: DataFrame) -> DataFrame:
    """Form and surroundings of each proposal, and `known`: 1 or 0 where a strict test settles it, else null."""
    value, before = F.col("p.value"), F.lower(F.col("p.before"))
    digits = F.length(_digits(value))
    made = {
        "digits": digits, "letters": F.length(F.regexp_replace(value, r"[^\p{L}]", "")), "length": F.length(value),
        "separators": F.length(value) - F.length(F.regexp_replace(value, r"[\x20().:/-]", "")),
        "groups": F.size(F.split(value, "[^0-9]+")), "first_group": F.length(F.regexp_extract(value, "^[0-9]*", 0)),
        "dots": F.length(value) - F.length(F.replace(value, F.lit("."), F.lit(""))), "has_at": F.contains(value, F.lit("@")),
        "plus_before": before.rlike(r"\+$"), "named_before": before.rlike("phone|mobile|tel|fax|call|card|mail|contact|ssn|account"),
        "money_before": before.rlike(r"[$€£#]\s*$|order|item|page|isbn|year|invoice|total"), "word_after": F.col("p.after").rlike(r"^\p{L}"),
        "valid_card": _valid_card(value), "domain": value.rlike(DOMAIN),
        # Digits next to a letter are part of a longer word, such as a hexadecimal string.
        "glued": F.col("p.before").rlike(r"[\p{L}_]$") | F.col("p.after").rlike(r"^[\p{L}_]"),
    }
    overlaps = F.exists("base", lambda b: (b["start"] < F.col("p.end")) & (b["end"] > F.col("p.start")))
    refuted = (F.col("p.kind") == "number") & (made["glued"] |
        (digits.between(13, 19) & ~(value.rlike(CARD_FORM) & _valid_card(value))) | value.rlike(r"^[0-9]+(?:\.[0-9]+){3}$") | value.rlike("^[12][0-9]{3}[-/][01]?[0-9][-/][0-3]?[0-9]"))
    known = F.when(overlaps, 1.0).when(refuted, 0.0)
    return rows.withColumns({name: column.cast("double") for name, column in made.items()} | {"known": known})


def examples(spark: SparkSession, count: int = 2400) -> DataFrame:
    """Features of labelled proposals in made-up sentences, the same in every run."""
    rows = spark.range(0, count, 1, 1).withColumn("number", F.format_string("4%014d", F.pmod(F.xxhash64("id"), F.lit(10**14))))
    ends = F.array(*[F.lit(str(i)) for i in range(10)])
    right = F.filter(ends, lambda end: F.call_function("luhn_check", F.concat("number", end)))[0]
    wrong = F.filter(ends, lambda end: ~F.call_function("luhn_check", F.concat("number", end)))[0]
    phone = F.regexp_replace("number", "^.{5}(.{3})(.{3})(.{4})$", "+1 $1 $2-$3")
    short = F.regexp_replace(F.substring("number", 6, 7), "^(.{3})", F.when(F.col("id") % 5 < 2, "$1 ").otherwise("$1"))
    name = F.concat(F.lit("user"), F.substring("number", 9, 4))
    sentences = [
        (1, "please call ", phone, " today"), (1, "my card ", F.concat("number", right), " is new"), (1, "seen ", phone, " there"),
        (1, "write to ", F.concat(name, F.lit("@example.org")), " soon"), (1, "write to ", F.concat(name, F.lit(" (at) example.org")), " soon"),
        (1, "my phone is ", short, " at home"), (1, "mobile ", short, ""),
        (0, "order ", F.concat("number", wrong), " shipped"), (0, "number ", F.concat("number", wrong), " shipped"),
        (0, "order ", short, " shipped"), (0, "it took ", short, " steps"), (0, "see page ", short, " of it"),
        (0, "the mark ", F.concat(name, F.lit("@override")), " is set"), (0, "", F.concat(name, F.lit(" (at) home")), " again"),
    ]
    texts = F.array(*[F.struct(F.lit(float(label)).alias("label"), F.concat(F.lit(before), value, F.lit(after)).alias("text"))
                      for label, before, value, after in sentences])
    made = rows.select(F.get(texts, (F.col("id") % len(sentences)).cast("int")).alias("made")).select("made.*")
    return with_features(propose(made).select("label", "base", F.explode("proposed").alias("p"))).withColumn("known", F.col("label"))


def settled_forms(proposals: DataFrame) -> DataFrame:
    """Every settled proposal and the `examples`: one row for those of the same form, with their number as `weight`.

    Equal proposals are in the same `fold`.
    """
    columns = ["p.kind", "p.value", "p.before", "known", *FEATURES]
    settled = proposals.where(F.col("known").isNotNull()).select(*columns).union(examples(proposals.sparkSession).select(*columns))
    fold = F.pmod(F.xxhash64("value", "before"), F.lit(FOLDS)).alias("fold")
    forms = settled.groupBy("kind", "known", fold, *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(forms).select("kind", "known", "fold", "weight", "features")


def fit(proposals: DataFrame, precision: float = 0.95) -> tuple[GBTClassificationModel, dict[str, float]]:
    """Boosted trees and, for each kind, the lowest probability at which `precision` of the settled proposals are personal data.

    Trained on all settled proposals and `examples`.  All of them calibrate the thresholds too, each
    fold judged by trees that were trained on the others.  A kind for which no threshold is good
    enough has none.
    """
    forms = settled_forms(proposals).checkpoint()
    count = forms.count()
    # Training takes hundreds of short steps, which many small partitions would slow down.
    forms = forms.coalesce(1 + count // FORMS_PER_PARTITION)
    # With fewer bins Spark would look for their borders in some of the forms only.
    bins = max(32, math.isqrt(count) + 1)
    trees = GBTClassifier(labelCol="known", weightCol="weight", maxIter=10, maxDepth=4, maxBins=bins, seed=7)
    folds = [trees.fit(forms.where(F.col("fold") != fold)).transform(forms.where(F.col("fold") == fold)) for fold in range(FOLDS)]
    steps = reduce(DataFrame.union, folds).groupBy("kind", F.floor(vector_to_array("probability")[1] * 20).alias("step")).agg(
        F.sum(F.col("known") * F.col("weight")).alias("right"), F.sum("weight").alias("all")).orderBy("kind", F.desc("step")).collect()
    thresholds, sums = {}, {}
    for row in steps:
        right, all_ = sums.get(row.kind, (0, 0))
        sums[row.kind] = right, all_ = right + row.right, all_ + row["all"]
        if right >= precision * all_:
            thresholds[row.kind] = max(row.step / 20, 0.5)
    return trees.fit(forms), thresholds


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` without `text`, with `base` (email, ip, card, phone) and `added` (number, address) spans.

    Base spans always stay; proposals that overlap one add nothing.  A null text has no spans.
    """
    # Rows are found again by their tag, so the proposals must not be computed anew in other partitions.
    kept = propose(docs, text).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    runs = kept.select("_row", "base", F.explode("proposed").alias("p")).select("_row", F.col("p.start").alias("run"), "base", "p")
    proposals = with_features(runs)
    model, thresholds = fit(proposals)
    needed = F.coalesce(*[F.when(F.col("p.kind") == kind, least) for kind, least in thresholds.items()], F.lit(2.0))
    open_ones = proposals.union(with_features(parts(runs))).where(F.col("known").isNull())
    judged = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(open_ones))
    added = best_apart(judged.withColumn("chance", vector_to_array("probability")[1]).where(F.col("chance") >= needed))
    return kept.drop("proposed").join(added, "_row", "left").drop("_row").withColumn(
        "added", F.coalesce(F.col("added"), F.array()).cast("array<struct<kind:string,start:bigint,end:bigint>>"))
