"""Personal data in whole texts, found and redacted with Spark's own functions only.

Rules find e-mail addresses, IP addresses, card numbers and phone numbers. Beside them, wide
generators propose everything that looks like a number or address of a person, overlaps included; a
gradient-boosted tree model scores each proposal from its format and the words before it, and those above
a calibrated threshold are added. The model is trained on what the rules accept and reject, and on what
they accept rewritten to forms that they miss, such as "(at)" for "@". The trees are turned into one
expression, so that finding and redacting is a projection without a shuffle.

Null texts count as empty. Rows may repeat, other columns are kept or ignored, and an empty table gives
an empty result. Without proposals of both outcomes there is nothing to learn, and the rules stand alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.session import materialize

#: Possessive repeats and look-behinds only spare Java's matcher retries that cannot succeed.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Numbers of seven digits or more in any grouping, and addresses written with "@" or "(at)".
PROPOSALS = {
    "number": r"[0-9](?<![0-9][0-9])(?:[ ().-]{0,2}+[0-9]){6,}+",
    "address": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++(?:@| ?[(\[]at[)\]] ?)[A-Za-z0-9.-]++",
}
#: Strings of which every match holds one; texts without them are not searched.
MARKS = {"email": ["@"], "phone": ["+"], "address": ["@", "(at", "[at"]}
#: Four numbers of at most 255, with any leading zeros.
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
CONTEXT_CHARS = 30
#: Spans are collected in blocks of so many, and texts are cut at places within pages of so many characters.
BLOCK, PAGE = 128, 2048
CUES = {
    "cue_phone": r"(?i)phone|tel|call|mobile|fax",
    "cue_card": r"(?i)card|visa|credit|account|iban",
    "cue_mail": r"(?i)mail|contact|write to|@",
}
#: An "@" or what is written for it.
AT = r"(?:@| ?[(\[]at[)\]] ?)"
#: Documents that the trees are fitted on, at most about so many, drawn evenly from all.
TRAINING_DOCS = 20_000
PRECISION = 0.95


def _found(text: Column, kind: str, pattern: str) -> Column:
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    marks = [text.contains(m) for m in MARKS.get(kind, [])]
    return F.when(reduce(Column.__or__, marks), found).otherwise(F.array().cast("array<string>")) if marks else found


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    backwards = F.reverse(number)

    def add(total: Column, i: Column) -> Column:
        x = F.substr(backwards, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, 2 * x - F.when(x > 4, 9).otherwise(0)).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def _rule(kind: str) -> Callable[[Column], Column]:
    """Whether a match of the kind's pattern counts."""

    def valid(span: Column) -> Column:
        found = span["value"]
        if kind == "ip":
            return found.rlike(IP_PARTS)
        if kind == "card":
            return F.length(digits(found)).between(13, 19) & passes_luhn(digits(found))
        if kind == "phone":
            return F.length(digits(found)).between(9, 15)
        return F.lit(True)

    return valid


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used, also within functions of array items."""
    return F.transform(F.array(value), use)[0]


def _running(items: Column, state: Column, out_type: str, step: Callable[[Column, Column], Column]) -> Column:
    """One output per item: ``step`` takes the state and an item and returns both as ``state`` and ``out``. Outputs are
    collected in blocks, as an array that grows by one is copied every time."""
    none, no_blocks = (F.expr(f"cast(array() as {t})") for t in (f"array<{out_type}>", f"array<array<{out_type}>>"))

    def add(done: Column, item: Column) -> Column:
        return _bound(step(done["state"], item), lambda s: F.struct(
            s["state"].alias("state"), F.concat(done["outs"], F.array(s["out"])).alias("outs")))

    def scanned(items: Column) -> Column:
        def block(done: Column, start: Column) -> Column:
            inner = F.aggregate(F.slice(items, start, BLOCK), F.struct(done["state"].alias("state"), none.alias("outs")), add)
            return _bound(inner, lambda b: F.struct(
                b["state"].alias("state"), F.concat(done["outs"], F.array(b["outs"])).alias("outs")))

        starts = F.sequence(F.lit(1), F.size(items), F.lit(BLOCK))
        return F.flatten(F.aggregate(starts, F.struct(state.alias("state"), no_blocks.alias("outs")), block)["outs"])

    return F.when(F.size(items) > 0, _bound(items, scanned)).otherwise(none)


def _located(text: Column, pattern: str, found: Column) -> Column:
    """The matches ``found`` of ``pattern`` with their places (in code points) and the text before them."""

    def add(at: Column, item: Column) -> Column:
        start = at + F.length(item["gap"])
        stop = start + F.length(item["value"])
        return F.struct(stop.alias("state"), F.struct(
            start.alias("start"), stop.alias("stop"), item["value"].alias("value"),
            F.right(item["gap"], F.lit(CONTEXT_CHARS)).alias("before")).alias("out"))

    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    items = F.when(F.size(found) > 0, F.arrays_zip(gaps.alias("gap"), found.alias("value"))).otherwise(F.expr(
        "cast(array() as array<struct<gap: string, value: string>>)"))
    return _running(items, F.lit(0), "struct<start: int, stop: int, value: string, before: string>", add)


def _features(span: Column) -> dict[str, Column]:
    """What the trees see of a proposal."""
    value = span["value"]
    number = digits(value)
    long_enough = F.length(number).between(13, 19)
    return {
        "length": F.length(value),
        "digits": F.length(number),
        "separators": F.length(F.regexp_replace(value, "[^ ().-]", "")),
        "dots": F.length(F.regexp_replace(value, "[^.]", "")),
        "at": value.rlike(AT),
        "dot_after_at": value.rlike(AT + "[A-Za-z0-9-]+[.][A-Za-z0-9-]"),
        "plus": value.startswith("+"),
        "luhn": F.when(long_enough, passes_luhn(number)).otherwise(False),
    } | {name: span["before"].rlike(cue) for name, cue in CUES.items()}


def _feature_names() -> list[str]:
    return list(_features(F.struct(F.lit("").alias("value"), F.lit("").alias("before"))))


@dataclass
class ProposalModel:
    """Boosted trees as nested (feature, threshold, left, right) or leaf values, with their weights, and
    the least score at which a proposal counts."""

    trees: list
    weights: list[float]
    threshold: float

    def score(self, features: Column) -> Column:
        names = _feature_names()

        def value(node: tuple | float) -> Column:
            if not isinstance(node, tuple):
                return F.lit(float(node))
            feature, threshold, left, right = node
            return F.when(features[names[feature]] <= threshold, value(left)).otherwise(value(right))

        return sum((value(t) * w for t, w in zip(self.trees, self.weights, strict=True)), F.lit(0.0))


def _spans(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``pii_<kind>`` (what the rules accept) and ``pii_proposed`` (all proposals, with
    their features, whether a rule accepted an overlapping span, and whether only their form may have
    kept the rules from that)."""
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumns({f"found_{k}": _found(whole, k, p) for k, p in (PATTERNS | PROPOSALS).items()})
    ruled = found.withColumns({
        f"pii_{k}": F.filter(_located(whole, p, F.col(f"found_{k}")), _rule(k))
        for k, p in PATTERNS.items()})
    accepted = F.concat(*(F.col(f"pii_{k}") for k in PATTERNS))

    def described(span: Column) -> Column:
        return F.struct(span["start"].alias("start"), span["stop"].alias("stop"),
                        _described(span).alias("features"), span["known"].alias("known"),
                        (~span["known"] & _unsure(span)).alias("unsure"))

    proposed = F.concat(*(_located(whole, p, F.col(f"found_{k}")) for k, p in PROPOSALS.items()))
    return ruled.withColumn("pii_proposed", F.transform(_compared(proposed, accepted), described)).drop(
        *(f"found_{k}" for k in PATTERNS | PROPOSALS))


def _compared(proposed: Column, accepted: Column) -> Column:
    """``proposed`` by start, with whether each is ``known``: overlaps a span in ``accepted``. In the order of their starts,
    that is one that begins before it and reaches into it, or the next one."""
    mark = "struct<start: int, side: int, stop: int, value: string, before: string, known: boolean>"

    def marked(side: int) -> Callable[[Column], Column]:
        return lambda s: F.struct(s["start"].alias("start"), F.lit(side).alias("side"), s["stop"].alias("stop"),
                                  s["value"].alias("value"), s["before"].alias("before"), F.lit(False).alias("known"))

    def passed(other: Callable[[Column], Column], overlaps: Callable[[Column, Column], Column],
               further: Callable[..., Column]) -> Callable[[Column, Column], Column]:
        return lambda edge, s: F.struct(
            F.when(s["side"] == 0, further(edge, other(s))).otherwise(edge).alias("state"),
            F.struct(*(s[c].alias(c) for c in ("start", "side", "stop", "value", "before")),
                     (s["known"] | overlaps(edge, s)).alias("known")).alias("out"))

    both = F.array_sort(F.concat(F.transform(accepted, marked(0)), F.transform(proposed, marked(1))))
    forwards = _running(both, F.lit(0), mark, passed(lambda s: s["stop"], lambda edge, s: edge > s["start"], F.greatest))
    backwards = _running(F.reverse(forwards), F.lit(2**31 - 1), mark, passed(
        lambda s: s["start"], lambda edge, s: edge < s["stop"], F.least))
    return F.when(F.size(proposed) > 0, F.filter(F.reverse(backwards), lambda s: s["side"] == 1)).otherwise(
        F.expr(f"cast(array() as array<{mark}>)"))


def _described(span: Column) -> Column:
    return F.struct(*(value.cast("double").alias(name) for name, value in _features(span).items()))


def _unsure(span: Column) -> Column:
    """Whether a proposal that no rule accepts would pass with "@" for "(at)", or is a number without "+"
    of a phone number's length after a word that announces one."""
    value = span["value"]
    phone = F.length(digits(value)).between(9, 15) & span["before"].rlike(CUES["cue_phone"])
    return F.when(value.rlike(AT), value.rlike(AT + "[A-Za-z0-9-]+[.][A-Za-z0-9-]")).otherwise(phone)


def _rewritten() -> Column:
    """Accepted phone numbers and addresses in forms that the rules miss, and addresses in such a form
    without the dot that the rules ask for, which stay rejected; the words before them are the real ones."""

    def form(old: str, new: str, right: bool) -> Callable[[Column], Column]:
        def changed(span: Column) -> Column:
            value = F.regexp_replace(span["value"], old, new)
            features = _described(F.struct(value.alias("value"), span["before"].alias("before")))
            return F.struct(features.alias("features"), F.lit(right).alias("known"))

        return changed

    def forms(kind: str, right: bool, *changes: tuple[str, str]) -> list[Column]:
        return [F.transform(f"pii_{kind}", form(old, new, right)) for old, new in changes]

    return F.concat(
        *forms("phone", True, (r"^\+", ""), (r"^\+[0-9]{1,3}[ ().-]+(?=(?:[^0-9]*[0-9]){7})", "")),
        *forms("email", True, ("@", "(at)"), ("@", " (at) "), ("@", " [at] ")),
        *forms("email", False, ("@([^.]*).*", "(at)$1"), ("@([^.]*).*", " (at) $1"), ("@([^.]*).*", " [at] $1")))


def learn_proposals(docs: DataFrame, text: str = "text") -> ProposalModel | None:
    """Fit trees on the proposals of about ``TRAINING_DOCS`` documents, at most half of all, and calibrate
    the threshold on those of all others: at every score from there up, ``PRECISION`` of the proposals are
    right. Which documents are fitted on depends on their texts alone. Accepted spans in rewritten forms
    count as proposals; those whose form alone may have kept the rules from accepting them are left out.
    None if the proposals there are all of one kind."""
    share = min(0.5, TRAINING_DOCS / max(docs.count(), 1))
    fits = F.pmod(F.xxhash64(text), F.lit(1 << 20)) < int(share * (1 << 20))
    judged = F.transform(F.filter("pii_proposed", lambda p: ~p["unsure"]), lambda p: F.struct(
        p["features"].alias("features"), p["known"].alias("known")))
    examples = _spans(docs.select(text), text).select(
        fits.alias("fits"), F.explode(F.concat(judged, _rewritten())).alias("p"))
    rows = materialize(
        examples.select("p.features.*", F.col("p.known").cast("double").alias("label"), "fits")
        .groupBy(*_feature_names(), "label", "fits")
        .agg(F.count(F.lit(1)).cast("double").alias("n")), "pii-proposals")
    if rows.where("fits").agg(F.countDistinct("label")).first()[0] < 2:
        return None
    names = _feature_names()
    fitted = GBTClassifier(maxIter=6, maxDepth=3, stepSize=0.3, seed=7, cacheNodeIds=False, weightCol="n").fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(rows.where("fits")))
    trees = [_tree(t._java_obj.rootNode()) for t in fitted.trees]
    model = ProposalModel(trees, list(fitted.treeWeights), float("inf"))
    score = F.round(model.score(F.struct(*names)), 2)
    held = rows.where("not fits").groupBy(score.alias("score")).agg(
        F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n"))
    for row in held.orderBy(F.desc("score")).collect():
        if row["right"] < PRECISION * row["n"]:
            break
        model.threshold = row["score"]
    return model


def _tree(node) -> tuple | float:
    if not node.subtreeDepth():
        return node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), _tree(node.leftChild()), _tree(node.rightChild())


def find_pii(docs: DataFrame, model: ProposalModel | None = None, text: str = "text") -> DataFrame:
    """``docs`` with a column ``pii``: spans of ``kind``, ``start`` and ``stop`` (code points, end
    exclusive), by kind in the order of ``PATTERNS``, then by start; spans that only the model selects
    come last, as kind ``other``."""
    found = _spans(docs, text)

    def of(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))

    spans = [of(k, F.col(f"pii_{k}")) for k in PATTERNS]
    if model:
        spans.append(of("other", F.filter(
            "pii_proposed", lambda s: ~s["known"] & (F.round(model.score(s["features"]), 2) >= model.threshold))))
    return found.withColumn("pii", F.concat(*spans)).drop(*(f"pii_{k}" for k in [*PATTERNS, "proposed"]))


def redact(docs: DataFrame, model: ProposalModel | None = None, text: str = "text") -> DataFrame:
    """``docs`` with every span of ``find_pii`` replaced by its kind in brackets; of overlapping spans the
    first is named and all are removed. Null texts stay null."""
    # Under names that no input column has.
    names = [f"column_{i}" for i in range(len(docs.columns))]
    own = names[docs.columns.index(text)]
    found = find_pii(docs.toDF(*names), model, own)
    whole = F.col(own)

    def cut(pages: Column) -> Callable[[Column, Column], Column]:
        def kept_and_mark(at: Column, span: Column) -> Column:
            # Only the pages with the part are searched, as finding a place takes time in proportion to it.
            first, last = F.floor(at / PAGE).cast("int"), F.floor(span["start"] / PAGE).cast("int")
            near = F.array_join(F.slice(pages, first + 1, F.greatest(last - first + 1, F.lit(0))), "")
            kept = F.substr(near, at - first * PAGE + 1, F.greatest(span["start"] - at, F.lit(0)))
            mark = F.when(span["start"] < at, "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
            return F.struct(F.greatest(span["stop"], at).alias("state"), F.concat(kept, mark).alias("out"))

        return kept_and_mark

    def clean(spans: Column) -> Column:
        pages = F.regexp_extract_all(whole, F.lit("(?s).{1,%d}" % PAGE), F.lit(0))
        by_start = F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
        last = F.array_max(F.transform(spans, lambda s: s["stop"]))
        parts = _bound(pages, lambda p: F.array_join(_running(by_start, F.lit(0), "string", cut(p)), ""))
        return F.when(F.size(spans) > 0, F.concat(parts, F.substr(whole, last + 1, F.length(whole)))).otherwise(whole)

    return found.withColumn(own, _bound(F.col("pii"), clean)).drop("pii").toDF(*docs.columns)
