"""Personal data in texts, found with DataFrame functions alone.

Fixed rules find e-mail and IP addresses, payment cards and international
phone numbers. Beyond these, wide patterns propose further spans (phone
numbers in national forms, keys and passwords) on which three labelers vote:
the shape of the value, a gazetteer of telling words before it, and the
punctuation around it. Expectation-maximisation over the counts of the vote
patterns estimates how reliable each labeler is without any labelled text, and
a logistic classifier trained on its verdicts decides about each span.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from math import exp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.tables import row_without

KINDS = ("email", "ip", "card", "phone", "secret")
_MAIL = r"[A-Za-z0-9._%+-]"
#: Possessive loops and the look-behinds leave the matches as they are; they
#: keep the time linear on long runs of letters or digits.
RULES = {
    "email": rf"(?:(?<!{_MAIL})|\G){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PASSWORD = r"(?:password|passwd|passphrase|pwd|passwort|kennwort|contraseña|mot\x20de\x20passe)"
#: National phone numbers: three, three and four digits; nine digits from 6 on
#: (Spain); nine to twelve digits from 0 on (France, Germany).
_PHONES = (
    r"\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z-])",
    r"[6-9][0-9](?:[\x20.-]?[0-9]){7}+(?![\x20.-]?[0-9]|[A-Za-z-])",
    r"\(?0[1-9](?:\)?[\x20./-]{0,3}[0-9]){7,10}+(?![0-9A-Za-z-]|:[0-9])",
)
PROPOSALS = {
    "phone": rf"(?<![0-9A-Za-z+.-])(?:{'|'.join(_PHONES)})",
    # Long keys of letters and digits anywhere; after a word for passwords, also
    # short values with a digit or sign in them, and whatever stands in quotes.
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9]*+[A-Za-z_/+-])[A-Za-z0-9_/+-]{16,}+(?!@|\.[A-Za-z0-9])"
    rf"|(?<=[\x20:=\"'])(?<=(?i:{_PASSWORD})[\"']?\x20?(?:[:=]|is|ist|est|es|lautet)\x20?[\"']?)"
    r"(?:(?<=[\"'])[^\s\"']{4,64}+(?=[\"'])|(?=[A-Za-z]*+[0-9#$%&*@^+=_~!])[^\s\"'<>]{3,63}[^\s\"'<>.,;:?)])",
}
SHAPES = {
    "phone": r"^(\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}([.-])[0-9]{3}\2[0-9]{4}"
    r"|[6-9][0-9]{2} [0-9]{3} [0-9]{3}|[6-9][0-9]{2}( [0-9]{2}){3}|9[0-9] [0-9]{3} [0-9]{2} [0-9]{2}"
    r"|0[1-9]([ .-]?)[0-9]{2}(\4[0-9]{2}){3}|(\(0[1-9][0-9]{1,3}\) ?|0[1-9][0-9]{1,3}( / |[ /-]))[0-9]{2,8}( ?[0-9]{2,4}){0,3})$",
    "secret": r"^([A-Z]{4}[0-9A-Z]{16}|[0-9a-f]{16,}|[a-z]{2,4}_[A-Za-z0-9]{20,}|(?=.*[0-9])(?=.*[A-Za-z]).{6,15})$",
}
#: Words that announce a value of the kind, or starts of issued keys.
GAZETTEER = {
    "phone": r"(?i)\b(tel|phone|telephone|telefon|téléphone|teléfono|call|fax|mobile|cell|whatsapp)\b",
    "secret": r"(?i)(password|passwd|passphrase|pwd|passwort|kennwort|contraseña|mot de passe|secret|token|api.?key|access.?key|private.?key)|(AKIA|ASIA|ghp_|sk_|xox)[0-9A-Za-z_]*$",
}
CONTEXT = {"phone": r"[:(]\s*$", "secret": r"[=:]\s*[\"']?$"}
BEFORE = 24
LABELERS = ("shape", "gazetteer", "context")


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap, as structs ``start``, ``end`` (in
    code points) and ``value``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    empty = F.lit(None).cast("array<struct<start:int,end:int,value:string>>")

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("gap"), found.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.coalesce(empty, F.array().cast("array<struct<start:int,end:int,value:string>>")).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, add, lambda done: done["spans"])).otherwise(start["spans"])


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def value(digit: Column, place: Column) -> Column:
        n = digit.cast("int") * (1 + place % 2)
        return n - F.when(n > 9, 9).otherwise(0)

    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda total, x: total + x)
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _span(kind: str, span: Column) -> Column:
    return F.struct(span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), span["end"].alias("end"), F.lit(kind).alias("kind"))


def fixed_spans(text: Column) -> Column:
    """Spans of the fixed rules in order of start, then kind."""

    def of(kind: str) -> Column:
        valid = F.filter(matches(text, RULES[kind]), lambda s: _valid(kind, s["value"]))
        return F.transform(valid, lambda s: _span(kind, s))

    return F.array_sort(F.concat(*map(of, RULES)))


def proposed_spans(text: Column, fixed: Column) -> Column:
    """Further spans with the votes on them; those that touch a fixed one are out."""

    def voted(kind: str, span: Column) -> Column:
        start = F.greatest(span["start"] - BEFORE, F.lit(0))
        before = F.substring(text, start + 1, span["start"] - start)
        votes = (span["value"].rlike(SHAPES[kind]), F.concat(before, F.substring(span["value"], 1, 8)).rlike(GAZETTEER[kind]), before.rlike(CONTEXT[kind]))
        return F.struct(_span(kind, span).alias("span"), *(vote.alias(name) for name, vote in zip(LABELERS, votes)))

    def of(kind: str) -> Column:
        return F.transform(matches(text, PROPOSALS[kind]), lambda s: voted(kind, s))

    found = F.concat(*map(of, PROPOSALS))
    return F.filter(found, lambda p: ~F.exists(fixed, lambda f: (f["start"] < p["span"]["end"]) & (p["span"]["start"] < f["end"])))


@dataclass
class SpanClassifier:
    """Logistic weights per kind: one for each labeler, then the offset."""

    weights: dict[str, tuple[float, ...]]

    def accepts(self, proposal: Column) -> Column:
        """Whether a voted span is personal data; kinds never seen are not."""
        verdict = F.lit(False)
        for kind, (*weights, offset) in self.weights.items():
            total = sum((proposal[name].cast("double") * weight for name, weight in zip(LABELERS, weights)), F.lit(offset))
            verdict = F.when(proposal["span"]["kind"] == kind, total > 0).otherwise(verdict)
        return verdict


def reliabilities(counts: dict[tuple[bool, ...], int], passes: int = 100) -> tuple[float, list[tuple[float, float]]]:
    """Share of true spans, and how often each labeler votes for true and for
    false ones, by expectation-maximisation over counts of vote patterns."""
    share, rates = 0.5, [(0.8, 0.2)] * len(LABELERS)
    for _ in range(passes):
        sums = [[1.0, 1.0] for _ in LABELERS]  # votes for true and false spans, with a weak prior
        true, false = 2.0, 2.0
        for votes, n in counts.items():
            chance = posterior(votes, share, rates)
            true, false = true + n * chance, false + n * (1 - chance)
            for k, vote in enumerate(votes):
                sums[k][0] += n * chance * vote
                sums[k][1] += n * (1 - chance) * vote
        share, rates = true / (true + false), [(a / true, b / false) for a, b in sums]
    return share, rates


def posterior(votes: tuple[bool, ...], share: float, rates: list[tuple[float, float]]) -> float:
    """Chance that a span with these votes is true."""
    yes, no = share, 1 - share
    for vote, (for_true, for_false) in zip(votes, rates):
        yes, no = yes * (for_true if vote else 1 - for_true), no * (for_false if vote else 1 - for_false)
    return yes / (yes + no)


def train(docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Train on the votes of all proposed spans of ``docs``. Only the count of
    each vote pattern (8 for each kind) reaches the driver."""
    text = F.col(text_col)
    counted = (
        docs.select(F.explode(proposed_spans(text, F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>"))).alias("p"))
        .groupBy(F.col("p.span.kind").alias("kind"), *(F.col(f"p.{name}") for name in LABELERS))
        .count()
        .collect()
    )
    weights = {}
    for kind in sorted({row["kind"] for row in counted}):
        counts = {tuple(row[name] for name in LABELERS): row["count"] for row in counted if row["kind"] == kind}
        share, rates = reliabilities(counts)
        learned = [0.0] * (len(LABELERS) + 1)
        goals = [(votes, counts.get(votes, 0) + 1, posterior(votes, share, rates)) for votes in product((False, True), repeat=len(LABELERS))]
        total = sum(n for _, n, _ in goals)
        for _ in range(2000):  # gradient steps on the expected labels
            slope = [0.0] * len(learned)
            for votes, n, goal in goals:
                inputs = (*votes, True)
                error = goal - 1 / (1 + exp(-sum(w * x for w, x in zip(learned, inputs))))
                slope = [s + n / total * error * x for s, x in zip(slope, inputs)]
            learned = [w + s for w, s in zip(learned, slope)]
        weights[kind] = tuple(learned)
    return SpanClassifier(weights)


def personal_spans(docs: DataFrame, model: SpanClassifier, text_col: str = "text") -> DataFrame:
    """``docs`` with ``fixed`` (spans of the rules) and ``spans`` (those and the
    classifier's), arrays of ``start``, ``rank``, ``end``, ``kind`` in order.
    Null and empty texts have none. Other columns stay as they are; those named
    like a result are replaced."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.struct(*docs.columns).alias("row"), text.alias("text")).withColumn("fixed", fixed_spans(F.col("text")))
    more = F.transform(F.filter(proposed_spans(F.col("text"), F.col("fixed")), model.accepts), lambda p: p["span"])
    return found.withColumn("spans", F.array_sort(F.concat("fixed", more))).select(*row_without(docs, ["fixed", "spans"]), "fixed", "spans")


def redacted_documents(docs: DataFrame, model: SpanClassifier, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data of their texts replaced by its kind; all
    other columns stay as they are."""
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    found = personal_spans(packed, model).withColumn("clean", redacted(F.col("text"), F.col("spans")))
    return found.select(*(F.col("clean").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets. Where
    spans overlap, the first one names the place and all are covered."""

    def cover(so_far: Column, span: Column) -> Column:
        free = span["start"] >= so_far["at"]
        gap = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        piece = F.when(free, F.concat(gap, F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), F.concat(so_far["parts"], F.array(piece)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    done = F.aggregate(spans, start, cover, lambda x: F.concat(F.array_join(x["parts"], ""), F.substring(text, x["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
