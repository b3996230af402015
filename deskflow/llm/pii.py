"""Personal data and secrets in texts.

Strict forms (e-mail and IP addresses, payment cards, international phone
numbers) are found by pattern and checked by their own rules.  Beside them,
loose generators propose further spans, overlapping ones too.  Those that
follow a secret's name or bear an issuer's mark are private; gradient boosted
trees judge the others by their format and surroundings.  The trees learn
from the proposals whose nature is certain (a valid strict form, a named
password) without seeing what made them certain, and so also catch unnamed
ones that look alike.  Finding, judging and redacting are column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive repeats change no match here and keep long runs cheap.
LOCAL = r"A-Za-z0-9._%+-"
STRICT = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without the sign holds no match.
NEEDED = {"email": "@", "phone": "+"}
# The end of an assignment to a secret's name, and the value after it.
ASSIGNED = (r"(?i:passwd|password|passphrase|passcode|pwd|token|secret|credentials?|(?<![a-z])(?:pass|auth)|(?:api|access|private|secret|signing)[_\x20-]?key)"
            r"[\"'`]?[\x20\t]{0,2}[=:]{1,2}>?[\x20\t]{0,2}")
VALUE = (rf"(?<=[=:]>?[\x20\t]{{0,2}}[\"'`]?)(?:(?<={ASSIGNED}\")[^\"\r\n]++(?=\")|(?<={ASSIGNED}')[^'\r\n]++(?=')|(?<={ASSIGNED}`)[^`\r\n]++(?=`)"
         rf"|(?<={ASSIGNED}[\"'`]?)[^\s\"'`=:>](?:\S*[^\s\"'`,;.)\]}}>])?)")
PROPOSED = {
    "secret": VALUE + r"|(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{12,}+",
    "number": r"(?<![0-9A-Za-z])[0-9][\x20().0-9-]{5,}[0-9](?![0-9A-Za-z])",
    "address": r"(?<![^\s@])[^\s@]++@[^\s@]++",
}
IP_PARTS = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)(?<=[0-9])(?:\.(?!$)|$)){4}$"
NAMED = r"(?i)(?:pass|passwd|password|pwd|token|secret|key|credential|auth)\W{0,4}$"
ISSUED = r"^(?:AKIA|ASIA|ghp_|gho_|sk-|xox[abp]-)"
CONTEXT_CHARS = 24
# Part of the redactions that must be right among proposals of known nature.
PRECISION = 0.9
TREES, DEPTH, RATE = 12, 3, 0.4
FEATURES = 8

# Matches whose places are worked out together; arrays are copied as they grow, so they stay short.
CHUNK = 256

SPAN = "struct<kind:string,start:int,end:int,text:string,before:string,after:string,gap:int>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, also where ``use`` reads it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def _located(found: Column, between: Column, kind: str) -> Column:
    """Spans of the matches ``found``, given the texts ``between`` them."""
    none = F.array().cast(f"array<{SPAN}>")

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["between"])
        end = start + F.length(match["found"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), match["found"].alias("text"),
                        F.right(match["between"], F.lit(CONTEXT_CHARS)).alias("before"), F.left(match["next"], F.lit(1)).alias("after"),
                        F.length(match["between"]).alias("gap"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def shift(state: Column, chunk: Column) -> Column:
        moved = F.transform(chunk["spans"], lambda s: s.withField("start", s["start"] + state["at"]).withField("end", s["end"] + state["at"]))
        return F.struct((state["at"] + chunk["at"]).alias("at"), F.concat(state["chunks"], F.array(moved)).alias("chunks"))

    def place(matches: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / CHUNK).cast("int")), lambda i: F.aggregate(
            F.slice(matches, i * CHUNK + 1, F.lit(CHUNK)), F.struct(F.lit(0).alias("at"), none.alias("spans")), add))
        return F.aggregate(chunks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("chunks")), shift,
                           lambda s: F.flatten(s["chunks"]))

    def zipped(parts: Column) -> Column:
        return F.arrays_zip(parts["found"], F.slice(parts["between"], F.lit(1), F.size(parts["found"])).alias("between"),
                            F.slice(parts["between"], F.lit(2), F.size(parts["found"])).alias("next"))

    matches = _bound(F.struct(found.alias("found"), between.alias("between")), zipped).cast(
        "array<struct<found:string,between:string,next:string>>")
    return F.when(F.size(found) > 0, _bound(matches, place)).otherwise(none)


def _covered(spans: Column) -> Column:
    """The text's characters as bytes, 1 where a valid one of ``spans`` (of one kind, in order) lies."""
    return F.array_join(F.transform(spans, lambda s: F.concat(F.repeat(F.lit("0"), s["gap"]), F.repeat(
        F.when(_valid(s), "1").otherwise("0"), s["end"] - s["start"]))), "").cast("binary")


def _valid(span: Column) -> Column:
    text, digits = span["text"], F.regexp_replace(span["text"], "[^0-9]", "")
    return (F.when(span["kind"] == "ip", text.rlike(IP_PARTS))
            .when(span["kind"] == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
            .when(span["kind"] == "phone", F.length(digits).between(9, 15)).otherwise(True))


def _share(text: Column, chars: str) -> Column:
    """Quarters of ``text`` that are ``chars``."""
    return F.floor(4 * F.length(F.regexp_replace(text, f"[^{chars}]", "")) / F.length(text)).cast("int")


def _features(span: Column) -> Column:
    text, last = span["text"], F.right(span["before"], F.lit(1))
    beside = lambda c: F.when(c.rlike(r"[=:]"), 1).when(c.rlike("[\"'`]"), 2).when(c.rlike(r"\S"), 3).otherwise(0)
    return F.array(
        F.coalesce(*[F.when(span["kind"] == k, i) for i, k in enumerate(PROPOSED)]),
        F.least(F.lit(12), F.floor(F.length(text) / 4)).cast("int"), _share(text, "0-9"), _share(text, "A-Z"), _share(text, "0-9a-f"),
        F.least(F.lit(5), F.length(F.regexp_replace(text, r"[^\x20().-]", ""))), beside(last), beside(span["after"]))


def _named(span: Column) -> Column:
    """Whether a proposal is a secret by its name or its issuer's mark."""
    before = span["before"]
    return (span["kind"] == "secret") & (before.rlike(NAMED) | before.rlike(ASSIGNED + "[\"'`]?$") | span["text"].rlike(ISSUED))


def _certain(span: Column) -> Column:
    """Whether a proposal is surely private."""
    text, digits = span["text"], F.regexp_replace(span["text"], "[^0-9]", "")
    card = F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    return (F.when(span["kind"] == "secret", _named(span) | card)
            .when(span["kind"] == "number", card | span["before"].rlike(r"\+$") | text.rlike(IP_PARTS))
            .otherwise(text.rlike(STRICT["email"])))


@dataclass
class Trees:
    """Boosted trees over small integer features: nested
    ``(feature, most, left, right)`` with numbers as leaves, and the least
    score at which each proposed kind is redacted."""

    trees: list
    thresholds: dict[str, float]

    def score(self, features: Column) -> Column:
        def walk(node) -> Column:
            if not isinstance(node, tuple):
                return F.lit(float(node))
            feature, most, left, right = node
            return F.when(features[feature] <= most, walk(left)).otherwise(walk(right))

        total = F.lit(0.0)
        for tree in self.trees:
            total = total + walk(tree)
        return total


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int):
    """One regression tree on the loss's slope and curvature per row."""
    whole = slope.sum() ** 2 / (curve.sum() + 1)
    best = (1e-6, None, None)
    for feature in range(x.shape[1] if depth else 0):
        left, weight = (np.cumsum(np.bincount(x[:, feature], v)) for v in (slope, curve))
        gain = left ** 2 / (weight + 1) + (left[-1] - left) ** 2 / (weight[-1] - weight + 1) - whole
        if gain[:-1].size and gain[:-1].max() > best[0]:
            best = (gain[:-1].max(), feature, int(gain[:-1].argmax()))
    if best[1] is None:
        return float(RATE * slope.sum() / (curve.sum() + 1))
    left = x[:, best[1]] <= best[2]
    return (best[1], best[2], *(_grow(x[side], slope[side], curve[side], depth - 1) for side in (left, ~left)))


def _values(tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    return np.where(x[:, tree[0]] <= tree[1], _values(tree[2], x), _values(tree[3], x))


def boost(x: np.ndarray, count: np.ndarray, positive: np.ndarray) -> Trees:
    """Fit rows of features that stand for ``count`` proposals, ``positive`` of them private."""
    trees, score = [], np.zeros(len(x))
    for _ in range(TREES if len(x) else 0):
        chance = 1 / (1 + np.exp(-score))
        trees.append(_grow(x, positive - count * chance, count * chance * (1 - chance), DEPTH))
        score += _values(trees[-1], x)
    thresholds = {}
    for number, kind in enumerate(PROPOSED):
        own = np.flatnonzero(x[:, 0] == number) if len(x) else []
        levels = np.unique(score[own])[::-1] if len(own) else []
        kept = [s for s in levels if positive[own][score[own] >= s].sum() >= PRECISION * count[own][score[own] >= s].sum()]
        thresholds[kind] = float(min(kept)) - 1e-9 if kept else float("inf")
    return Trees(trees, thresholds)


def _with_spans(docs: DataFrame, text: str, patterns: dict[str, str], name: str) -> DataFrame:
    """Add the spans of all ``patterns`` as an array for each kind."""
    whole = F.coalesce(F.col(text), F.lit(""))
    for kind, pattern in patterns.items():
        found = F.regexp_extract_all(whole, F.lit(pattern), F.lit(0))
        if kind in NEEDED:
            found = F.when(whole.contains(NEEDED[kind]), found).otherwise(F.array().cast("array<string>"))
        docs = docs.withColumn(f"__found_{kind}", found)
    return docs.withColumn(name, F.array(*[
        _located(F.col(f"__found_{k}"), F.split(whole, p, -1), k) for k, p in patterns.items()])).drop(*[f"__found_{k}" for k in patterns])


def fit_trees(docs: DataFrame, text: str = "text") -> Trees:
    """Learn from every proposal in ``docs``.  Only counts per combination of
    features leave the cluster, and the features' ranges bound those.
    Without a proposal there are no trees, and only named secrets get added."""
    proposals = _with_spans(docs.select(text), text, PROPOSED, "__spans").select(
        F.explode(F.flatten("__spans")).alias("span"))
    rows = proposals.groupBy(_features(F.col("span")).alias("x")).agg(
        F.count("*").alias("n"), F.sum(_certain(F.col("span")).cast("int")).alias("positive")).orderBy("x").collect()
    return boost(np.array([r.x for r in rows], int).reshape(len(rows), FEATURES), np.array([r.n for r in rows], float),
                 np.array([r.positive for r in rows], float))


def find_private(docs: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """``docs`` with ``strict_spans`` and ``added_spans``: arrays of kind,
    start and end (code points, end exclusive) and the text itself.

    Strict spans come kind by kind, then by start.  Added spans never overlap
    a strict one.  A null text is empty; columns of ``docs`` with these
    names are replaced.
    """
    found = _with_spans(docs, text, STRICT, "strict_spans")
    found = _with_spans(found, text, PROPOSED, "added_spans")
    least = lambda kind: F.coalesce(*[F.when(kind == k, F.lit(t)) for k, t in trees.thresholds.items()])
    free = lambda s, taken: ~F.exists(taken, lambda t: F.contains(F.substring(t, s["start"] + 1, s["end"] - s["start"]), F.lit(b"1")))
    return found.withColumn("added_spans", _bound(F.transform("strict_spans", _covered), lambda taken: F.filter(
        F.flatten("added_spans"), lambda s: (_named(s) | (trees.score(_features(s)) >= least(s["kind"]))) & free(s, taken)))).withColumn(
        "strict_spans", F.filter(F.flatten("strict_spans"), _valid))


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """Replace every found span in ``text`` by its kind in brackets."""
    spans = F.array_sort(F.transform(F.concat("strict_spans", "added_spans"), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, s: Column) -> Column:
        between = F.substring(F.col(text), state["at"] + 1, F.greatest(F.lit(0), s["start"] - state["at"]))
        mark = F.when(s["start"] >= state["at"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], between, mark).alias("out"))

    return found.withColumn(text, F.aggregate(spans, start, cut, lambda s: F.concat(
        s["out"], F.substring(F.col(text), s["at"] + 1, F.length(F.col(text))))))


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
