"""Personal data in texts: fixed patterns, and further spans from weak supervision.

Four kinds of spans come from patterns alone. For others, several labelers vote
on every candidate; expectation-maximisation estimates how far each can be
trusted, and a classifier of the candidates' own features is trained on the
probabilities that come out. All work on texts is Spark SQL.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from itertools import chain
from math import log

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

_NAME = "[A-Za-z0-9._%+-]"

#: Patterns of the fixed kinds. They begin where a run of their characters does, or where the last
#: match ended, and never step back, so that long runs take linear time. Cards and phones match
#: whole runs with the right number of digits only.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9](?:[ ().-]*+[0-9]){8,14}+(?![ ().-]*+[0-9])",
}

#: What a text must contain to be searched at all; these are quick to check.
NEEDED = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}

#: Long numbers, and long strings of letters and digits.
CANDIDATE = (
    r"(?<![0-9A-Za-z_-])(?:[0-9](?:[ -]?[0-9]){8,18}+|(?=[A-Za-z_-]*+[0-9])[0-9A-Za-z_-]{20,}+)(?![0-9A-Za-z_-])"
)

#: Words that stand before private values, and before harmless numbers.
PRIVATE_CUES = ["token", "secret", "password", "passwd", "key", "bearer", "account", "card", "iban", "ssn", "passport"]
HARMLESS_CUES = ["version", "license", "isbn", "issn", "doi", "commit", "page", "figure", "table", "chapter"]

#: Parts of an address are 0 to 255, with any number of leading zeros.
_PART = "0*+(?:(?:1[0-9]|[1-9])?[0-9]|2[0-4][0-9]|25[0-5])?"
ADDRESS = rf"^(?=[0-9]){_PART}(?:\.(?=[0-9]){_PART}){{3}}$"

CONTEXT_CHARS = 24

#: Matches that are added up together. Sums over one slice after another keep long texts' time in proportion.
SLICE = 256

LABELERS = ["by_regex", "by_gazetteer", "by_context"]
FEATURES = ["charset", "size", "quoted"]

_NO_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


def slices(items: Column) -> Column:
    """An array cut into arrays of SLICE items; there is always a first one."""
    last = (F.greatest(F.size(items) - 1, F.lit(0)) / SLICE).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * SLICE + 1, F.lit(SLICE)))


def matches(text: Column, pattern: str, needed: str = "[0-9]") -> Column:
    """Start, end, value and preceding text of every match, in code points.

    Texts without a match of `needed` have none.

    The text between matches and the matches alternate, so their
    lengths add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        before = F.right(piece["gap"], F.lit(CONTEXT_CHARS))
        span = F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("value"), before.alias("before"))
        new = F.when(piece["match"].isNull(), F.array().cast(_NO_SPANS)).otherwise(F.array(span))
        return F.struct(end.alias("at"), F.concat(done["spans"], new).alias("spans"))

    def follow(done: Column, part: Column) -> Column:
        def moved(s: Column) -> Column:
            start, end = (done["at"] + s["start"]).alias("start"), (done["at"] + s["end"]).alias("end")
            return F.struct(start, end, s["value"].alias("value"), s["before"].alias("before"))

        return once(F.aggregate(part, start, step), lambda new: F.struct(
            (done["at"] + new["at"]).alias("at"), F.concat(done["spans"], F.transform(new["spans"], moved)).alias("spans")))

    empty = F.array().cast(_NO_SPANS)
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    found = F.aggregate(once(pieces, slices), start, follow)["spans"]
    return F.when(text.rlike(needed) & text.rlike(pattern), found).otherwise(empty)


def passes_luhn(value: Column) -> Column:
    """Whether the digits' checksum is right."""
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int")
        doubled = F.when(i % 2 == 0, 2 * digit - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)
        return total + doubled

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def fixed_spans(text: Column, kind: str) -> Column:
    """Spans of one of the fixed kinds."""
    spans = matches(text, PATTERNS[kind], NEEDED[kind])
    if kind == "ip":
        return F.filter(spans, lambda s: s["value"].rlike(ADDRESS))
    return F.filter(spans, lambda s: passes_luhn(s["value"])) if kind == "card" else spans


def _mentions(text: Column, words: list[str]) -> Column:
    return text.rlike(rf"(?i)\b(?:{'|'.join(words)})\b")


def votes(span: Column) -> dict[str, Column]:
    """Each labeler's vote: 1 for private, 0 for harmless, -1 for none."""
    value, before = span["value"], span["before"]
    secret = value.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{1,7})$")
    private, harmless = _mentions(before, PRIVATE_CUES), _mentions(before, HARMLESS_CUES)
    assigned = before.rlike("[=:]\\s*[\"']?$")
    return {
        "by_regex": F.when(secret, 1).when(F.length(value) < 12, 0).otherwise(-1),
        "by_gazetteer": F.when(private, 1).when(harmless, 0).otherwise(-1),
        "by_context": F.when(assigned, 1).when(before.rlike("[A-Za-z][.,]?\\s$") & ~private, 0).otherwise(-1),
    }


def features(span: Column) -> dict[str, Column]:
    """What the final classifier sees, as small integers."""
    value = span["value"]
    return {
        "charset": F.when(value.rlike("^[0-9 -]+$"), 0).when(value.rlike("(?i)^[0-9a-f]+$"), 1).otherwise(2),
        "size": F.least(F.floor(F.length(value) / 8), F.lit(6)).cast("int"),
        "quoted": F.when(span["before"].rlike("[\"'`]$"), 1).otherwise(0),
    }


def estimate(groups: list[Row], rounds: int = 50, prior: float = 0.5) -> dict[str, dict[int, float]]:
    """Log-odds of each feature value, from counts of candidates by votes and features.

    Labelers are taken as independent given the truth. Each starts with an
    accuracy of 0.8 and is estimated again from the probabilities that all
    give together; one pseudo-count of each outcome keeps them off 0 and 1.
    """
    right = {(name, truth): 0.8 for name in LABELERS for truth in (0, 1)}
    chance = [prior] * len(groups)
    for _ in range(rounds):
        for i, g in enumerate(groups):
            odds = log(prior / (1 - prior))
            for name in LABELERS:
                if g[name] == 1:
                    odds += log(right[name, 1] / (1 - right[name, 0]))
                elif g[name] == 0:
                    odds += log((1 - right[name, 1]) / right[name, 0])
            chance[i] = 1 / (1 + 2.718281828459045 ** -max(-50.0, min(50.0, odds)))
        for name in LABELERS:
            for truth in (0, 1):
                weights = [(g["n"] * (p if truth else 1 - p), g[name]) for g, p in zip(groups, chance, strict=True)]
                agreed, voted = sum(w for w, v in weights if v == truth), sum(w for w, v in weights if v >= 0)
                right[name, truth] = max(0.55, min(0.99, (agreed + 4) / (voted + 5)))
        total = sum(g["n"] for g in groups)
        prior = (sum(g["n"] * p for g, p in zip(groups, chance, strict=True)) + 1) / (total + 2)
    out: dict[str, dict[int, float]] = {"": {0: log(prior / (1 - prior))}}
    for name in FEATURES:
        private, harmless = defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)
        for g, p in zip(groups, chance, strict=True):
            private[g[name]] += g["n"] * p
            harmless[g[name]] += g["n"] * (1 - p)
        values = sorted({g[name] for g in groups})
        sums = [sum(d[v] for v in values) for d in (private, harmless)]
        out[name] = {v: log(private[v] / sums[0]) - log(harmless[v] / sums[1]) for v in values}
    return out


def with_spans(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """documents with a column `_private`, which has the arrays of the fixed kinds' spans and of all spans.

    Labelers and classifier are fitted on counts of candidates by votes and
    features, a few hundred rows at most however many documents there are.
    """
    text = F.coalesce(documents[text_column], F.lit(""))
    candidates = documents.select(F.explode(matches(text, CANDIDATE)).alias("span"))
    seen = candidates.select(
        *(c.alias(name) for name, c in chain(votes(F.col("span")).items(), features(F.col("span")).items()))
    )
    weights = estimate(seen.groupBy(*LABELERS, *FEATURES).agg(F.count("*").alias("n")).collect())

    def score(span: Column) -> Column:
        total = F.lit(weights[""][0])
        for name, value in features(span).items():
            for known, odds in weights[name].items():
                total = total + F.when(value == known, odds).otherwise(0.0)
        return total

    def listed(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"]))

    base = F.concat(*(listed(kind, fixed_spans(text, kind)) for kind in PATTERNS))
    rows = documents.withColumns({"_base": base, "_further": matches(text, CANDIDATE)})
    free = F.filter(
        "_further",
        lambda s: (score(s) > 0)
        & ~F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
    )
    every = F.concat("_base", listed("secret", free))
    return rows.withColumn("_private", F.struct(F.col("_base").alias("base"), every.alias("all"))).drop("_base", "_further")


def find(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its private spans.

    n_email, n_ip, n_card and n_phone count the spans of the fixed kinds, and
    base_sha256 is the digest of their list. `spans` lists them and the
    further ones, of kind `secret`, that the classifier takes for private and
    that overlap none of the fixed ones. A list has kind:start:end, by kind,
    then start, with positions in code points and the end exclusive. Null
    counts as empty text. Repeated rows and null ids are kept; other columns
    are ignored.
    """
    found = with_spans(documents.select(documents[id_column].alias("doc_id"), documents[text_column].alias("text")))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("_private.base", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(joined("_private.base"), 256).alias("base_sha256"),
        joined("_private.all").alias("spans"),
    )


def mask(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """documents with every private span of the text replaced by its kind in angle brackets. Null stays null."""
    found = with_spans(documents, text_column)
    return found.withColumn(text_column, masked(F.col(text_column), F.col("_private.all"))).drop("_private")


def masked(text: Column, found: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans count as one."""
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def follow(done: Column, part: Column) -> Column:
        """The text up to the end of a slice of spans. Positions inside count from the end of the last one."""
        origin = done["at"]
        size = F.greatest(F.array_max(F.transform(part, lambda s: s["end"])) - origin, F.lit(0))

        def replaced(own: Column) -> Column:
            def step(done: Column, s: Column) -> Column:
                start = s["start"] - origin
                kept = F.substr(own, done["at"] + 1, F.greatest(start - done["at"], F.lit(0)))
                mark = F.when(start >= done["at"], F.concat(F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
                at = F.greatest(done["at"], s["end"] - origin).alias("at")
                return F.struct(at, F.concat(done["out"], kept, mark).alias("out"))

            return F.aggregate(part, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step)["out"]

        out = F.array(once(F.substr(text, origin + 1, size), replaced))
        return F.struct((origin + size).alias("at"), F.concat(done["out"], out).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    end = F.aggregate(once(ordered, slices), start, follow)
    whole = once(end, lambda e: F.concat(F.array_join(e["out"], ""), F.substr(text, e["at"] + 1, F.length(text))))
    return F.when(F.size(found) == 0, text).otherwise(whole)
