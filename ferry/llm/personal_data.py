"""Personal data in documents, found by weak labelers, in built-in SQL functions only.

Four plain patterns (email, ip, card, phone) report their valid matches as they
are. Weaker candidates, such as phone numbers without a country code or an address
written with "(at)", are judged by several labelers that each vote for, against or
not at all: the shape of the match, lists of words that announce personal data,
and the characters next to it. How far each labeler can be trusted is estimated by
expectation-maximisation over the counted vote patterns, without any labels. The
resulting probabilities then train a naive Bayes classifier over span features,
and candidates that it finds likely enough are added to the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.quality_rules import let

BASE_KINDS = ("email", "ip", "card", "phone")
# Possessive repeats and the look-behind keep matching linear on very long runs; the matches are those of the
# plain patterns. \G lets a match begin right where the last one ended.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Texts without this can't match.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]"}
WEAK_PATTERNS = {
    "phone_local": r"(?<![0-9+(.-])(?:\([0-9]{3}\)[\x20-]?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
    "email_spelled": r"(?<![A-Za-z0-9])[A-Za-z0-9._-]{2,64}+\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{2,63}+(?:\x20?[(\[]dot[)\]]\x20?|\.)[A-Za-z]{2,12}",
    "id_number": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
WEAK_NEEDED = r"[0-9]{3}[\x20.-][0-9]{4}|[(\[]at[)\]]|[0-9]-[0-9]{2}-[0-9]"
KINDS = (*BASE_KINDS, *WEAK_PATTERNS)
# Words before a span that announce personal data, and words that announce other numbers.
ANNOUNCING = ["phone", "tel", "telephone", "mobile", "cell", "call", "fax", "contact", "email", "mail", "e-mail",
              "ssn", "social", "security", "telefon", "handy", "anrufen", "courriel", "portable", "correo", "llamar",
              "móvil", "reach", "whatsapp"]
OTHERWISE = ["isbn", "issn", "order", "invoice", "part", "serial", "version", "page", "pages", "section", "article",
             "bestellung", "rechnung", "seite", "facture", "pedido", "factura", "item", "sku", "doi", "pp"]
LABELERS = ("shape", "gazetteer", "context")
CONTEXT_CHARS = 40
ROUNDS = 25
MIN_PROBABILITY = 0.9


SPANS = "array<struct<kind:string,start:int,end:int>>"


def pieces(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches, each with the text before it and after it.

    array<struct<before,match,after>>, and a last element without a match that
    holds the rest of the text. Joined ``before`` and ``match`` give the text again.
    """
    split = F.struct(
        F.split(text, pattern).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    )
    return let(split, lambda s: F.arrays_zip(
        s["between"].alias("before"), s["found"].alias("match"),
        F.slice(s["between"], 2, F.size(s["between"])).alias("after"),
    ))


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Luhn check of a digit string: every second digit from the right counts double."""
    def value(i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda a, i: a + value(i)) % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    """Whether a match of a plain pattern counts."""
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return let(digits(match), lambda d: F.when(F.length(d).between(13, 19), passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(digits(match)).between(9, 15)
    return F.lit(True)


def votes(kind: str, piece: Column) -> list[Column]:
    """Votes (1, -1 or 0) of the labelers on a weak candidate."""
    shape = {
        "phone_local": r"^[^0-9]*[2-9][0-9]{2}[^0-9]*[2-9]",
        "email_spelled": r"\.(?:com|org|net|edu|gov|io|de|fr|es|uk|eu)$|dot",
        "id_number": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
    }[kind]
    near = F.lower(F.right(piece["before"], F.lit(CONTEXT_CHARS)))
    told = [near.rlike(rf"(?<![\p{{L}}])(?:{'|'.join(words)})(?![\p{{L}}])") for words in (ANNOUNCING, OTHERWISE)]
    beside = piece["before"].rlike(r"[$#%/=_\p{L}]$") | F.coalesce(piece["after"], F.lit("")).rlike(r"^(?:[%/=_\p{L}]|\.[0-9])")
    return [
        F.when(piece["match"].rlike(shape), 1).otherwise(-1),
        F.when(told[0], 1).when(told[1], -1).otherwise(0),
        F.when(beside, -1).otherwise(1),
    ]


def vote_key(kind: str, piece: Column) -> Column:
    """The kind and votes of a weak candidate as one short string."""
    return F.concat_ws(",", F.lit(kind), *votes(kind, piece))


def count_votes(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """How many weak candidates of all documents got each combination of votes (81 at most)."""
    body = F.col(text)

    def keys(kind: str) -> Column:
        found = F.filter(pieces(body, WEAK_PATTERNS[kind]), lambda x: x["match"].isNotNull())
        return F.transform(found, lambda x: vote_key(kind, x))

    found = docs.where(body.rlike(WEAK_NEEDED)).select(F.explode(F.concat(*map(keys, WEAK_PATTERNS))).alias("key"))
    return {r["key"]: r["count"] for r in found.groupBy("key").count().collect()}


def learn(counts: dict[str, int]) -> dict[str, float]:
    """Probability that a weak candidate is personal data, per combination of kind and votes.

    Expectation-maximisation finds each labeler's reliability, starting from the
    belief that votes are more often right than wrong. The probabilities then
    weight the counts of a naive Bayes classifier over the kind and the votes.
    """
    rows = [(key.split(",")[0], tuple(map(int, key.split(",")[1:])), n) for key, n in sorted(counts.items())]
    belief = [min(0.95, max(0.05, 0.5 + 0.2 * sum(v))) for _, v, _ in rows]

    def fitted(features: list[tuple]) -> list[float]:
        """One step: rates of every feature value among likely and unlikely spans, then new beliefs."""
        weight = [sum(n * b for (_, _, n), b in zip(rows, belief)), sum(n * (1 - b) for (_, _, n), b in zip(rows, belief))]
        odds = [(weight[0] + 1) / (weight[1] + 1)] * len(rows)
        for column in zip(*features):
            for value in set(column):
                same = [i for i, v in enumerate(column) if v == value]
                yes = sum(rows[i][2] * belief[i] for i in same) + 1
                no = sum(rows[i][2] * (1 - belief[i]) for i in same) + 1
                for i in same:
                    odds[i] *= (yes / (weight[0] + 3)) / (no / (weight[1] + 3))
        return [o / (1 + o) for o in odds]

    for _ in range(ROUNDS):
        belief = fitted([v for _, v, _ in rows])
    final = fitted([(kind, *v) for kind, v, _ in rows])
    return {",".join(map(str, (kind, *v))): p for (kind, v, _), p in zip(rows, final)}


def judged(text: Column, kind: str, accepted: list[str]) -> Column:
    """The pieces of a text for one kind as array<struct<before,match,ok>>."""
    weak = kind in WEAK_PATTERNS

    def judge(x: Column) -> Column:
        ok = vote_key(kind, x).isin(*accepted) if weak else is_valid(kind, x["match"])
        return F.struct(x["before"], x["match"], (x["match"].isNotNull() & ok).alias("ok"))

    return F.transform(pieces(text, WEAK_PATTERNS[kind] if weak else BASE_PATTERNS[kind]), judge)


def wanted_kinds(model: dict[str, float]) -> tuple[list[str], list[str]]:
    """Accepted vote combinations, and the kinds to search for."""
    accepted = [key for key, p in model.items() if p >= MIN_PROBABILITY]
    return accepted, [*BASE_KINDS, *(k for k in WEAK_PATTERNS if any(a.startswith(f"{k},") for a in accepted))]


def may_hold(text: Column, kind: str) -> Column:
    return text.rlike(NEEDED.get(kind, WEAK_NEEDED))


def personal_spans(text: Column, model: dict[str, float]) -> Column:
    """Spans (kind, start, end) in code points, end exclusive, by kind, then start.

    Weak candidates that overlap a plain match are left out. Null and empty
    texts have no spans.
    """
    accepted, kinds = wanted_kinds(model)

    def placed(kind: str) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

        def step(done: Column, x: Column) -> Column:
            begin = done["at"] + F.length(x["before"])
            end = begin + F.coalesce(F.length(x["match"]), F.lit(0))
            span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"))
            return F.struct(end.alias("at"), F.when(x["ok"], F.concat(done["spans"], F.array(span))
                                                    ).otherwise(done["spans"]).alias("spans"))

        found = F.aggregate(judged(text, kind, accepted), start, step, lambda done: done["spans"])
        return F.when(may_hold(text, kind), found).otherwise(F.array().cast(SPANS))

    base = F.concat(*[placed(k) for k in BASE_KINDS])
    more = [placed(k) for k in kinds if k in WEAK_PATTERNS]
    if more:
        def free(b: Column) -> Column:
            return F.concat(b, F.filter(F.concat(*more), lambda m: ~F.exists(
                b, lambda x: (x["start"] < m["end"]) & (m["start"] < x["end"]))))

        base = let(base, free)
    return F.when(text.rlike("[0-9@(\\[]"), base).otherwise(F.array().cast(SPANS))


def mask_documents(docs: DataFrame, model: dict[str, float], text: str = "text") -> DataFrame:
    """The documents with every span in ``text`` replaced by its kind in capitals and brackets.

    Kinds are masked one after the other, each on what the last one left. Null
    texts stay null.
    """
    accepted, kinds = wanted_kinds(model)
    body = F.col(text)
    for kind in kinds:
        whole = F.array_join(F.transform(judged(body, kind, accepted), lambda x: F.concat(
            x["before"], F.when(x["ok"], f"[{kind.upper()}]").otherwise(F.coalesce(x["match"], F.lit(""))))), "")
        docs = docs.withColumn(text, F.when(may_hold(body, kind), whole).otherwise(body))
    return docs
