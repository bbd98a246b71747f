"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks give the base spans.  Looser patterns propose
further candidates: addresses with a spelled-out "at" and "dot", phone numbers
without a country prefix (in other layouts than 3-3-4 digits only after a word
such as "phone"), and numbers that a strict pattern joins with their neighbours.  Labelers vote on all of them
by pattern, by lists of known beginnings and endings, by the words before, and
by what touches the span.  Expectation-maximisation estimates how reliable the
labelers are; their joint verdict then trains a naive Bayes classifier over the
form of a span, which picks the candidates to add.  Base spans always stay.

All work is done by SQL expressions.  Offsets are code points, the end is
excluded.  A null or empty text has no spans.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.llm import frames, votes

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and the looks behind keep long runs linear; they find what
# the plain repeats find.
_LOCAL = "[A-Za-z0-9._%+-]"
BASE = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_AT, _DOT = r"\x20?(?:\(at\)|\[at\]|\x20at\x20)\x20?", r"(?:\.|\x20?(?:\(dot\)|\[dot\]|\x20dot\x20)\x20?)"
# Numbers of any national layout need a word such as "phone" before them, and must not be dates, years or hours.
_PHONE_CUE = (
    r"(?<=(?<![\p{L}])(?i:tel|t\u00e9l|phone|call|mobile|m\u00f3vil|fax|handy|whatsapp)[^0-9\n]{0,24})"
    r"(?<!(?i:isbn|issn|order|invoice|version|serial|page|article|doi|id)[^0-9A-Za-z]{0,3})"
)
_YEAR = "(?:19|20)[0-9]{2}"
_TIMES = (
    rf"(?:{_YEAR}[./-][0-9]{{1,2}}[./-][0-9]{{1,2}}|[0-9]{{1,2}}[./-][0-9]{{1,2}}[./-]{_YEAR}|{_YEAR}\x20?[\x20/-]\x20?{_YEAR}"
    r"|[0-9]{1,2}\.[0-9]{2}\x20?-\x20?[0-9]{1,2}\.[0-9]{2})(?![0-9])"
)
_NATIONAL = (
    rf"(?=[(0-9])(?<![0-9.+-]){_PHONE_CUE}(?!{_TIMES})"
    r"\(?[0-9]{1,14}+\)?(?:(?:\x20?[/-]\x20?|[\x20.]|(?<=\)))[0-9]{2,8}+){0,6}(?![0-9-])"
)
LOOSE = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}{{1,64}}+{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9.+-])[0-9]{4}(?:[\x20-]?[0-9]{4}){2}[\x20-]?[0-9]{3,4}(?![0-9-])",
    "phone": r"(?<![0-9.+-])(?:\+[0-9]{1,3}[\x20.-]?)?\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])"
    rf"|{_NATIONAL}",
}
# Endings of host names: all countries and the usual others.
_ENDINGS = "|".join(
    "com org net edu gov mil int info biz name pro aero coop museum jobs mobi travel cat asia app dev xyz online site shop store "
    "tech blog cloud "
    "ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg "
    "ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf gg gh gi "
    "gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw "
    "ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng "
    "ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn "
    "so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws "
    "ye yt za zm zw".split()
)
# First digits of card issuers.
_ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|35|6011|65)"
_CUES = r"(?i)(?:mail|contact|write to|tel|phone|call|mobile|fax|card|visa|address)\W*(?:\w+\W+){0,2}$"
_OTHER_NUMBERS = r"(?i)(?:isbn|issn|order|invoice|version|serial|page|article|doi|id|no|nr)\W*$"

CONTEXT = 40  # characters before a span that its labelers see
PIECE = 1024
_OPEN = "struct<start: int, stop: int, value: string, before: string>"
_SPANS = "array<struct<start: int, stop: int, value: string, before: string, after: string>>"


def _found(text: Column, pattern: str) -> Column:
    """Leftmost matches of ``pattern`` with their offsets, the ``CONTEXT`` characters before and the one after.

    The context is carried along from match to match, as reading it from the
    text would walk the text from its start for each match.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(between.alias("between"), matches.alias("value"))

    def step(done: Column, x: Column) -> Column:
        last = done["last"]
        value = F.coalesce(x["value"], F.lit(""))
        start = last["stop"] + F.length(x["between"])
        span = F.struct(
            start.alias("start"), (start + F.length(value)).alias("stop"), x["value"].alias("value"),
            F.right(F.concat(last["before"], F.coalesce(last["value"], F.lit("")), x["between"]), F.lit(CONTEXT)).alias("before"),
        )
        after = F.left(F.concat(x["between"], value), F.lit(1)).alias("after")
        closed = F.concat(done["spans"], F.array(F.struct(*[last[c].alias(c) for c in ("start", "stop", "value", "before")], after)))
        return F.struct(span.alias("last"), F.when(last["value"].isNull(), done["spans"]).otherwise(closed).alias("spans"))

    none = F.struct(F.lit(0).alias("start"), F.lit(0).alias("stop"), F.lit(None).cast("string").alias("value"), F.lit("").alias("before"))
    return F.aggregate(steps, F.struct(none.cast(_OPEN).alias("last"), F.array().cast(_SPANS).alias("spans")), step)["spans"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def worth(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * (1 + i % 2)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, x: a + x)
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _base(text: Column, kind: str) -> Column:
    mark = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    possible = mark.get(kind, text.rlike("[0-9]"))
    found = F.filter(_found(text, BASE[kind]), lambda s: _valid(kind, s["value"]))
    return F.when(possible, found).otherwise(F.array().cast(_SPANS))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, 0)


def _known_host(value: Column) -> Column:
    """Whether an address has a known ending; null for others, unless "at" and the dot may be plain prose."""
    prose = value.rlike(r"(?i)\x20at\x20") & ~value.rlike(r"(?i)[(\[\x20]dot[)\]\x20]")
    known = value.rlike(rf"(?<![A-Za-z0-9-])(?i:{_ENDINGS})$") & ~(prose & value.rlike(r"\.[A-Z][a-z]+$"))
    return F.when(known, True).when(prose, False)


def _judged(kind: str, span: Column, strict: bool) -> Column:
    """A candidate with its votes and the features of its form."""
    value, digits = span["value"], _digits(span["value"])
    before, after = span["before"], span["after"]
    known = {
        "email": _known_host(value), "card": digits.rlike(_ISSUERS) & _luhn(digits),
        "ip": ~value.rlike(r"^(?:0|127|255)\."), "phone": ~digits.rlike(r"^(?:0000|1234)"),
    }[kind]
    ballots = F.array(
        F.lit(1 if strict else None).cast("int"), _vote(known, ~known), _vote(before.rlike(_CUES), before.rlike(_OTHER_NUMBERS)),
        _vote(F.lit(False), before.rlike(r"\w$") | after.rlike(r"^\w")),
    )
    form = F.regexp_replace(F.regexp_replace(value, r"[\w%+-]*[A-Za-z][\w%+-]*", "a"), "[0-9]", "9")
    features = F.array(
        F.lit(f"{kind} {'strict' if strict else 'loose'}"), F.concat(F.lit(f"{kind} digits "), F.least(F.length(digits), F.lit(20))),
        F.concat(F.lit(f"{kind} marks "), F.array_join(F.array_sort(F.array_distinct(F.split(F.regexp_replace(form, "[a9]", ""), ""))), "")),
        F.concat(F.lit(f"{kind} known "), F.coalesce(known.cast("string"), F.lit("unsure"))),
    )
    return F.struct(
        F.lit(kind).alias("kind"), span["start"].alias("start"), span["stop"].alias("stop"),
        F.lit(strict).alias("strict"), ballots.alias("votes"), features.alias("features"),
    )


def with_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` packed by :func:`frames.carried`, with the array ``candidates`` in order of kind and place."""
    rows = frames.carried(docs, body=F.coalesce(F.col(text), F.lit("")))
    body = F.col("body")
    rows = rows.select("*", *[_base(body, k).alias(k) for k in KINDS])
    rows = rows.withColumn("taken", F.concat(*KINDS))
    apart = lambda s: ~F.exists("taken", lambda t: (t["start"] < s["stop"]) & (s["start"] < t["stop"]))
    possible = {"email": body.rlike(r"(?:\(at\)|\[at\]| at )"), "card": body.rlike("[0-9]{4}"), "phone": body.rlike(r"[0-9]{4}|[0-9]{2}[\x20./-][0-9]{2}")}
    judge = lambda kind, strict: lambda s: _judged(kind, s, strict)
    parts = []
    for kind in KINDS:
        parts.append(F.transform(kind, judge(kind, True)))
        if kind in LOOSE:
            found = F.filter(_found(body, LOOSE[kind]), apart)
            if kind == "phone":
                found = F.filter(found, lambda s: F.length(_digits(s["value"])).between(7, 15))
            more = F.transform(found, judge(kind, False))
            parts.append(F.when(possible[kind], more))
    blank = F.array_compact(F.array(*parts))
    return rows.select(frames.ROW, F.flatten(blank).alias("candidates"))


def classifier(rows: DataFrame) -> Column:
    """The weight of each feature in the log odds that a span is personal data, as a map.

    ``rows`` is the result of :func:`with_candidates`.
    """
    each = frames.staged(rows.select(F.explode("candidates").alias("c")).select("c.votes", "c.features"), "candidate-votes")
    model = votes.fit(each, 4, votes.Expectation(0.8, (0.6, 1.0), (0.05, 1.0)))
    sure = each.withColumn("p", votes.posterior(model)).select(F.explode("features").alias("feature"), "p")
    counts = sure.groupBy("feature").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    yes, no = (sum(r[c] for r in counts) / 4 + 1 for c in ("yes", "no"))
    even = math.log(yes / no)
    # Each feature starts as if seen twice in the usual mix, so that a rare one says little.
    start = [2 * x / (yes + no) for x in (yes, no)]
    weights = {r.feature: math.log((r.yes + start[0]) / (r["no"] + start[1])) - even for r in counts}
    pairs = [F.lit(x) for pair in [("", even), *sorted(weights.items())] for x in pair]
    return F.create_map(*pairs)


def with_spans(candidates: DataFrame, sure: float = 0.9) -> DataFrame:
    """The result of :func:`with_candidates` with ``spans``: base spans, and others above ``sure``."""
    rows = candidates.withColumn("weights", classifier(candidates))
    odds = lambda c: F.aggregate(c["features"], F.col("weights")[""], lambda a, f: a + F.col("weights")[f])
    chosen = F.filter("candidates", lambda c: c["strict"] | (odds(c) > math.log(sure / (1 - sure))))
    return rows.withColumn("spans", chosen).drop("weights")


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets.

    The text is cut into pieces first, so that what lies between two spans is
    taken from the pieces around it.
    """
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))

    def part(done: Column, stop: Column) -> Column:
        first = F.floor(done["at"] / PIECE).cast("int")
        near = F.slice(done["pieces"], first + 1, F.greatest(F.floor(stop / PIECE).cast("int") - first + 1, F.lit(0)))
        return F.substring(F.array_join(near, ""), done["at"] - first * PIECE + 1, F.greatest(stop - done["at"], F.lit(0)))

    def step(done: Column, s: Column) -> Column:
        parts = F.concat(done["parts"], F.array(part(done, s["start"]), F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))))
        longer = F.struct(s["stop"].alias("at"), parts.alias("parts"), done["pieces"].alias("pieces"))
        return F.when(s["stop"] > done["at"], longer).otherwise(done)

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["stop"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"), pieces.alias("pieces"))
    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(ordered, start, step, rest))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by ``<EMAIL>``, ``<IP>``, ``<CARD>`` or ``<PHONE>``.

    Texts are searched twice, which costs less than storing them between the two readings.
    """
    rows = with_spans(with_candidates(docs))
    text = _masked(F.col(frames.ROW)["text"], F.col("spans"))
    return frames.unpacked(rows.withColumn("text", text), "text").select(*[f"`{c}`" for c in docs.columns])


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document.

    Returns ``(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans)``.
    The counts and the digest cover the base spans; ``spans`` lists all as
    ``kind:start:end``, in order of kind and place.
    """
    docs = frames.table(spark, base_dir, "documents", "doc_id", "text")
    found = with_candidates(docs).select(F.col(frames.ROW)["doc_id"].alias("doc_id"), "candidates")
    rows = with_spans(frames.staged(found, "candidates"))
    place = {k: i for i, k in enumerate(KINDS)}
    order = F.create_map(*[F.lit(x) for pair in place.items() for x in pair])
    ranked = F.array_sort(F.transform("spans", lambda s: F.struct(order[s["kind"]], s["start"], s["stop"], s["kind"].alias("kind"))))
    listed = F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"]))
    base = F.filter("candidates", lambda c: c["strict"])
    digest = F.sha2(F.array_join(F.transform(base, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",").cast("binary"), 256)
    count = lambda kind: F.size(F.filter(base, lambda c: c["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return rows.select("doc_id", *map(count, KINDS), digest.alias("base_sha256"), F.array_join(listed, ",").alias("spans"))
