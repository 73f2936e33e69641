"""Finding personal data and secrets in text, with Spark expressions and boosted trees only.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers. Beside
them, loose patterns propose anything that might be a secret or a number of a person.
Gradient-boosted trees, trained on those whose nature is known from their exact format,
judge all of them by format, shape and surroundings, and those above a calibrated
threshold are added.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtrail.session import checkpoint_root

#: Strict kinds in their order of rank. Possessive repeats keep matching linear in the text.
KINDS = ("email", "ip", "card", "phone")
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to be worth trying.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}

#: Loose patterns; what they propose may overlap.
_LOOSE = {
    "number": r"(?<![0-9])[0-9][0-9().\x20-]{5,}[0-9]",
    "secret": r"(?<![A-Za-z0-9+/=_-])(?=[0-9+/=_-]*[A-Za-z])[A-Za-z0-9+/=_-]{16,}+",
}
_OPTIONS = (*KINDS, *_LOOSE)
#: Cards, phone numbers and ids that may stand anywhere in a longer run of numbers. A match takes the first
#: digits only and its group looks ahead to the whole, so that a number before a card doesn't hide it.
_NUMBER_PARTS = tuple(
    rf"(?<![0-9])(?=({layouts})(?![0-9]))\(?[0-9]++"
    for layouts in (
        r"[0-9]{14,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{4,5}"
        r"|\([0-9]{3}\)\x20?[0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}[\x20.-][0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}",
        r"[0-9]{4}(?:[\x20-][0-9]{4}){3}[\x20-][0-9]{3}",
    )
)
#: Layouts that only phone numbers and ids of persons have.
PERSONAL_NUMBERS = r"^(\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}([.-])[0-9]{3}\2[0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4})$"
_CARD_LAYOUT = r"^([0-9]{14,19}|[0-9]{4}([ -][0-9]{4}){3}([ -][0-9]{3})?|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})$"
_MONTH, _DAY = "(0[1-9]|1[0-2])", "(0[1-9]|[12][0-9]|3[01])"
#: Layouts of numbers that belong to nobody: dates, times run together, spans of years, and decimal numbers.
PLAIN_NUMBERS = (
    rf"^((19|20)[0-9]{{2}}([.-]?){_MONTH}\3{_DAY}( ?([01][0-9]|2[0-3])([0-5][0-9]){{0,2}})?"
    rf"|{_DAY}([.-]){_MONTH}\10(19|20)[0-9]{{2}}|(19|20)[0-9]{{2}} ?- ?(19|20)[0-9]{{2}}|[0-9]+\.[0-9]+)$"
)
#: Exact formats of secrets: access key ids, 40 hexadecimal digits, and what follows a password label.
SECRET_FORMATS = r"^(AKIA[0-9A-Z]{16}|[0-9a-f]{40}|(?i:password|passwd|secret|token)=.+)$"

#: What announces a secret, in the languages of the texts.
_LABEL = (
    r"(?i:passw(?:or)?[dt]|kennwort|passphrase|passcode|mot\x20de\x20passe|contrase[ñn]a|pwd|secret|token|credential"
    r"|(?:api|access|auth|private|signing|encryption)key|(?<![a-z])(?:key|pin|clave))(?:s|[_-][A-Za-z0-9_-]*+)?+"
    r"[\"']?[\x20\t]*+(?:[=:]{1,2}>?|is\b)[\x20\t]*+(?:\r?\n[\x20\t]*+)?+[\"']?"
)
#: A labelled value of any length: up to the closing quote, or else to the next space, without the punctuation before it.
_LABELLED = _LABEL + r"""((?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')|[^\s"',;.]\S*(?<![.,;"']))"""
_LABEL_HINT = "(?i)pass|kennwort|contrase|pwd|secret|token|credential|key|pin|clave"
#: Labelled values that are surely secret mix letters and digits; those that surely aren't say that there is no value.
MIXED_VALUE = r"^(?=.*[0-9])(?=.*[A-Za-z])[^\s()\[\]{}<>]{6,}$"
NO_VALUE = r"(?i)^(null|none|nil|true|false|yes|no|required|optional|string|str|\*+|x+)$"

PRECISION = 0.95
_SPAN = "array<struct<start:int,rank:int,end:int>>"


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` worked out once."""
    return F.transform(F.array(value), lambda v: body(v))[0]


def _running(values: Column, combine, block: int = 1024) -> Column:
    """What ``combine`` (a sum or a maximum, from 0 on) makes of the first 1, 2, ... ``values``.

    Works in blocks, since appending copies an array.
    """

    def append(so_far: Column, value: Column) -> Column:
        return F.array_append(so_far, combine(F.element_at(so_far, -1), value))

    def within(part: Column, start: Column) -> Column:
        return F.slice(F.aggregate(part, F.array(start), append), 2, F.greatest(F.size(part), F.lit(1)))

    blocks = F.transform(F.sequence(F.lit(0), F.size(values) - 1, F.lit(block)), lambda at: F.slice(values, at + 1, F.lit(block)))
    before = F.aggregate(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), combine)), F.array(F.lit(0)), append)
    return _let(before, lambda s: F.flatten(F.transform(blocks, lambda b, i: within(b, F.get(s, i)))))


def _plus(a: Column, b: Column) -> Column:
    return a + b


def _greater(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


#: Characters in a page. Parts of a text are cut out of its pages, since finding a place in a long text takes long.
_PAGE = 1024


def _pages(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE}}}"), F.lit(0))


def _part(pages: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` up to ``end`` of a text, given its pages."""
    first, last = F.floor(start / _PAGE).cast("int"), F.floor(end / _PAGE).cast("int")

    def on(page: Column, at: Column, length: Column) -> Column:
        return F.coalesce(F.substring(F.get(pages, page), at + 1, length), F.lit(""))

    between = F.array_join(F.slice(pages, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
    over = F.concat(on(first, start % _PAGE, F.lit(_PAGE)), between, on(last, F.lit(0), end % _PAGE))
    return F.when(first == last, on(first, start % _PAGE, end - start)).otherwise(over)


def _matches(text: Column, pattern: str, hint: str) -> Column:
    """Array of (start, end, value) of every match, in characters."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(values: Column) -> Column:
        between = F.split(text, pattern, -1)
        steps = _let(between, lambda b: F.transform(values, lambda v, i: F.length(F.get(b, i)) + F.length(v)))
        ends = _let(steps, lambda n: _running(n, _plus))
        return F.zip_with(values, ends, lambda v, end: F.struct((end - F.length(v)).alias("start"), end.alias("end"), v.alias("value")))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(text.rlike(hint), _let(found, lambda v: F.when(F.size(v) > 0, placed(v)).otherwise(none))).otherwise(none)


def _grouped(text: Column, pattern: str, hint: str, ahead: bool) -> Column:
    """Like ``_matches``, for the group of ``pattern``.

    It either looks ahead from the start of each match, so that values may overlap, or ends where the match ends.
    """

    def placed(m: Column, v: Column) -> Column:
        start = m["start"] if ahead else m["end"] - F.length(v)
        return F.struct(start.alias("start"), (start + F.length(v)).alias("end"), v.alias("value"))

    found = F.zip_with(_matches(text, pattern, hint), F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), placed)
    return F.when(text.rlike(hint), found).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _strict_spans(text: Column) -> Column:
    found = []
    for rank, kind in enumerate(KINDS):
        good = F.filter(_matches(text, _PATTERNS[kind], _HINTS[kind]), lambda m: _valid(kind, m["value"]))
        found.append(F.transform(good, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"))))
    return F.array_sort(F.concat(*found))


def _proposals(text: Column, strict: Column) -> Column:
    """What the loose patterns find, each with up to 24 characters before it and whether a strict span overlaps it (known)."""
    found = [(kind, _matches(text, _LOOSE[kind], hint)) for kind, hint in (("number", "[0-9]"), ("secret", r"[A-Za-z0-9+/=_-]{16}"))]
    found += [("number", _grouped(text, pattern, "[0-9]{3}", ahead=True)) for pattern in _NUMBER_PARTS]
    found.append(("secret", _grouped(text, _LABELLED, _LABEL_HINT, ahead=False)))

    def placed(rank: Column, m: Column, value: Column) -> Column:
        # In order of the ends of proposals and the starts of strict spans, with proposals first.
        at = F.when(value.isNull(), m["start"]).otherwise(m["end"])
        return F.struct(at.alias("at"), value.alias("value"), rank.alias("rank"), m["start"].alias("start"), m["end"].alias("end"))

    loose = [F.transform(matches, lambda m: placed(F.lit(_OPTIONS.index(kind)), m, m["value"])) for kind, matches in found]
    known = F.transform(strict, lambda s: placed(s["rank"], s, F.lit(None).cast("string")))

    def order(a: Column, b: Column) -> Column:
        def key(x: Column) -> Column:
            return F.struct(x["at"], x["value"].isNull(), x["start"], x["rank"])

        return F.when(key(a) < key(b), -1).when(key(a) > key(b), 1).otherwise(0)

    def described(ordered: Column, reach: Column, pages: Column) -> Column:
        """``reach`` is how far the strict spans up to each place reach."""
        each = F.transform(
            ordered,
            lambda p, i: F.struct(
                p["start"].alias("start"),
                p["rank"].alias("rank"),
                p["end"].alias("end"),
                p["value"].alias("value"),
                F.when(p["value"].isNotNull(), _part(pages, F.greatest(p["start"] - 24, F.lit(0)), p["start"])).alias("before"),
                (F.get(reach, i) > p["start"]).alias("known"),
            ),
        )
        # Patterns of one kind may find the same value; equal neighbours go.
        return _let(each, lambda o: F.filter(o, lambda p, i: p["value"].isNotNull() & ((i == 0) | ~p.eqNullSafe(F.get(o, i - 1)))))

    def with_reach(ordered: Column) -> Column:
        ends = F.transform(ordered, lambda p: F.when(p["value"].isNull(), p["end"]).otherwise(0))
        reach = _let(ends, lambda e: _running(e, _greater))
        return _let(reach, lambda r: _let(_pages(text), lambda pages: described(ordered, r, pages)))

    none = F.array().cast("array<struct<start:int,rank:int,end:int,value:string,before:string,known:boolean>>")
    return _let(F.concat(*loose), lambda found: F.when(F.size(found) > 0, _let(F.array_sort(F.concat(found, known), order), with_reach)).otherwise(none))


def _nature(rank: Column, value: Column, before: Column) -> Column:
    """Whether a proposal is personal, as far as its exact format tells; null for all others."""
    words = value.rlike("^[A-Za-z_-]+$|^[^A-Za-z0-9]+$")
    number = F.when(value.rlike(PLAIN_NUMBERS), False).when(
        value.rlike(PERSONAL_NUMBERS) | (value.rlike(_CARD_LAYOUT) & _valid("card", value)), True
    )
    labelled = before.rlike(_LABEL + "$")
    secret = (
        F.when(value.rlike(SECRET_FORMATS) | (labelled & value.rlike(MIXED_VALUE)), True)
        .when(labelled & ~value.rlike(NO_VALUE), None)
        .when(words, False)
    )
    return F.when(rank == _OPTIONS.index("number"), number).otherwise(secret)


def _features(value: Column, before: Column) -> dict[str, Column]:
    size = F.length(value)

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace(value, pattern, "")) / size

    return {
        "size": size.cast("double"),
        "digits": share("[^0-9]"),
        "capitals": share("[^A-Z]"),
        "letters": share("[^a-z]"),
        "signs": share("[A-Za-z0-9]"),
        "changes": F.regexp_count(value, F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]")) / size,
        "labelled": before.rlike(r"[=:]\s*\W?$").cast("double"),
        "named": before.rlike(r"(?i)(key|pass|pwd|pin|kennwort|contrase|clave|secret|token|credential|tel|card|iban|ssn)").cast("double"),
        "quoted": before.rlike("[\"']$").cast("double"),
    }


def _judged(proposals: DataFrame) -> DataFrame:
    """The proposals outside strict spans that the trees take for personal.

    The trees are trained and calibrated on every proposal whose nature is known.
    What exact formats say is one feature among others. Every example is shown twice, once
    without it, so that the trees also learn to judge where no format is known. Both cases have a
    threshold of their own: the least score, from a half up, from which on examples held out of
    training are personal with ``PRECISION``.
    """
    at = ("row", "start", "rank", "end")
    features = _features(F.col("value"), F.col("before"))
    assembler = VectorAssembler(inputCols=[*features, "form"], outputCol="features")
    form = F.coalesce(2 * F.col("sure").cast("double") - 1, F.lit(0.0))
    table = proposals.select(*at, "known", F.col("sure").cast("double").alias("label"), form.alias("form"), *(c.alias(k) for k, c in features.items()))

    order = F.xxhash64(*at)
    examples = table.filter("label is not null").withColumn("held_out", F.pmod(order, F.lit(3)) == 0)
    examples = examples.withColumn("form", F.explode(F.array("form", F.lit(0.0))))
    known_form = (F.col("form") != 0).alias("known_form")
    examples = assembler.transform(examples).select("label", "held_out", "features", known_form).checkpoint()
    training = examples.filter("not held_out")
    if training.select("label").distinct().count() < 2:
        return proposals.filter("sure and not known").select(*at)
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=7).fit(training)
    score = F.floor(vector_to_array("probability")[1] * 100).cast("int").alias("score")
    held_out = model.transform(examples.filter("held_out")).groupBy("known_form", score)
    tried = held_out.agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")).collect()  # at most 202 rows

    def precise(known: bool, least: int) -> bool:
        above = [r for r in tried if r["known_form"] == known and r["score"] >= least]
        return sum(r["good"] for r in above) >= PRECISION * sum(r["n"] for r in above)

    threshold = {known: next(t for t in range(50, 102) if precise(known, t)) for known in (True, False)}
    others = assembler.transform(table.filter("not known")).select(*at, "features", known_form)
    enough = F.when(F.col("known_form"), threshold[True]).otherwise(threshold[False])
    return model.transform(others).select(*at, score, "known_form").filter(F.col("score") >= enough).select(*at)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Where each text holds personal data or secrets.

    ``documents`` has row (a unique long) and text; null counts as empty. Other columns
    stay, but for any named like the new ones. Adds strict, the spans of e-mail, IP, card and phone patterns, and spans, those
    and the ones that the trees add: arrays of (start, rank, end) in characters, end
    exclusive, in order; ``kind_of`` names a rank. Added spans never overlap strict ones,
    but may overlap each other. Without proposals of both natures to learn from, only those
    in an exact format are added. ``text`` itself isn't returned.
    """
    checkpoint_root(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    others = [c for c in documents.columns if c not in ("text", "strict", "spans", "_proposals", "_added")]
    found = _let(_strict_spans(text), lambda s: F.struct(s.alias("strict"), _proposals(text, s).alias("proposals")))
    scanned = documents.select(*others, found.alias("_found")).select(*others, "_found.strict", F.col("_found.proposals").alias("_proposals")).checkpoint()

    one = scanned.select("row", F.explode("_proposals").alias("p")).select("row", "p.*")
    sure = F.when(F.col("known"), True).otherwise(_nature(F.col("rank"), F.col("value"), F.col("before")))
    proposals = one.withColumn("sure", sure).checkpoint()
    added = _judged(proposals).groupBy("row").agg(F.collect_list(F.struct("start", "rank", "end")).alias("_added"))
    spans = F.array_sort(F.concat("strict", F.coalesce("_added", F.array().cast(_SPAN))))
    return scanned.drop("_proposals").join(added, "row", "left").withColumn("spans", spans).drop("_added")


def kind_of(rank: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, _OPTIONS)), rank + 1)


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind_of(s["rank"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans the first names the whole."""

    def build(pages: Column, reach: Column) -> Column:
        """``reach`` is how far the spans up to each one reach. A span that starts before that belongs to an earlier one."""

        def piece(s: Column, i: Column) -> Column:
            before = F.coalesce(F.get(reach, i - 1), F.lit(0))
            name = F.concat(F.lit("["), F.upper(kind_of(s["rank"])), F.lit("]"))
            return F.when(s["start"] >= before, F.concat(_part(pages, before, s["start"]), name)).otherwise("")

        rest = _part(pages, F.element_at(reach, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    reach = _running(F.transform(spans, lambda s: s["end"]), _greater)
    return F.when(F.size(spans) > 0, _let(_pages(text), lambda pages: _let(reach, lambda r: build(pages, r)))).otherwise(text)
