"""Personal data in texts: checked forms, and less certain ones that boosted trees decide on.

E-mail and IP addresses, card numbers and international phone numbers have forms
that can be checked, and are always reported.  Local phone numbers, social
security numbers, account numbers and e-mail addresses in words look like many
other things.  For these, broad patterns propose spans, which may overlap; a
gradient-boosted tree model judges each by its format and the words before it;
and a threshold calibrated on held-out examples selects what is reported.

The model is fitted at the start of each run on ``EXAMPLES`` made-up spans in
typical and misleading contexts.  Its trees become one SQL expression.

A null text counts as empty and has no spans.  Repeated rows each give a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.boosting import BoostedTrees
from rookery.llm.spans import SPANS, apart, digits, matches

EXAMPLES = 8_000
PRECISION = 0.98
#: Characters before a span that count as its context.
CONTEXT = 30

# These find the same matches as the plain patterns, but never start within a run of
# characters that they have already failed on, so a long run costs its length only.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

KINDS = ("email", "ip", "card", "phone")

#: How phone numbers are grouped within a country, the longer forms first.
_PHONES = "|".join([
    r"\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}",
    r"0[1-9](?:[\x20.-]?[0-9]{2}){4}",
    r"\(?0[0-9]{1,4}\)?[\x20./-]{1,3}[0-9]{3,4}[\x20.-][0-9]{3,5}",
    r"\(?0[0-9]{1,4}\)?[\x20./-]{1,3}[0-9]{2,3}(?:[\x20.-][0-9]{2,3}){2,3}",
    r"\(?0[0-9]{1,4}\)?[\x20./-]{1,3}[0-9]{4,9}(?:-[0-9]{1,4})?",
    r"[6-9][0-9]{2}(?:[\x20.-][0-9]{3}){2}",
    r"[6-9][0-9]{2}(?:[\x20.-][0-9]{2}){3}",
    r"[89][0-9][\x20.-][0-9]{3}(?:[\x20.-][0-9]{2}){2}",
    r"[0-9]{9,12}",
    r"[0-9]{3}[\x20.-][0-9]{4}",
])
#: Broad patterns for what may be personal data, by kind.
PROPOSED = {
    "local_phone": rf"(?<![0-9+])(?![0-9]{{3}}[\x20-][0-9]{{2}}[\x20-][0-9]{{4}}(?![0-9]))(?:{_PHONES})(?![0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}[\x20-][0-9]{2}[\x20-][0-9]{4}(?![0-9-])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?(?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "spelled_email": r"(?i)(?<![a-z0-9])[a-z0-9._]{2,40}\x20?[\[(]at[\])]\x20?[a-z0-9-]{2,40}(?:\x20?[\[(]dot[\])]\x20?|\.)[a-z]{2,10}",
}
_PERSONAL = (r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|contact|reach|ssn|social security|iban|account|mail|e-mail|write to"
             r"|telefon|handy|mobil|anrufen|konto|t.l.phone|portable|appelez|compte|tel.fono|m.vil|llame|cuenta)\b")
_OTHER = (r"(?i)\b(?:order|invoice|part|serial|isbn|version|model|item|ref|build|sku|ticket|lot|no"
          r"|bestellung|rechnung|artikel|commande|facture|pedido|factura)\b")
FEATURES = ["n_digits", "n_letters", "n_separators", "has_bracket", "same_digits", "personal_before", "other_before", "kind"]


def features(value: Column, before: Column, kind: Column) -> dict[str, Column]:
    """Format and context of a proposed span, as numbers."""
    figures = digits(value)
    return {
        "n_digits": F.length(figures).cast("double"),
        "n_letters": F.length(F.regexp_replace(value, "[^A-Za-z]", "")).cast("double"),
        "n_separators": F.length(F.regexp_replace(value, r"[^\x20.-]", "")).cast("double"),
        "has_bracket": value.rlike(r"[(\[]").cast("double"),
        "same_digits": figures.rlike(r"^(.)\1*$").cast("double"),
        "personal_before": before.rlike(_PERSONAL).cast("double"),
        "other_before": before.rlike(_OTHER).cast("double"),
        "kind": kind.cast("double"),
    }


def _pick(words: list[str], salt: int) -> Column:
    return F.element_at(F.array(*map(F.lit, words)), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(words))) + 1).cast("int"))


def _figures(n: int, salt: int) -> Column:
    return F.lpad(F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10**n)).cast("string"), n, "0")


#: National formats; # stands for any digit.
_PHONE_FORMS = ["(###) ###-####", "###-###-####", "###.###.####", "0## #######", "0###/#######", "(0##) ## ## ## ##", "06 ## ## ## ##",
                "01########", "020 #### ####", "07### ######", "06-########", "6## ### ###", "91 ### ## ##", "###-####"]
_ACCOUNT_FORMS = ["DE####################", "DE## #### #### #### #### ##", "GB##NWBK##############", "GB## NWBK #### #### #### ##",
                  "FR#########################", "FR## #### #### #### #### #### ###", "NL##ABNA##########", "NL## ABNA #### #### ##",
                  "ES## #### #### #### #### ####", "BE## #### #### ####", "NO## #### #### ###"]


def _filled(forms: list[str], salt: int) -> Column:
    """One of the forms with digits in it."""
    return F.array_join(F.transform(F.split(_pick(forms, salt), ""), lambda c, i: F.when(
        c == "#", F.pmod(F.xxhash64("id", i, F.lit(salt)), F.lit(10)).cast("string")).otherwise(c)), "")


def examples(spark: SparkSession, n: int = EXAMPLES) -> DataFrame:
    """Made-up spans in contexts that tell what they are (label 1: personal)."""
    kinds = list(PROPOSED)
    personal = ["phone: ", "call me at ", "tel. ", "my mobile is ", "fax ", "SSN ", "social security number ", "IBAN: ", "account ",
                "contact ", "write to ", "mail: ", "Telefon ", "Handy: ", "Konto ", "appelez le ", "compte ", "llame al ", "cuenta "]
    other = ["order ", "invoice no ", "part ", "serial ", "ISBN ", "model ", "item ", "ticket ", "the range was ", "it scored ", "", "in ",
             "Bestellung ", "Rechnung ", "commande ", "facture ", "pedido ", "factura "]
    rows = spark.range(n).select("id", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(len(kinds))).alias("kind"),
                                 (F.pmod(F.xxhash64("id", F.lit(2)), F.lit(2)) == 0).alias("is"))
    values = [
        _filled(_PHONE_FORMS, 5),
        F.concat(_figures(3, 5), F.lit("-"), _figures(2, 6), F.lit("-"), _figures(4, 7)),
        _filled(_ACCOUNT_FORMS, 8),
        F.concat(_pick(["ann", "joe.b", "kim99", "lee_w"], 8), F.lit(" [at] "), _pick(["mail", "home", "web"], 9), F.lit(" [dot] com")),
    ]
    value = reduce(lambda chosen, i: F.when(F.col("kind") == i, values[i]).otherwise(chosen), range(1, len(kinds)), values[0])
    # One in a hundred stands in a context that tells nothing or the wrong thing.
    misled = F.pmod(F.xxhash64("id", F.lit(10)), F.lit(100)) == 0
    context = F.when(F.col("is") != misled, _pick(personal, 11)).otherwise(_pick(other, 11))
    found = features(value, context, F.col("kind"))
    return rows.select(F.col("is").cast("double").alias("label"), *[column.alias(name) for name, column in found.items()])


def _valid_card(value: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of 10."""
    figures = F.reverse(digits(value))
    n = F.length(figures)
    total = F.aggregate(
        F.transform(F.split(figures, ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
            c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0))),
        F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return F.when(n.between(13, 19), total % 10 == 0).otherwise(F.lit(False))


def _no_part_over_255(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(256)) <= 255))


def checked_spans(text: Column) -> dict[str, Column]:
    """The spans of each form that can be checked."""
    none = F.array().cast(SPANS)
    dotted = text.rlike(r"[0-9]\.[0-9]")
    found = {
        "email": F.when(text.contains("@"), matches(text, EMAIL)),
        "ip": F.when(dotted, matches(text, IP, _no_part_over_255)),
        "card": F.when(text.rlike(r"[0-9][\x20-]?[0-9]"), matches(text, CARD, _valid_card)),
        "phone": F.when(text.contains("+"), matches(text, PHONE, lambda v: F.length(digits(v)).between(9, 15))),
    }
    return {kind: F.coalesce(spans, none) for kind, spans in found.items()}


def _with_spans(docs: DataFrame) -> DataFrame:
    """The whole row, its text, and one column of spans for each of ``KINDS`` and ``PROPOSED``."""
    model = BoostedTrees(examples(docs.sparkSession), FEATURES, PRECISION)
    text = F.col("text")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))
    rows = rows.select("row", "text", *[spans.alias(kind) for kind, spans in checked_spans(text).items()])
    checked = F.concat(*KINDS)
    none = F.array().cast(SPANS)

    def accepted(kind: int):
        return lambda value, before: model.chance(features(value, before, F.lit(kind))) >= model.threshold

    likely = text.rlike(r"[0-9]{2}[\x20.-]?[0-9]{2}|[A-Z]{2}[0-9]{2}|(?i)[\[(]at[\])]")
    more = [
        F.when(likely, matches(text, pattern, accepted(i), CONTEXT)).otherwise(none).alias(kind)
        for i, (kind, pattern) in enumerate(PROPOSED.items())
    ]
    rows = rows.select("row", "text", *KINDS, checked.alias("checked"), *more)
    rows = rows.select("row", "text", *KINDS, *[apart(F.col(kind), F.col("checked")).alias(kind) for kind in PROPOSED])

    # Groups of digits within an account number look like phone numbers.
    alone = [F.col(k) if k == "account" else apart(F.col(k), F.col("account")).alias(k) for k in PROPOSED]
    return rows.select("row", "text", *KINDS, *alone)


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and one column of spans for each of ``KINDS`` and ``PROPOSED``, for every row of ``docs``.

    A proposed span is reported if the model accepts it and no checked span or account number overlaps it.
    """
    return _with_spans(docs).select("row.doc_id", *KINDS, *PROPOSED)


def redacted(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the kind of data, in angle brackets, in the place of every span of ``text``.

    Of overlapping spans the one that starts first is replaced, and of those the
    longest.  A null text stays null.
    """
    def named(kind: str):
        return lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), F.lit(f"<{kind}>").alias("mark"))

    spans = F.array_sort(F.concat(*[F.transform(kind, named(kind)) for kind in (*KINDS, *PROPOSED)]))
    found = _with_spans(docs).select("row", "text", spans.alias("spans"))
    text = F.col("text")
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.when(s["start"] < state["at"], state).otherwise(
            F.struct((-s["back"]).alias("at"), F.concat(state["parts"], F.array(kept, s["mark"])).alias("parts")))

    clean = F.aggregate("spans", begin, step, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))
    new = F.when(F.size("spans") > 0, clean).otherwise(F.col("row")["text"])
    return found.select(*[new.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
