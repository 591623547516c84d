"""Finding and masking personal data by expanding anchors.

One Aho-Corasick pass over a text finds the few signs that personal data cannot do without: at
signs, digits, plus signs, URL schemes and words that announce an identifier. Around each anchor a
small parser of its kind reads as far as the kind allows, checks what it read, and goes on behind
it. Texts without anchors cost no more than that one pass, and every parser reads each character a
bounded number of times.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import documents, id_and_text

#: Kinds of spans, in the order in which spans of equal start are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account")
BASE_KINDS = KINDS[:4]

SCHEMES = ("http://", "https://", "ftp://")
#: Words that announce an identifier; they count in lower case, upper case and capitalised.
CUES = ("account", "iban", "passport", "password", "secret", "ssn", "social security", "token", "api_key", "api-key", "api key", "apikey")
#: Cues written with a capital inside.
MIXED_CUES = ("apiKey", "ApiKey", "Social Security")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*")
_DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ADDRESS = re.compile(r"[^\s<>\"'|]+")

# What may stand between a cue and its value: endings of the key, closing signs, link words and opening signs.
_LINK = re.compile(
    r"(?:s(?![A-Za-z0-9]))?(?:[ _-]?(?:access|code|id|key|no|nr|num|number|value)(?![A-Za-z0-9])\.?){0,3}"
    r"[\"')\]]{0,2}[ \t]{0,4}(?:(?:[:=#>]|(?:is|was)(?![A-Za-z0-9_]))\s{0,4}){0,3}[\"'(]?",
    re.I,
)
_UNBROKEN = re.compile(r"[A-Za-z0-9_-]{8,}")
_GROUPED = re.compile(r"[0-9]{1,7}(?:[ \xa0-][0-9]{2,7}){0,9}(?![A-Za-z0-9])")
_PASSPORT = re.compile(r"(?:(?:[A-Z]{1,3} |[A-Za-z]{1,3}-)[0-9]{6,9}|(?=[A-Za-z]*[0-9])[A-Za-z0-9]{6,12}|[0-9]{2} ?[0-9]{2} [0-9]{6})(?![A-Za-z0-9_-])")
_SSN = re.compile(r"(?!000)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}(?![A-Za-z0-9])")
_IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?:[ \xa0-]?[A-Za-z0-9]){11,29}")
#: Length of an IBAN by its country.
_IBAN_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _iban(text: str, at: int) -> int:
    """Where the IBAN that starts at ``at`` ends; ``at`` if none of its country's length and a right checksum does."""
    held = _IBAN.match(text, at)
    size = _IBAN_SIZES.get(held[0][:2].upper(), 99) if held else 99
    ends = [k for k, c in enumerate(held[0], at + 1) if c.isalnum()] if held else []
    if len(ends) < size:
        return at
    end = ends[size - 1]
    code = re.sub(r"[ \xa0-]", "", text[at:end])
    return end if not text[end : end + 1].isalnum() and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1 else at


def _value(text: str, after: int, cue: str) -> tuple[int, int]:
    """Start and end of the identifier that ``cue``, which ends at ``after``, announces; equal if there is none."""
    link = _LINK.match(text, after)
    at = link.end()
    if at == after:  # the word goes on, as in "tokenizer"
        return at, at
    if cue == "iban":
        return at, _iban(text, at)
    if cue in ("passport", "ssn", "social security"):
        number = (_PASSPORT if cue == "passport" else _SSN).match(text, at)
        return at, number.end() if number else at
    value = _UNBROKEN.match(text, at)
    end = value.end() if value and any(c.isdigit() for c in value[0]) else at
    if cue == "account":
        number = _GROUPED.match(text, at)
        # Fewer digits will do where more than a space announces them.
        if number and (6 if link[0].strip() else 8) <= sum(c.isdigit() for c in number[0]) <= 30:
            end = max(end, number.end())
        end = max(end, _iban(text, at))
    return at, end


def _starts_word(text: str, at: int) -> bool:
    """Whether a word begins at ``at``, be it with a capital inside a longer name such as ``accessToken``."""
    return not at or not text[at - 1].isalnum() or (text[at].isupper() and text[at - 1].islower())


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "0123456789":
        found.add_word(sign, ("digit", 1))
    found.add_word("@", ("at", 1))
    found.add_word("+", ("plus", 1))
    for scheme in SCHEMES:
        found.add_word(scheme, ("scheme", len(scheme)))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize(), *MIXED_CUES}:
            found.add_word(form, ("cue", len(form)))
    found.make_automaton()
    return found


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every piece of personal data in ``text``, in code points, sorted by start and kind."""
    found: list[tuple[int, int, str]] = []
    read = dict.fromkeys((*KINDS, "chain"), 0)  # up to where each parser has read
    for last, (anchor, size) in anchors.iter(text):
        at = last - size + 1
        if anchor == "digit":
            if at >= read["ip"]:
                groups = _DOTTED.match(text, at)
                read["ip"] = groups.end()
                parts, start = groups[0].split("."), at
                for k in range(0, len(parts) - 3, 4):
                    end = start + sum(map(len, parts[k : k + 4])) + 3
                    if all(len(p.lstrip("0")) < 4 and int(p[-4:]) <= 255 for p in parts[k : k + 4]):
                        found.append((start, end, "ip"))
                    start = end + 1
            if at >= read["card"]:
                chain = _DIGITS.match(text, at)
                read["card"] = chain.end()
                if 14 <= chain.end() - at <= 40:
                    digits = chain[0].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and _luhn(digits):
                        found.append((at, chain.end(), "card"))
        elif anchor == "at":
            start = at
            while start > read["email"] and _LOCAL.match(text, start - 1, start):
                start -= 1
            domain = _DOMAIN.match(text, at + 1)
            read["email"] = domain.end() if domain and start < at else at + 1
            if domain and start < at:
                found.append((start, domain.end(), "email"))
        elif anchor == "plus":
            number = _DIALLED.match(text, at)
            if number and 10 <= sum(c.isdigit() for c in number[0]) <= 15:
                found.append((at, number.end(), "phone"))
        elif anchor == "scheme":
            address = _ADDRESS.match(text, last + 1)
            if at >= read["url"] and address:
                end = last + 1 + len(address[0].rstrip(".,;:!?)"))
                read["url"] = address.end()
                if end > last + 1:
                    found.append((at, end, "url"))
        elif _starts_word(text, at):
            start, end = _value(text, last + 1, text[at : last + 1].lower())
            if end > start >= read["account"]:
                read["account"] = end
                found.append((start, end, "account"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def masked_text(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one, named after the first."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


SPANS = "array<struct<start: int, end: int, kind: string>>"


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``spans`` of personal data and the text ``masked`` in their place, for every document.

    Null and empty texts have no spans. Repeated rows stay repeated, an empty table gives no rows.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = _anchors()
        for batch in batches:
            texts = batch["text"].to_pylist()
            spans = [find_spans(t, anchors) for t in texts]
            held = pa.array([[dict(zip(("start", "end", "kind"), s)) for s in own] for own in spans], kind)
            masked = pa.array([masked_text(t, own) for t, own in zip(texts, spans)], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], held, masked], ["doc_id", "spans", "masked"])

    texts = id_and_text(docs)
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, spans {SPANS}, masked string")


def masked_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` masked; null stays null."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        anchors = _anchors()
        return pa.array([t and masked_text(t, find_spans(t, anchors)) for t in texts.to_pylist()], pa.string())

    return docs.withColumn("text", mask("text"))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(documents(spark, base_dir)).select("doc_id", "spans")
    counts = [F.size(_of_kinds(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    base = _of_kinds(*BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
