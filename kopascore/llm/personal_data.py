"""Find and mask personal data in texts.

One pass of an Aho-Corasick automaton finds anchors: at-signs, plus signs,
digits, URL schemes and words that announce an identifier.  A small parser for
each kind of anchor expands it to the boundaries of the value and validates it.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from kopascore.llm.texts import read_corpus, text_or_empty

#: In the order in which spans are listed.
KINDS = ["email", "ip", "card", "phone", "iban", "account", "secret", "login"]
BASE_KINDS = KINDS[:4]
ACCOUNT_CUES = ["account", "acct", "customer id", "user id", "passport", "iban"]
SECRET_CUES = ["token", "password", "passwd", "secret", "api_key", "api key", "apikey", "access_key"]

MAILBOX = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT = re.compile(r"(?:\s*(?:no\.?|number|id|#))?\s*[:=#]?\s*([0-9](?:[ -]?[0-9]){5,})", re.IGNORECASE)
IBAN = re.compile(r"\s*[:=#]?\s*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
SECRET = re.compile(r"""\s*[:=]\s*["']?([A-Za-z0-9_./+=-]{12,})""")
LOGIN = re.compile(r"://([^\s/@:]+:[^\s/@]+)@")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _email(text: str, at: int, last: int) -> tuple[int, int, bool] | None:
    host, start = HOST.match(text, at), at
    if not host:
        return None
    while start > last and text[start - 1] in MAILBOX:
        start -= 1
    return (start, host.end(), True) if start < at else None


def _ip(text: str, at: int, last: int) -> tuple[int, int, bool] | None:
    found = IP.match(text, at)
    return found and (*found.span(), all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in found[0].split(".")))


def _card(text: str, at: int, last: int) -> tuple[int, int, bool] | None:
    found = CARD.match(text, at)
    return found and (*found.span(), 13 <= len(digits := digits_of(found[0])) <= 19 and luhn(digits))


def _phone(text: str, at: int, last: int) -> tuple[int, int, bool] | None:
    found = PHONE.match(text, at)
    return found and (*found.span(), 9 <= len(digits_of(found[0])) <= 15)


def _iban_valid(value: str) -> bool:
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _after(pattern: re.Pattern, valid: Callable[[str], bool]):
    """A parser of the value that follows an anchor."""

    def parse(text: str, at: int, last: int) -> tuple[int, int, bool] | None:
        found = pattern.match(text, at)
        return found and (*found.span(1), valid(found[1]))

    return parse


#: Kinds to try at an anchor: (kind, parser, whether it starts behind the anchor).
PARSERS = {
    "@": [("email", _email, False)],
    "+": [("phone", _phone, False)],
    "digit": [("ip", _ip, False), ("card", _card, False)],
    "scheme": [("login", _after(LOGIN, bool), False)],
    "account": [("iban", _after(IBAN, _iban_valid), True), ("account", _after(ACCOUNT, bool), True)],
    "secret": [("secret", _after(SECRET, lambda v: any(c.isdigit() for c in v)), True)],
}


def anchors() -> ahocorasick.Automaton:
    words = {"@": "@", "+": "+", "://": "scheme"} | {str(d): "digit" for d in range(10)}
    for group, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        words |= {form: group for cue in cues for form in (cue, cue.title(), cue.capitalize(), cue.upper())}
    automaton = ahocorasick.Automaton()
    for word, group in words.items():
        automaton.add_word(word, (group, len(word)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """(kind, start, end) in code points, by kind and then start; spans of one kind don't overlap.

    A candidate that fails validation still uses up its characters for its
    kind, as in a search for the leftmost matches that is filtered afterwards.
    """
    spans, used, digit_before = [], dict.fromkeys(KINDS, 0), -2
    for end, (group, width) in automaton.iter(text):
        at = end - width + 1
        if group == "digit":
            run_goes_on, digit_before = digit_before == end - 1, end
            if run_goes_on:
                continue
        for kind, parse, behind in PARSERS[group]:
            if at < used[kind]:
                continue
            if found := parse(text, end + 1 if behind else at, used[kind]):
                start, stop, valid = found
                if start >= used[kind]:
                    used[kind] = stop
                    if valid:
                        spans.append((kind, start, stop))
    order = {kind: i for i, kind in enumerate(KINDS)}
    return sorted(spans, key=lambda s: (order[s[0]], s[1]))


def personal_spans(text: Column) -> Column:
    """The spans of personal data of a text, as an array of (kind, start, end)."""

    @pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def of(texts: pd.Series) -> pd.Series:
        automaton = anchors()
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t, automaton)] for t in texts], dtype=object)

    return of(text)


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets.

    Overlapping spans become one, named for the first.  Texts without personal
    data, null texts included, stay as they are, and so do all other columns.
    """

    @pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        automaton = anchors()

        def mask(text: str | None) -> str | None:
            parts, done = [], 0
            for kind, start, end in sorted(find_spans(text, automaton), key=lambda s: s[1:]) if text else []:
                if start >= done:
                    parts += [text[done:start], f"<{kind}>"]
                done = max(done, end)
            return "".join([*parts, text[done:]]) if parts else text

        return texts.map(mask)

    return docs.withColumn(text_column, masked(text_column))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of e-mail addresses, IPs, cards and phones, and the places of all personal data."""
    docs = read_corpus(spark, data_dir)
    found = docs.select("doc_id", personal_spans(text_or_empty()).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans")
    )
