"""Personal data in whole texts: patterns propose spans, checksums confirm them,
and nearby words adjust their score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "local_phone")
FLOOR = 0.5              # spans with a lower score are dropped
CONTEXT = 40             # code points looked at on either side

# A match of these begins at the start of a run of digits, so runs are read once.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?<![0-9][0-9])(?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*+")
_IBAN = re.compile(r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?=\x20?[A-Z0-9]{4})")      # country, check digits
_NATIONAL = re.compile(r"[0-9]{2}[\x20.-][0-9]{4}")      # part of both forms below
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+-])(?<![0-9][\x20.])\(?0?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{4}"
                          r"(?![\x20.-]?[0-9])")

# Characters of an account number by country.
_IBAN_LENGTHS = {country: n for n, countries in {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}.items() for country in countries.split()}
# The rest of a number of each length, in groups of four.
_IBAN_RESTS = {n: re.compile(r"(?:\x20?[A-Z0-9]{4}){%d}" % (n // 4 - 1)
                             + (r"\x20?[A-Z0-9]{%d}" % (n % 4) if n % 4 else "") + r"\b")
               for n in range(34, 14, -1)}

# Base score, words nearby that raise it, words nearby that lower it.
_SCORES = {
    "iban": (0.9, "iban bank account konto compte cuenta", "example sample"),
    "ssn": (0.4, "ssn social security", "part order invoice serial model"),
    "local_phone": (0.3, "phone call tel mobile fax telefon telefono", "order invoice serial model isbn"),
}
_WORDS = {k: tuple(re.compile(r"\b(?:" + "|".join(w.split()) + r")\b", re.I) for w in (up, down))
          for k, (_, up, down) in _SCORES.items()}


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether an account number's check digits hold (remainder 1 by 97)."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from each ``@``: the name is the run before it."""
    free = 0
    while (at := text.find("@", free)) >= 0:
        # The run of name characters that ends at the sign; names hold no sign.
        begin = at
        while begin > free and _LOCAL_PART.match(text, begin - 1, begin).end() == begin:
            begin -= 1
        match = _DOMAIN.match(text, at)
        if match and begin < at:
            yield begin, match.end()
            free = match.end()
        else:
            free = at + 1


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers whose check digits hold, at their country's length.

    What follows a number can look like more of it, such as a bank code in capitals.
    For countries without a known length, every end of a word is tried, the last first.
    """
    free = 0
    for head in _IBAN.finditer(text):
        if head.start() < free:
            continue
        known = _IBAN_LENGTHS.get(head[0][:2])
        for n in [known] if known else _IBAN_RESTS:
            rest = _IBAN_RESTS[n].match(text, head.end())
            if rest and mod_97((head[0] + rest[0]).replace(" ", "")):
                yield head.start(), rest.end()
                free = rest.end()
                break


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _score(kind: str, text: str, start: int, end: int) -> float:
    near = text[max(0, start - CONTEXT):start] + " " + text[end:end + CONTEXT]
    raising, lowering = _WORDS[kind]
    return _SCORES[kind][0] + 0.3 * bool(raising.search(near)) - 0.3 * bool(lowering.search(near))


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of each span in code points, by start and then kind.

    Emails, IP addresses, cards (14 to 19 digits with a Luhn check digit) and
    international phone numbers (10 to 15 digits) are always reported.  Account numbers,
    social security numbers and national phone numbers are added where checksum and
    nearby words give them enough weight and they lie outside those spans.
    """
    text = text or ""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(n := p.lstrip("0")) <= 3 and int(n or "0") <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text)
              if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text)
                  if 10 <= len(_digits(m[0])) <= 15]

    more = [("iban", a, b) for a, b in _ibans(text)]
    if _NATIONAL.search(text):
        more += [("ssn", *m.span()) for m in _SSN.finditer(text)]
        more += [("local_phone", *m.span()) for m in _LOCAL_PHONE.finditer(text)]
    for kind, start, end in more:
        if all(end <= a or b <= start for _, a, b in found) and _score(kind, text, start, end) >= FLOOR:
            found.append((kind, start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span, overlapping ones as one, replaced by its kind."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for rows in batches:
        for i in range(0, rows.num_rows, 1000):
            batch = rows.slice(i, 1000)
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t)]
                     for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"],
                                              "spans": pa.array(spans, span)})


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in whole texts.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of ``kind, start,
    end`` in code points with exclusive ends.  Null, empty and blank texts have no spans.
    Null ids and repeated rows are treated like any other; other columns are ignored.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(_scan, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def without_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with each span in the text replaced by its kind
    (``<EMAIL>``).  Null texts stay null."""
    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i in range(0, rows.num_rows, 1000):
                batch = rows.slice(i, 1000)
                texts = [t and redacted(t, find_spans(t)) for t in batch[text_col].to_pylist()]
                at = batch.schema.get_field_index(text_col)
                yield batch.set_column(at, text_col, pa.array(texts, pa.string()))
    return docs.mapInArrow(redact, docs.schema)
