"""Personal data in texts: e-mail, IP and web addresses, card, phone and account numbers.

One automaton finds the anchors of all kinds in a pass over the text: at-signs,
plus signs, digits, schemes and words that announce an identifier. From an
anchor, a small parser per kind expands to the boundaries of the value and
validates it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candela.llm.tables import documents

KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("url", "account")

SCHEMES = ("http://", "https://", "ftp://", "HTTP://", "HTTPS://", "FTP://")
#: Words before an identifier.
CUES = ("account", "Account", "ACCOUNT", "iban", "IBAN", "passport", "Passport", "PASSPORT", "ssn", "SSN",
        "user id", "User ID", "customer no", "Customer No")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
URL = re.compile(r"[^\s<>\"'|]+")
ACCOUNT = re.compile(r"(?:\s*(?:number|no\.?|id))?\s*[:#=]?\s*((?=[A-Z0-9-]*[0-9]{4})[A-Z]{0,3}[0-9][A-Z0-9-]{4,33})",
                     re.ASCII)


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


VALID = {
    "ip": lambda s: all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in s.split(".")),
    "card": lambda s: 13 <= len(d := digits_of(s)) <= 19 and luhn(d),
    "phone": lambda s: 9 <= len(digits_of(s)) <= 15,
}


def anchors():
    """The automaton over all anchors; an anchor's value is its kind and length."""
    import ahocorasick
    machine = ahocorasick.Automaton()
    for text, kind in [("@", "email"), ("+", "phone"), *((d, "number") for d in "0123456789"),
                       *((s, "url") for s in SCHEMES), *((c, "account") for c in CUES)]:
        machine.add_word(text, (kind, len(text)))
    machine.make_automaton()
    return machine


def find_personal_data(text: str, machine) -> dict[str, list[tuple[int, int]]]:
    """Spans (start, end) of each kind, left to right and without overlaps inside a kind.

    A value that fails its validation is passed over whole.
    """
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in (*KINDS, *ADDED_KINDS)}
    past = dict.fromkeys(found, 0)

    def take(kind: str, pattern: re.Pattern, at: int) -> None:
        if at >= past[kind] and (m := pattern.match(text, at)):
            past[kind] = m.end()
            if VALID[kind](m[0]):
                found[kind].append(m.span())

    for last, (kind, length) in machine.iter(text):
        at = last - length + 1
        if kind == "number":
            if at == past["ip"] or not "0" <= text[at - 1] <= "9":  # later digits of a run fail as its first does
                take("ip", IP, at)
            take("card", CARD, at)
        elif kind == "phone":
            take("phone", PHONE, at)
        elif kind == "email":
            start = at
            while start > past["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                past["email"] = m.end()
                found["email"].append((start, m.end()))
        elif at >= past[kind] and (m := (URL if kind == "url" else ACCOUNT).match(text, last + 1)):
            start, end = (at, m.end()) if kind == "url" else m.span(1)
            while kind == "url" and text[end - 1] in ".,;:!?)":
                end -= 1
            past[kind] = m.end()
            if end > last + 1:
                found[kind].append((start, end))
    return found


def written(found: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k in kinds for a, b in found[k])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    machine = anchors()
    for batch in batches:
        rows = [find_personal_data(t or "", machine) for t in batch["text"].to_pylist()]
        base = [written(r, KINDS) for r in rows]
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], *[pa.array([len(r[k]) for r in rows], pa.int64()) for k in KINDS],
            pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string()),
            pa.array([written(r, KINDS + ADDED_KINDS) for r in rows], pa.string()),
        ], ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, counts by kind, all `spans` as kind:start:end, and a digest of the base kinds' spans.

    Positions are code points, ends exclusive. Base kinds are e-mail and IP
    addresses, card and phone numbers; web addresses and announced account
    numbers come after them. Null and empty texts have no spans. Every row is
    scanned alone, whatever its length.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def documents_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data(documents(spark, root))
