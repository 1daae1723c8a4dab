"""Secret scans: keywords found by one automaton, patterns anchored at them, checksums verified."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwright.llm.texts import map_texts

BASE_KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Lines of a key whose end marker is missing: armour headers, full base64 lines, a last shorter one, a checksum
GAP = r"""(?:[\s>#"',]|\\[nr])*+"""
KEY_LINES = re.compile(
    rf"(?:{GAP}(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset|MessageID):[^\n\\]*+)*+(?:{GAP}[A-Za-z0-9+/]{{16,}}+={{0,2}})++"
    rf"(?:{GAP}(?:[A-Za-z0-9+/]{{4}})*+(?:[A-Za-z0-9+/]{{2,3}}={{1,2}})?+(?=[ \t]*(?:[\r\n\\\"']|\Z)))?(?:{GAP}=[A-Za-z0-9+/]{{4}}(?![^\s\\\"']))?")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _crc_token(value: str) -> bool:
    """The last six characters are the CRC-32 of the random part, in base 62."""
    body, tail = value.split("_", 1)[1][:-6], value[-6:]
    number = zlib.crc32(body.encode())
    digits = ""
    for _ in range(6):
        number, digit = divmod(number, 62)
        digits = BASE62[digit] + digits
    return digits == tail


def _json_web_token(value: str) -> bool:
    head = value.split(".", 1)[0]
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return False


# keyword: (kind, pattern anchored at the keyword, embedded check)
ISSUED = {
    "ghp_": ("code_host", re.compile(r"ghp_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), _crc_token),
    "gho_": ("code_host", re.compile(r"gho_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), _crc_token),
    "ghs_": ("code_host", re.compile(r"ghs_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), _crc_token),
    "npm_": ("package_host", re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), _crc_token),
    "eyj": ("web_token", re.compile(r"eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+"), _json_web_token),
    "-----begin": ("private_key", re.compile(r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"), lambda value: True),
    "xoxb-": ("chat_token", re.compile(r"xoxb-[0-9]{10,13}-[0-9]{10,13}-[A-Za-z0-9]{24}"), lambda value: True),
    "aiza": ("cloud_key", re.compile(r"AIza[A-Za-z0-9_-]{35}(?![A-Za-z0-9_-])"), lambda value: True),
}
TOKEN_PART = re.compile("[A-Za-z0-9_-]*")
ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")


def _key_end(text: str, start: int, body: int) -> int:
    """Where the private key ends whose header spans start to body: after its end marker, else after its last line."""
    marker = text[start:body].replace("BEGIN", "END", 1)
    following = text.find("-----BEGIN ", body)
    at = text.find(marker, body, following if following >= 0 else len(text))
    if at >= 0:
        return at + len(marker)
    lines = KEY_LINES.match(text, body)
    return lines.end() if lines else body


def _lower(text: str) -> str:
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if c < "\x80" else c for c in text)


def secret_finder():
    """A function that lists (kind, start, end) of the secrets in a text, by start."""
    words = ahocorasick.Automaton()
    for word in (*ASSIGNED, "akia", *ISSUED):
        words.add_word(word, word)
    words.make_automaton()

    def find(text: str) -> list[tuple[str, int, int]]:
        spans = []
        done = {"assign": 0, "access": 0, "web_token": 0}
        for last, word in words.iter(_lower(text)):
            start = last - len(word) + 1
            if word in ISSUED:
                kind, pattern, valid = ISSUED[word]
                if kind == "web_token":  # a run of token characters is one part, wherever the keyword stands in it
                    if start < done[kind]:
                        continue
                    done[kind] = TOKEN_PART.match(text, start).end()
                if (m := pattern.match(text, start)) and valid(m[0]):
                    spans.append((kind, start, _key_end(text, start, m.end()) if kind == "private_key" else m.end()))
                continue
            kind, pattern = ("access", ACCESS) if word == "akia" else ("assign", ASSIGN)
            if start >= done[kind] and (m := pattern.match(text, start)):
                done[kind] = m.end()
                if len(m[2]) >= 6 if kind == "assign" else m.end() - start >= 20:
                    spans.append((kind, start, m.end()))
        spans += [("hex", *m.span()) for m in HEX.finditer(text)]
        order = {kind: k for k, kind in enumerate(BASE_KINDS)}
        return sorted(set(spans), key=lambda s: (s[1], order.get(s[0], 9), s[0], s[2]))

    return find


def joined(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def redact(text: str, spans) -> str:
    """The text with every span replaced by its kind; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts, digest, spans and redacted text for every row; NULL texts count as empty.

    Offsets are code points, ends exclusive.  ``redacted`` is NULL where nothing was found.
    """
    def make():
        find = secret_finder()

        def scan(value: str) -> tuple:
            spans = find(value)
            base = [s for s in spans if s[0] in BASE_KINDS]
            counts = [sum(s[0] == kind for s in base) for kind in BASE_KINDS]
            return (*counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans),
                    redact(value, spans) if spans else None)
        return scan

    return map_texts(docs, key, text, make, [
        ("n_assign", "long"), ("n_access", "long"), ("n_hex", "long"), ("base_sha256", "string"),
        ("spans", "string"), ("redacted", "string")])


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document, without their text."""
    return scan_secrets(spark.read.parquet(f"{tables}/documents.parquet")).drop("redacted")


def without_secrets(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The same documents with secrets replaced by their kind; the n_chars column, if any, follows the text."""
    def run(batches):
        find = secret_finder()
        for batch in batches:
            texts = [None if t is None else redact(t, find(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in batch.schema.names], batch.schema.names)

    clean = docs.mapInArrow(run, docs.schema)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
